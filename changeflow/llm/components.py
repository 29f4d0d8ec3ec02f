"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from changeflow.llm.frames import ScratchSpace, Table


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> Table:
    """Compute components from undirected edges (id, root), returning one (id, root) row per non-root vertex.

    `root` is the smallest vertex in the component. No step collects a vertex's adjacency list: each computes a minimum,
    which is partially aggregated before the shuffle, and attaches it with a salted join.
    """
    oriented_df = edges_df.select(
        greatest("id", "root").alias("id"), least("id", "root").alias("root")
    )
    edges = scratch.store(oriented_df.filter("id != root").distinct())
    while edges.count and not _is_star_forest(edges.rows):
        for step in (_large_star, _small_star):
            min_neighbours = scratch.store(
                edges.rows.groupBy(col("id").alias("centre")).agg(
                    F.min("root").alias("lowest")
                )
            )
            previous_edges = edges
            edges = scratch.store(step(edges.rows, min_neighbours).distinct())
            previous_edges.remove()
            min_neighbours.remove()
    return edges


def _large_star(edges: DataFrame, lowest: Table) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    joined_df = lowest.attach_to(
        edges.withColumnRenamed("root", "centre"), "centre", "left"
    )
    return joined_df.select("id", coalesce("lowest", "centre").alias("root"))


def _small_star(edges: DataFrame, lowest: Table) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    joined_df = lowest.attach_to(edges.withColumnRenamed("id", "centre"), "centre")
    source_id = when(col("root") == col("lowest"), col("centre")).otherwise(col("root"))
    return joined_df.select(source_id.alias("id"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every vertex with a smaller neighbour has degree one."""
    endpoints_df = edges.select("id", lit(True).alias("upper")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints_df.groupBy("id")
        .agg((F.max("upper") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def with_component(df: DataFrame, components: Table) -> DataFrame:
    """Add the component `root` for each row's `id`. An isolated vertex is its own root."""
    return components.attach_to(df, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )


def find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest vertex reachable from each vertex of a small symmetric adjacency matrix.

    This lets a task emit one edge per vertex instead of every pair it found.
    """
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        min_roots = np.minimum(min_roots, roots)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
