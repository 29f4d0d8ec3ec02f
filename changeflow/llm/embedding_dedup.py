"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, STOC 2002).

Identical vectors are collapsed into one vertex. Vertices with the same sign bits in any hash table share a bucket,
where exact cosine similarities are computed tile by tile. A pair is counted only in the first table where it collides,
so a task can emit link counts and one spanning link per vector instead of every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    posexplode,
    when,
    xxhash64,
)

from changeflow.errors import ConfigError
from changeflow.llm import arrays
from changeflow.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from changeflow.llm.frames import (
    ScratchSpace,
    content_digest,
    map_batches,
    map_groups,
    deduplicate_by_id,
)
from changeflow.llm.tiles import assign_block, explode_into_tiles

Batches = Iterator[pa.RecordBatch]

_MIN_BITS = 8
_EXPECTED_BUCKET_SIZE = 256


@dataclass(frozen=True)
class SignTables:
    """LSH configuration: `tables` hash tables, each keyed by the signs of `bits` random projections."""

    tables: int
    bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> "SignTables":
        """Choose enough bits to keep buckets of unrelated vectors small, and enough tables to meet `miss_rate`."""
        bits = max(_MIN_BITS, (n_vectors // _EXPECTED_BUCKET_SIZE).bit_length())
        collision_probability = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_probability)),
            bits,
            seed,
        )

    def planes(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (dimensions, self.tables * self.bits)
        )

    def keys(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return one hash key per vector and table."""
        return (vectors @ planes > 0).reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 1,
) -> DataFrame:
    """Return vec_id, n_links, component_id (the component's smallest id) and kept for each (vec_id, embedding) row.

    Vectors are linked when their double-precision cosine similarity is at least `min_cosine`. A pair at the threshold
    is missed with probability `miss_rate`, and more similar pairs far less often; there are no false positives. Null,
    empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of different lengths
    are never linked to each other.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ConfigError("min_cosine and miss_rate must lie between 0 and 1")
    vectors = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    digest = when(
        _is_finite_nonzero(col("embedding")),
        content_digest(col("embedding").cast("string")),
    )
    with ScratchSpace(vectors, "vectors") as scratch:
        digests = scratch.store(vectors.select("vec_id", digest.alias("digest"))).rows
        digest_groups = scratch.store(
            digests.dropna()
            .groupBy("digest")
            .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        vertices = scratch.store(
            vectors.toDF("id", "embedding").join(
                digest_groups.join_side().drop("digest"), "id"
            )
        ).rows
        signs = SignTables.sized_for(digest_groups.count, min_cosine, miss_rate, seed)

        hashed = scratch.store(
            map_batches(
                vertices,
                partial(_hash, signs),
                "id long, dimensions int, keys array<long>",
            )
        )
        members = hashed.rows.select(
            "id", "dimensions", posexplode("keys").alias("table", "key")
        ).select(xxhash64("dimensions", "table", "key").alias("bucket"), "table", "id")
        bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
        buckets = scratch.store(
            bucket_sizes.select(
                "bucket", ceil(col("count") / block_size).alias("blocks")
            )
        )
        tiles = explode_into_tiles(
            buckets.attach_to(members, "bucket"),
            assign_block(col("blocks")),
            col("blocks"),
        )
        tile_vectors = tiles.select("tile", "side", "table", "id").join(vertices, "id")
        find_links = partial(_find_cosine_links, signs, min_cosine)
        links = scratch.store(
            map_groups(
                tile_vectors,
                ["tile", "id"],
                find_links,
                "id long, root long, links long",
            )
        ).rows

        components = connected_components(links.select("id", "root"), scratch)
        link_counts = digest_groups.rows.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        labels = scratch.store(
            with_component(link_counts, components).select(
                "digest", "root", n_links.alias("n_links")
            )
        )
        root = coalesce("root", "vec_id")
        result = labels.attach_to(digests, "digest", "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            root.alias("component_id"),
            (root == col("vec_id")).alias("kept"),
        )
        return scratch.keep(result).rows


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid over- or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash(signs: SignTables, batches: Batches) -> Batches:
    get_planes = cache(signs.planes)
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for dimensions in arrays.distinct(lengths):
            rows = batch.filter(lengths == dimensions)
            keys = signs.keys(
                _to_scaled_matrix(rows["embedding"]), get_planes(dimensions)
            )
            key_lists = pa.FixedSizeListArray.from_arrays(
                keys.ravel(), signs.tables
            ).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "dimensions": np.full(len(rows), dimensions),
                    "keys": key_lists,
                }
            )


def _find_cosine_links(
    signs: SignTables, min_cosine: float, batches: Batches
) -> Batches:
    """For each tile member with new links, yield its local component root and the number of newly linked rows."""
    get_planes = cache(signs.planes)
    for batch, bounds in arrays.rebatch_by_key(batches, "tile"):
        ids, copies, sides, tables = (
            batch[name].to_numpy() for name in ("id", "copies", "side", "table")
        )
        roots = ids.copy()
        link_counts = np.zeros_like(ids)
        for start, stop in pairwise(bounds):
            vectors = _to_scaled_matrix(batch["embedding"][start:stop])
            norms = np.linalg.norm(vectors, axis=1)
            adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
            adjacency &= sides[start:stop, None] == -sides[start:stop]
            np.fill_diagonal(adjacency, False)
            active = np.flatnonzero(adjacency.any(axis=1))
            if not len(active):
                continue
            adjacency = adjacency[np.ix_(active, active)]
            row_indices = start + active
            roots[row_indices] = ids[row_indices][find_local_roots(adjacency)]
            for earlier_keys in signs.keys(
                vectors[active], get_planes(vectors.shape[1])
            ).T[: tables[start]]:
                adjacency &= earlier_keys != earlier_keys[:, None]
            link_counts[row_indices] = adjacency @ copies[row_indices]
        yield pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )
