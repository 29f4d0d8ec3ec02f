"""Near-duplicate document detection using MinHash LSH banding.

1. Compute a MinHash signature for each text. Documents with identical shingle sets are collapsed into one vertex.
2. Assign vertices that match on an entire signature band to the same bucket.
3. Filter candidates in each bucket by full signature, then fetch their texts and verify them on full shingle sets.
4. Merge the links into connected components with the large-star/small-star algorithm.

An oversized bucket is first split into blocks that are each compared with the member with the smallest id, which
connects a large cluster of near duplicates in linear time. Only members left outside the bucket's largest component
are then compared with all others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    substring,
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
    Table,
    map_batches,
    map_groups,
    deduplicate_by_id,
    exclude_documents,
)
from changeflow.llm.tiles import assign_block, explode_into_tiles

Batches = Iterator[pa.RecordBatch]

_BLOCK_SHINGLES = 1_000_000
_MATRIX_CELLS = 1 << 22
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents are linked when their sets of `shingle_words`-word shingles have a Jaccard similarity of `min_percent`
    or more. With the default bands, the false negative rate is 1 in 20,000 at 0.80 and 1 in 2 million at 0.85.
    `block_size` is the number of bucket members that are compared at once.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 25
    band_rows: int = 5
    block_size: int = 512
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.block_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ConfigError(
                f"sizes must be positive and the similarity a percentage: {self}"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """Matching signature values a candidate needs: five standard deviations below the mean at the threshold."""
        threshold = self.min_percent / 100
        return self.minima * threshold - _SIGNATURE_MARGIN * math.sqrt(
            self.minima * threshold * (1 - threshold)
        )


def near_duplicate_groups(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns doc_id, n_shingles, component_id (the component's smallest id) and kept (doc_id equals component_id).

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than a shingle forms a single shingle. Null, empty and blank texts have no shingles and are never linked.
    """
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    with ScratchSpace(docs, "minhash") as scratch:
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        signatures = scratch.store(
            map_batches(texts, partial(_compute_signatures, settings), schema)
        ).rows
        digest_groups = scratch.store(
            signatures.groupBy("digest")
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        vertex_map = digest_groups.attach_to(
            signatures.drop("signature"), "digest", "left"
        )
        vertex_id = when(col("n_shingles") > 0, col("id"))
        vertex_map = scratch.store(
            vertex_map.select(
                "doc_id", "n_shingles", coalesce(vertex_id, "doc_id").alias("id")
            )
        ).rows
        canonical_ids = vertex_map.filter("id = doc_id AND n_shingles > 0").select(
            "doc_id"
        )
        vertices = scratch.store(
            signatures.join(canonical_ids, "doc_id").select(
                col("doc_id").alias("id"), "n_shingles", "signature"
            )
        )

        components = _find_duplicate_components(
            vertices.rows, texts.withColumnRenamed("doc_id", "id"), settings, scratch
        )
        root = col("root")
        result = with_component(vertex_map, components).select(
            "doc_id",
            "n_shingles",
            root.alias("component_id"),
            (root == col("doc_id")).alias("kept"),
        )
        return scratch.keep(result).rows


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, near_duplicate_groups(docs, settings).filter("NOT kept")
    )


def _find_duplicate_components(
    vertices: DataFrame, texts: DataFrame, settings: MinHash, scratch: ScratchSpace
) -> Table:
    def find_links(tiles: DataFrame) -> DataFrame:
        signatures = tiles.select("tile", "id", "band", "root").join(
            vertices.select("id", "signature"), "id"
        )
        candidates = scratch.store(
            map_groups(
                signatures,
                ["tile"],
                partial(_filter_candidates, settings),
                "tile long, id long",
            )
        )
        candidate_texts = candidates.join(texts, "id")
        return map_groups(
            candidate_texts,
            ["tile", "id"],
            partial(_verify_candidates, settings),
            "id long, root long",
        )

    band_bytes = 2 * settings.band_rows
    banded = vertices.withColumn(
        "band", explode(sequence(lit(0), lit(settings.bands - 1)))
    ).select(
        xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "id",
        # Size blocks by member count or, for long texts, by total shingle count.
        greatest("n_shingles", lit(_BLOCK_SHINGLES // settings.block_size)).alias(
            "load"
        ),
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("id").alias("leader"),
        ceil(F.sum("load") / _BLOCK_SHINGLES).alias("blocks"),
    )
    buckets = scratch.store(bucket_stats.filter("size > 1").drop("size"))
    members = scratch.store(buckets.attach_to(banded, "bucket")).rows

    blocks = members.withColumn("tile", xxhash64("bucket", assign_block(col("blocks"))))
    leaders = (
        blocks.filter("blocks > 1")
        .select("tile", "band", col("leader").alias("id"))
        .distinct()
    )
    tiles = (
        blocks.filter("blocks = 1 OR id != leader")
        .select("tile", "band", "id")
        .union(leaders)
    )
    components = connected_components(
        find_links(tiles.withColumn("root", col("id"))), scratch
    )

    oversized_buckets = members.filter("blocks > 1").select(
        "bucket", "band", "id", "load"
    )
    if oversized_buckets.isEmpty():
        return components
    remaining = _remaining_tiles(
        scratch.store(with_component(oversized_buckets, components)).rows, scratch
    )
    return connected_components(components.rows.union(find_links(remaining)), scratch)


def _remaining_tiles(oversized_buckets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build tiles covering every pair in each oversized bucket, except pairs within its largest component."""
    component_loads = oversized_buckets.groupBy("bucket", "root").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("bucket").agg(
        max_by("root", struct("load", "root")).alias("largest"),
        ceil(F.max("load") / _BLOCK_SHINGLES).alias("inner_blocks"),
        ceil((F.sum("load") - F.max("load")) / _BLOCK_SHINGLES).alias("outer_blocks"),
    )
    members = scratch.store(layout.filter("outer_blocks > 0")).attach_to(
        oversized_buckets, "bucket"
    )
    in_largest = col("root") == col("largest")
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    block = when(in_largest, n_outer + assign_block(n_inner)).otherwise(
        assign_block(n_outer)
    )
    return explode_into_tiles(
        members, block, when(in_largest, n_outer).otherwise(n_outer + n_inner)
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = arrays.word_hashes(texts, arrays.NOT_BLANK)
    words_left = np.repeat(words.offsets[1:], words.sizes()) - np.arange(
        len(words.values)
    )
    shingles = words.values.copy()
    for offset in range(1, width):
        extended = arrays.combine_hashes(shingles[:-offset], words.values[offset:])
        np.copyto(shingles[:-offset], extended, where=words_left[:-offset] > offset)
    hashes_per_text = arrays.RaggedArray(shingles, words.offsets).lists()
    return [
        arrays.distinct(hashes[: max(len(hashes) - width + 1, 1)])
        for hashes in hashes_per_text
    ]


def _compute_signatures(settings: MinHash, batches: Batches) -> Batches:
    """Compute MinHash signatures with multiply-add-shift universal hashing, keeping 16 bits of each minimum."""
    rng = np.random.default_rng(settings.seed)
    multipliers, addends = rng.integers(
        1 << 64, size=(2, settings.minima), dtype=np.uint64
    )
    for batch in arrays.split_batches(batches):
        sets = _shingle_sets(batch["text"], settings.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        nonempty = np.flatnonzero(sizes)
        keys = np.concatenate(sets) >> 32
        starts = arrays.sizes_to_offsets(sizes)[nonempty]
        minima, hashes = np.zeros(
            (settings.minima, len(sets)), np.uint64
        ), np.empty_like(keys)
        for row, multiplier, addend in zip(minima, multipliers, addends, strict=True):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            row[nonempty] = np.minimum.reduceat(hashes, starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    blake2b(shingles, digest_size=16).digest() for shingles in sets
                ],
                "signature": [
                    signature.tobytes() for signature in (minima.T >> 32).astype("<u2")
                ],
            }
        )


def _filter_candidates(settings: MinHash, batches: Batches) -> Batches:
    """Keep the members that have at least one candidate match in their tile."""
    for batch, bounds in arrays.rebatch_by_key(batches, "tile"):
        signatures = (
            arrays.text_bytes(batch["signature"])
            .values.view("<u2")
            .reshape(-1, settings.minima)
        )
        bands, roots = batch["band"].to_numpy(), batch["root"].to_numpy()
        candidate_masks = [
            _has_candidate_match(
                signatures[start:stop], roots[start:stop], bands[start], settings
            )
            for start, stop in pairwise(bounds)
        ]
        yield batch.select(["tile", "id"]).filter(np.concatenate(candidate_masks))


def _has_candidate_match(
    signatures: np.ndarray, roots: np.ndarray, band: int, settings: MinHash
) -> np.ndarray:
    """Flag signatures similar to one in another component, ignoring pairs that collided in an earlier band."""
    count = len(signatures)
    minima = np.ascontiguousarray(signatures.T)
    chunk_size = max(_MATRIX_CELLS // signatures.size, 1)
    has_match = np.zeros(count, bool)
    for start in range(0, count, chunk_size):
        rows = slice(start, start + chunk_size)
        equal = minima[:, rows, None] == minima[:, None, start:]
        by_band = equal.reshape(settings.bands, settings.band_rows, -1, count - start)
        similar = equal.sum(axis=0, dtype=np.uint16) >= settings.min_agreement
        pairs = (
            similar
            & ~by_band[:band].all(axis=1).any(axis=0)
            & (roots[rows, None] != roots[start:])
        )
        has_match[rows] |= pairs.any(axis=1)
        has_match[start:] |= pairs.any(axis=0)
    return has_match


def _verify_candidates(settings: MinHash, batches: Batches) -> Batches:
    """Check exact Jaccard similarity within each tile and link each member to its local component root."""
    for batch, bounds in arrays.rebatch_by_key(batches, "tile"):
        texts, ids = batch["text"], batch["id"].to_numpy()
        sets = (
            hashes
            for rows in arrays.slice_by_bytes(texts)
            for hashes in _shingle_sets(texts[rows], settings.shingle_words)
        )
        roots = np.empty_like(ids)
        for start, stop in pairwise(bounds):
            tile_sets = [next(sets) for _ in range(start, stop)]
            sizes = np.array([len(shingles) for shingles in tile_sets])
            intersections = _intersection_sizes(tile_sets)
            adjacency = 100 * intersections >= settings.min_percent * (
                sizes + sizes[:, None] - intersections
            )
            roots[start:stop] = ids[start:stop][find_local_roots(adjacency)]
        yield pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices. Only off-diagonal entries are valid."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    freqs = np.diff(arrays.run_offsets(values[order]))
    shared_freqs = freqs[freqs > 1]
    set_ids = set_ids[np.repeat(freqs > 1, freqs)]
    shingle_ids = np.repeat(np.arange(len(shared_freqs)), shared_freqs)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(shared_freqs), chunk_size):
        entries = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        membership = np.zeros(
            (len(sets), min(chunk_size, len(shared_freqs) - start)), np.float32
        )
        membership[set_ids[entries], shingle_ids[entries] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections
