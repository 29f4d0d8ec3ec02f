"""Exact substring deduplication of a corpus using sharded run-length indexes.

A whole corpus is too large to index in one task, so it is partitioned to colocate identical substrings:

1. Each window of `min_bytes` gets an anchor (minimizer): the minimum hash of its substrings of half that length.
   Identical windows have identical anchors, so windows whose anchor occurs only once need no indexing.
2. The remaining windows are grouped into passages and routed to their anchor's shard. The shard key is derived from
   one occurrence of the anchor, so copies of a passage land intact in the same shard, where they compress well.
3. Identical passages are counted and deduplicated. Each shard builds its index, streams the matching statistics and
   flags the positions where the match length reaches `min_bytes`.

A frequent anchor that appears in many different contexts causes skew. Passages from oversized shards go through a
second pass with whole windows as anchors, which keeps every shard small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from changeflow.errors import ConfigError
from changeflow.llm import arrays
from changeflow.llm.frames import (
    ScratchSpace,
    Table,
    content_digest,
    map_batches,
    map_groups,
    deduplicate_by_id,
)
from changeflow.llm.run_length_index import RunLengthIndex

Batches = Iterator[pa.RecordBatch]

_SPANS_TYPE = "array<struct<start:int,stop:int>>"
_RUN_SCHEMA = "anchor long, piece long, first int, windows int, twice boolean"
_PASSAGE_SCHEMA = "shard long, doc_id long, start int, stop int, text binary"
_STRETCH_BITS = 13
_MAX_RUN_LENGTH = 512
_OCCURRENCE_THRESHOLD = 16
_INDEX_BYTES = 1 << 16
_ANCHOR_SLICE_BYTES = 1 << 15
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


@dataclass(frozen=True)
class _SearchContext:
    min_bytes: int
    shard_bytes: int
    scratch: ScratchSpace


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap or fall within one document, but never cross document
    boundaries. All occurrences are removed, including the first. Returns doc_id, n_bytes, `spans` (maximal removed
    ranges as [start, stop)) and `kept` (the remaining bytes, which may be cut mid-character). Nothing is removed from
    null, empty or short texts. Shards larger than `shard_bytes` are split further; this does not affect the result.
    """
    if min_bytes < 1:
        raise ConfigError("min_bytes must be positive")
    binary_text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), binary_text))
    with ScratchSpace(docs, "repeats") as scratch:
        context = _SearchContext(min_bytes, shard_bytes, scratch)
        pieces = texts.select(
            col("doc_id").alias("piece"), "doc_id", lit(0).alias("start"), "text"
        )
        duplicate_spans = _find_duplicate_spans(pieces, max(min_bytes // 2, 1), context)
        merged_spans = scratch.keep(_merge_spans(duplicate_spans))
    texts_with_spans = texts.join(merged_spans.join_side(), "doc_id", "left")
    return texts_with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans().alias("kept"),
    )


def _find_duplicate_spans(
    pieces: DataFrame, anchor_bytes: int, context: _SearchContext
) -> DataFrame:
    """Return spans (doc_id, start, stop) covering the duplicate windows in `pieces` (piece, doc_id, start, text)."""
    scratch = context.scratch
    passages = _find_candidate_passages(pieces, anchor_bytes, context).rows
    location = struct("doc_id", "start")
    passage_stats = scratch.store(
        passages.groupBy(
            "digest", "shard", (col("stop") - col("start")).alias("bytes")
        ).agg(count("*").alias("copies"), F.min(location).alias("first"))
    ).rows
    duplicates = scratch.store(
        passage_stats.filter("copies > 1").select("digest", "first")
    )
    spans = duplicates.attach_to(passages.drop("shard", "text"), "digest").select(
        "doc_id", "start", "stop"
    )
    deduped = duplicates.attach_to(passages, "digest", "left").filter(
        col("first").isNull() | (col("first") == location)
    )
    deduped = deduped.select("shard", "doc_id", "start", "text")

    if anchor_bytes < context.min_bytes:
        shard_sizes = passage_stats.groupBy("shard").agg(F.sum("bytes").alias("bytes"))
        skewed_shards = scratch.store(
            shard_sizes.filter(col("bytes") > context.shard_bytes).select("shard")
        )
        if skewed_shards.count:
            skewed_passages = skewed_shards.attach_to(deduped, "shard").drop("shard")
            skewed_pieces = scratch.store(
                skewed_passages.select(
                    monotonically_increasing_id().alias("piece"), "*"
                )
            )
            spans = spans.union(
                _find_duplicate_spans(skewed_pieces.rows, context.min_bytes, context)
            )
            deduped = skewed_shards.attach_to(deduped, "shard", "left_anti")
    matches = map_groups(
        deduped,
        ["shard"],
        partial(_find_match_runs, context.min_bytes),
        "doc_id long, start int, stop int",
    )
    return spans.union(scratch.store(matches).rows)


def _find_candidate_passages(
    pieces: DataFrame, anchor_bytes: int, context: _SearchContext
) -> Table:
    """Return candidate passages with their shard keys. Each possibly duplicated window is in exactly one passage."""
    scratch = context.scratch
    find_anchors = partial(_find_anchor_runs, context.min_bytes, anchor_bytes)
    runs = scratch.store(
        map_batches(pieces.select("piece", "text"), find_anchors, _RUN_SCHEMA)
    )
    # A home shard is an 8 KiB range of one piece. A frequent anchor gets its own shard, where copies are deduplicated.
    home_shard = shiftleft(shiftright(xxhash64("piece"), 20), 20) + shiftright(
        "first", _STRETCH_BITS
    )
    anchor_stats = runs.rows.groupBy("anchor").agg(
        F.sum(1 + col("twice").cast("int")).alias("count"),
        F.min(home_shard).alias("home"),
    )
    shard_key = when(col("count") <= _OCCURRENCE_THRESHOLD, col("home")).otherwise(
        col("anchor")
    )
    anchor_shards = scratch.store(
        anchor_stats.filter("count > 1").select("anchor", shard_key.alias("shard"))
    )
    runs_by_piece = scratch.store(
        anchor_shards.join_salted(runs.rows.drop("twice"), "anchor")
        .groupBy("piece")
        .agg(
            sort_array(collect_list(struct("first", "windows", "shard"))).alias("runs")
        )
    )
    runs.remove()
    pieces_with_runs = runs_by_piece.sift(pieces, "piece").join(
        runs_by_piece.rows, "piece"
    )
    passages = map_batches(
        pieces_with_runs, partial(_extract_passages, context.min_bytes), _PASSAGE_SCHEMA
    )
    return scratch.store(passages.withColumn("digest", content_digest(col("text"))))


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) steps. The last step's halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_window_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * arrays.GOLDEN_RATIO_64
    combined ^= combined >> 29
    combined += right
    combined *= arrays.GOLDEN_RATIO_64
    return combined


def _find_anchor_runs(min_bytes: int, anchor_bytes: int, batches: Batches) -> Batches:
    """Yield runs of consecutive windows that share an anchor. `twice` flags runs in which the anchor may repeat."""
    for batch in arrays.split_batches(batches, _ANCHOR_SLICE_BYTES):
        data, offsets = arrays.text_bytes(batch["text"])
        hashes = _rolling_reduce(
            data + np.uint64(1), anchor_bytes, _combine_window_hashes
        )
        anchors = _rolling_reduce(hashes, min_bytes - anchor_bytes + 1, np.minimum)
        start_limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
        bounds = arrays.distinct(
            np.concatenate((arrays.run_offsets(anchors), offsets, start_limits))
        )
        row_ids = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] < start_limits[row_ids]
        # Periodic text never changes anchor. Fixed-size chunks reduce it to a few passages with many duplicates.
        chunks = arrays.RaggedArray(
            bounds,
            arrays.sizes_to_offsets(is_valid * -(-np.diff(bounds) // _MAX_RUN_LENGTH)),
        )
        run_ids = chunks.owners()
        starts = bounds[run_ids] + _MAX_RUN_LENGTH * (
            np.arange(len(run_ids)) - chunks.offsets[run_ids]
        )
        row_ids = row_ids[run_ids]
        stops = np.minimum(starts + _MAX_RUN_LENGTH, bounds[run_ids + 1])
        yield pa.record_batch(
            {
                "anchor": anchors[starts].view(np.int64),
                "piece": batch["piece"].take(row_ids),
                "first": (starts - offsets[row_ids]).astype(np.int32),
                "windows": (stops - starts).astype(np.int32),
                "twice": _is_repeated(hashes, anchors[starts]),
            }
        )


def _is_repeated(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the `targets` that occur more than once in `hashes`."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[targets.astype(np.uint16)] = True
    candidates = np.sort(hashes[prefilter[hashes.astype(np.uint16)]])
    return (
        np.searchsorted(candidates, targets, side="right")
        - np.searchsorted(candidates, targets)
        > 1
    )


def _extract_passages(min_bytes: int, batches: Batches) -> Batches:
    """Merge adjacent runs assigned to the same shard and extract their bytes."""
    for batch in arrays.split_batches(batches, 1 << 20):
        data, offsets = arrays.text_bytes(batch["text"])
        row_ids = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        run_starts, run_lengths, shards = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        skipped = run_starts - arrays.sizes_to_offsets(run_lengths)[:-1]
        bounds = arrays.run_offsets(
            row_ids,
            shards,
            skipped,
            np.where(run_lengths == _MAX_RUN_LENGTH, run_starts, -1),
        )
        first, last = bounds[:-1], bounds[1:] - 1
        row_ids, starts, stops = (
            row_ids[first],
            run_starts[first],
            run_starts[last] + run_lengths[last] + (min_bytes - 1),
        )
        texts = [
            data[start:stop].tobytes()
            for start, stop in zip(offsets[row_ids] + starts, offsets[row_ids] + stops)
        ]
        piece_starts = batch["start"].to_numpy()[row_ids]
        yield pa.record_batch(
            {
                "shard": shards[first],
                "doc_id": batch["doc_id"].take(row_ids),
                "start": piece_starts + starts,
                "stop": piece_starts + stops,
                "text": pa.array(texts, pa.binary()),
            }
        )


def _find_match_runs(min_bytes: int, batches: Batches) -> Batches:
    """Index whole shards, batching small ones together, and yield spans covered by matches of at least `min_bytes`."""
    for batch, bounds in arrays.rebatch_by_key(batches, "shard"):
        shard_sizes = np.diff(arrays.text_bytes(batch["text"]).offsets[bounds])
        for shard_slice in arrays.slice_by_size(shard_sizes, _INDEX_BYTES):
            passages = batch[bounds[shard_slice.start] : bounds[shard_slice.stop]]
            data, offsets = arrays.text_bytes(passages["text"])
            text = np.insert(
                data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
            )
            text[-1] = _END
            offsets = offsets + np.arange(len(offsets))
            remaining_bytes = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
                len(text)
            )
            is_match = (
                np.minimum(
                    RunLengthIndex.of(text).matching_statistics(), remaining_bytes
                )
                >= min_bytes
            )
            starts, stops = (
                np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
            )
            row_ids = np.searchsorted(offsets, starts, side="right") - 1
            shift = passages["start"].to_numpy()[row_ids] - offsets[row_ids]
            yield pa.record_batch(
                {
                    "doc_id": passages["doc_id"].take(row_ids),
                    "start": (starts + shift).astype(np.int32),
                    "stop": (stops + shift + min_bytes - 1).astype(np.int32),
                }
            )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and stops are sorted independently; a gap occurs wherever a stop precedes the next start.
    """
    endpoints = spans.groupBy("doc_id").agg(
        *(
            sort_array(collect_list(endpoint)).alias(f"{endpoint}s")
            for endpoint in ("start", "stop")
        )
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(get("stops", i - 1) < start, lit(True))
    )
    stops = F.filter(
        "stops", lambda stop, i: coalesce(stop < get("starts", i + 1), lit(True))
    )
    return endpoints.select(
        "doc_id", arrays_zip(starts, stops).cast(_SPANS_TYPE).alias("spans")
    )


def _text_outside_spans() -> Column:
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), length("text"))
    segments = zip_with(
        starts, stops, lambda start, stop: substring("text", start + 1, stop - start)
    )
    # Casting between binary and string preserves the raw bytes.
    return array_join(segments.cast("array<string>"), "").cast("binary")
