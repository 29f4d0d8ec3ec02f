"""Trigram, bigram and unigram corpus statistics for Kneser-Ney smoothing.

Each bigram is hashed to a shard along with its left and right neighbouring words, which is all the data needed to
count the bigram and its trigrams. Records are pre-aggregated per batch and shuffled as packed binary blocks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from changeflow.llm import arrays
from changeflow.llm.frames import ScratchSpace, Table, map_batches
from changeflow.operators.skew import get_shuffle_partitions

# A pair packs the first word id into the high 32 bits and the second into the low 32 bits.
LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Follower statistics per context: total count, pruned count, and the number of retained n-grams with count 1, 2 or 3+.
FOLLOWER_COLUMNS = ("total", "pruned", "ones", "twos", "more")

_START, _END = np.uint64(0), np.uint64(1)
_SHARD_BYTES = 4 << 20
_NUM_PASSES = 3
_COUNT_COLUMNS = ("length", "pair", "word", "count", "seen", *FOLLOWER_COLUMNS)
_BLOCK_FIELDS = {"pairs": np.uint64, "words": np.uint32, "counts": np.uint32}
_BLOCK_SCHEMA = "shard int, side string, pairs binary, words binary, counts binary"


def padded_word_ids(texts: pa.Array) -> arrays.RaggedArray:
    """Encode each text as 32-bit word ids, padded with two start tokens and one end token.

    Words are split on ASCII whitespace, with A-Z lowercased. Words whose ids collide are treated as the same word.
    """
    words = arrays.word_hashes(texts, arrays.NOT_BLANK)
    offsets = words.offsets + 3 * np.arange(len(words.offsets))
    padded = np.full(offsets[-1], _START)
    padded[np.arange(len(words.values)) + 3 * words.owners() + 2] = np.maximum(
        words.values >> 32, _END + 1
    )
    padded[offsets[1:] - 1] = _END
    return arrays.RaggedArray(padded, offsets)


def count_ngrams(
    texts_df: DataFrame, min_count: int, scratch: ScratchSpace
) -> list[Table]:
    """Count n-grams and return tables with four row types, identified by `length`. `seen` is the raw frequency.

    3: a trigram (pair, word) seen at least `min_count` times, with its `count` and its context's follower statistics.
    2: a retained bigram (pair), with its continuation `count` (distinct preceding words) and follower statistics.
    1: a per-shard partial aggregate of the same statistics for a unigram.
    0: a per-shard count of counts: `count` is the number of n-grams of length `pair` whose own count is `word`.

    Shards are processed in multiple passes, so only some of them are on disk at a time.
    """
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    shards = math.ceil(text_bytes / _SHARD_BYTES)
    num_passes = min(
        _NUM_PASSES,
        math.ceil(shards / texts_df.sparkSession.sparkContext.defaultParallelism),
    )
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    def aggregate_blocks(blocks: pa.Table) -> pa.Table:
        return _aggregate_shard(blocks, min_count)

    tables = []
    for shard_ids in np.array_split(np.arange(shards), num_passes):
        blocks_df = map_batches(
            texts_df,
            partial(_partition_ngrams, shards, range(shard_ids[0], shard_ids[-1] + 1)),
            _BLOCK_SCHEMA,
        )
        by_shard = blocks_df.repartitionById(
            min(len(shard_ids), get_shuffle_partitions(texts_df)), "shard"
        ).groupBy("shard")
        tables.append(scratch.store(by_shard.applyInArrow(aggregate_blocks, schema)))
    return tables


def _sum_counts(
    pairs: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum counts by (pair, word) and return the groups in ascending key order."""
    order = np.argsort(pairs)
    pairs = pairs[order]
    words = words[order]
    counts = counts[order]
    order = np.argsort(
        arrays.RaggedArray(pairs, arrays.run_offsets(pairs)).owners() << 32 | words,
        kind="stable",
    )
    words = words[order]
    offsets = arrays.run_offsets(pairs, words)
    return (
        pairs[offsets[:-1]],
        words[offsets[:-1]],
        arrays.RaggedArray(counts[order], offsets).sums(),
    )


def _assign_shards(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (arrays.mix64(pairs) >> 32) * shards >> 32


def _partition_ngrams(
    shards: int, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _SHARD_BYTES // 2):
        word_ids = padded_word_ids(batch["text"]).values
        pairs = np.roll(word_ids, 1) << 32 | word_ids
        is_target = word_ids != _START
        shard_ids = _assign_shards(pairs, shards)
        in_current_pass = (shard_ids >= wave.start) & (shard_ids < wave.stop)
        end_indices = np.flatnonzero(is_target & in_current_pass)
        yield _pack_blocks(
            "left", pairs[end_indices], word_ids[end_indices - 2], shards
        )
        end_indices = np.flatnonzero(is_target & np.roll(in_current_pass, 1))
        yield _pack_blocks(
            "right", pairs[end_indices - 1], word_ids[end_indices], shards
        )


def _pack_blocks(
    side: str, pairs: np.ndarray, words: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack pairs, their neighbouring words on `side` and their counts into binary arrays, one row per shard."""
    fields = _sum_counts(pairs, words.astype(np.uint32), np.ones(len(pairs), np.uint8))
    shard_ids = _assign_shards(fields[0], shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = arrays.run_offsets(shard_ids[order])
    packed = {
        "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
        "side": pa.repeat(side, len(offsets) - 1),
    }
    for (name, dtype), values in zip(_BLOCK_FIELDS.items(), fields, strict=True):
        values = values[order].astype(dtype)
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values),
        ]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(packed)


def _unpack_blocks(blocks: pa.Table, side: str) -> tuple[np.ndarray, ...]:
    side_blocks = blocks.filter(pc.equal(blocks["side"], side))
    fields = (
        arrays.text_bytes(side_blocks[name].combine_chunks()).values.view(dtype)
        for name, dtype in _BLOCK_FIELDS.items()
    )
    return _sum_counts(*fields)


def _follower_stats(
    counts: np.ndarray, keep_mask: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    stats = (
        counts,
        counts * ~keep_mask,
        keep_mask & (counts == 1),
        keep_mask & (counts == 2),
        keep_mask & (counts > 2),
    )
    return {
        name: arrays.RaggedArray(stat, offsets).sums()
        for name, stat in zip(FOLLOWER_COLUMNS, stats, strict=True)
    }


def _rows(length: int, **columns: np.ndarray) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    columns["length"] = np.full(num_rows, length)
    return pa.table(
        {
            name: columns.get(name, np.zeros(num_rows)).astype(np.int64)
            for name in _COUNT_COLUMNS
        }
    )


def _count_of_counts(length: int, counts: np.ndarray) -> pa.Table:
    return _rows(
        0,
        pair=np.full(4, length),
        word=np.arange(1, 5),
        count=np.bincount(counts[counts < 5], minlength=5)[1:],
    )


def _aggregate_shard(blocks: pa.Table, min_count: int) -> pa.Table:
    """Compute one shard's retained trigrams and bigrams, partial unigram statistics and counts of counts."""
    (contexts, next_words, counts), suffixes = (
        _unpack_blocks(blocks, "right"),
        _unpack_blocks(blocks, "left")[0],
    )
    pairs = arrays.distinct(np.concatenate((contexts, suffixes)))
    context_offsets = _key_offsets(contexts, pairs)
    continuations = np.diff(_key_offsets(suffixes, pairs))

    keep = counts >= min_count
    follower_stats = _follower_stats(counts, keep, context_offsets)
    context_indices = np.searchsorted(pairs, contexts[keep])
    context_stats = {
        name: values[context_indices] for name, values in follower_stats.items()
    }
    trigrams = _rows(
        3,
        pair=contexts[keep],
        word=next_words[keep],
        count=counts[keep],
        seen=counts[keep],
        **context_stats,
    )

    # A bigram that ends a text has no followers, so fall back to its continuation count.
    frequencies = np.maximum(follower_stats["total"], continuations)
    keep = (frequencies >= min_count) | (pairs & LOW_32_MASK == _END)
    bigram_stats = {name: values[keep] for name, values in follower_stats.items()}
    bigrams = _rows(
        2,
        pair=pairs[keep],
        count=continuations[keep],
        seen=frequencies[keep],
        **bigram_stats,
    )

    second_words = np.sort(pairs[continuations > 0] & LOW_32_MASK)
    words = arrays.distinct(np.concatenate((pairs >> 32, second_words)))
    word_offsets = _key_offsets(pairs >> 32, words)
    word_continuations = np.diff(_key_offsets(second_words, words))
    unigram_stats = _follower_stats(continuations, keep, word_offsets)
    unigrams = _rows(
        1,
        word=words,
        count=word_continuations,
        seen=arrays.RaggedArray(frequencies, word_offsets).sums(),
        **unigram_stats,
    )
    return pa.concat_tables(
        [
            trigrams,
            bigrams,
            unigrams,
            _count_of_counts(3, counts),
            _count_of_counts(2, continuations),
        ]
    )


def _key_offsets(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's start offset in `sorted_values`, then the array length. Every value must be in `keys`."""
    return np.append(np.searchsorted(sorted_values, keys), len(sorted_values))
