"""Build training batches using length bucketing to minimise padding."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from changeflow.errors import ConfigError
from changeflow.llm.frames import ScratchSpace, deduplicate_by_id
from changeflow.session import create_small_df

_SHARD_SEQUENCES = 1_000_000
_MIN_SHARDS, _MAX_SHARDS = 256, 16_384


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits. Sequences have at most `max_length` tokens and are padded to one of `buckets` lengths.
    A batch has at most `token_budget` tokens, including padding."""

    max_length: int = 2048
    buckets: int = 8
    token_budget: int = 65_536

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ConfigError(
                f"there must be a bucket, and the longest sequence must fit a batch: {self}"
            )


def pack_into_batches(
    lengths_df: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Split documents (doc_id, n_tokens) into sequences and assign them to batches without dropping any tokens.

    Returns one row per sequence: doc_id, `piece` and `first_token` (long documents span several sequences), n_tokens,
    bucket, padded_length, batch_id and `slot` within the batch. Only the last batch of a bucket may be partial.
    Sequences are ordered by a hash of their id, so the result does not depend on partitioning or ties in length.
    A document with a null, zero or negative count yields one row with zero tokens and a null bucket and batch.
    """
    spark = lengths_df.sparkSession
    with ScratchSpace(lengths_df, "packing") as scratch:
        deduped_df = deduplicate_by_id(
            scratch.store(lengths_df.select("doc_id", "n_tokens")).rows
        )
        sequences_df = _split_into_sequences(deduped_df, config.max_length)
        non_empty_df = sequences_df.filter("n_tokens > 0")
        histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
        boundaries = optimal_bucket_boundaries(histogram, config.buckets)

        # Number sequences within each shard of a bucket so that no task has to sort a whole bucket.
        num_shards = min(
            max(sum(histogram.values()) // _SHARD_SEQUENCES, _MIN_SHARDS), _MAX_SHARDS
        )
        sequence_hash = xxhash64("doc_id", "piece")
        bucket = sum(
            ((col("n_tokens") > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )
        sharded_df = non_empty_df.withColumns(
            {"bucket": bucket, "shard": pmod(sequence_hash, lit(num_shards))}
        )
        layout_df = create_small_df(
            spark,
            _plan_batch_layout(
                sharded_df.groupBy("bucket", "shard").count().collect(),
                boundaries,
                config.token_budget,
            ),
            "bucket int, shard long, padded_length long, batch_size long, first_batch long, first_place long",
        )
        row_num = row_number().over(
            Window.partitionBy("bucket", "shard").orderBy(
                sequence_hash, "doc_id", "piece"
            )
        )
        indexed_df = sharded_df.join(
            broadcast(layout_df), ["bucket", "shard"]
        ).withColumn("place", col("first_place") + row_num - 1)
        batched_df = indexed_df.select(
            *sequences_df.columns,
            "bucket",
            "padded_length",
            expr("first_batch + place DIV batch_size").alias("batch_id"),
            (col("place") % col("batch_size")).alias("slot"),
        )
        return scratch.keep(
            batched_df.unionByName(
                sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
            )
        ).rows


def optimal_bucket_boundaries(histogram: dict[int, int], num_buckets: int) -> list[int]:
    """Return up to `num_buckets` padded lengths, in ascending order, that minimise padding for a length histogram."""
    lengths = np.array([0, *sorted(histogram)])
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:])])
    num_buckets = min(num_buckets, len(histogram))
    # cost[b, j]: minimum total tokens, including padding, when b buckets cover the j shortest lengths.
    cost = np.full((num_buckets + 1, len(lengths)), np.inf)
    cost[0, 0] = 0
    backpointers = np.zeros(cost.shape, int)
    for end in range(1, len(lengths)):
        candidate_costs = cost[:-1, :end] + lengths[end] * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    boundaries, end = [], len(histogram)
    for bucket in range(num_buckets, 0, -1):
        boundaries.append(int(lengths[end]))
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    offsets = sequence(
        lit(0).cast("long"),
        greatest(total_tokens - 1, lit(0)),
        lit(max_length).cast("long"),
    )
    sequences_df = lengths_df.select(
        "doc_id", posexplode(offsets).alias("piece", "first_token"), "n_tokens"
    )
    return sequences_df.withColumn(
        "n_tokens", least(total_tokens - col("first_token"), lit(max_length))
    )


def _plan_batch_layout(
    shard_sizes: list[tuple[int, int, int]], boundaries: list[int], token_budget: int
) -> list[tuple]:
    """Return one row per shard: its bucket's padded length, batch size and first batch id, and its offset in it."""
    bucket_sizes, shard_offsets = Counter(), {}
    for bucket, shard, size in sorted(shard_sizes):
        shard_offsets[bucket, shard] = bucket_sizes[bucket]
        bucket_sizes[bucket] += size
    bucket_layouts, first_batch = [], 0
    for bucket, padded_length in enumerate(boundaries):
        batch_size = token_budget // padded_length
        bucket_layouts.append((padded_length, batch_size, first_batch))
        first_batch += -(-bucket_sizes[bucket] // batch_size)
    return [
        (bucket, shard, *bucket_layouts[bucket], offset)
        for (bucket, shard), offset in shard_offsets.items()
    ]
