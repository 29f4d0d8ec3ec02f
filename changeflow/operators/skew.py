"""Utilities for handling data skew, so that a hot key is not processed by a single task.

Where possible, rows are reduced per key before the shuffle. When every row must be kept, as in a
join, hot keys are detected first and their rows are processed separately. Tables without hot keys
use the standard plan. Adaptive query execution alone is not enough: it cannot split skewed partitions
in windows, full outer joins, or joins whose other side has just been aggregated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from changeflow.functions.columns import column, columns
from changeflow.functions.compare import row_hash
from changeflow.session import create_small_df

# A key with at most this many rows cannot cause a straggler task, even if it dominates a small table.
MIN_HOT_ROWS = 1_000
# Hot key detection assumes at least this many tasks, even if the session has fewer shuffle partitions.
MIN_TASKS = 8
# Split hot keys into buckets well below one task's share of rows, because several may hash to the same task.
PIECES_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The keys that have more than one shuffle task's share of a table's rows. Falsy if there are none.

    There are fewer hot keys than shuffle tasks regardless of table size, so one row per hot key is
    always safe to broadcast. `tasks_needed` maps each key's hash to the number of tasks its rows would
    fill. A key with a colliding hash is also treated as hot, which does not affect results.
    """

    key_schema: StructType
    tasks_needed: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per key. Triggers a Spark job that reads only the key columns."""
        counts = rows.groupBy(xxhash64(*columns(keys)).alias("hash")).agg(
            count("*").alias("_rows")
        )
        return cls(
            rows.select(*columns(keys)).schema, dict(_filter_hot_keys(counts).collect())
        )

    @classmethod
    def summarised(
        cls, rows: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> tuple[HotKeys, DataFrame]:
        """Like `of`, but also return a small DataFrame of `aggregates` per hot key, computed in the same pass."""
        counts = rows.groupBy(*columns(keys)).agg(
            count("*").alias("_rows"), *aggregates
        )
        hot_keys_df = _filter_hot_keys(counts).withColumn(
            "_hash", xxhash64(*columns(keys))
        )
        arrow_table = hot_keys_df.toArrow()
        tasks_needed = dict(
            zip(
                arrow_table["_hash"].to_pylist(),
                arrow_table["_tasks"].to_pylist(),
                strict=True,
            )
        )
        summary = rows.sparkSession.createDataFrame(
            arrow_table, hot_keys_df.schema
        ).drop("_hash", "_tasks")
        return cls(rows.select(*columns(keys)).schema, tasks_needed), summary

    def __bool__(self) -> bool:
        return bool(self.tasks_needed)

    @property
    def pieces(self) -> int:
        """The total number of buckets to split the rows of all hot keys into."""
        return PIECES_PER_TASK * sum(self.tasks_needed.values())

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any DataFrame that has the key columns into regular rows and hot key rows."""
        is_hot = self._hash().isin(*self.tasks_needed)
        return rows.filter(~is_hot), rows.filter(is_hot)

    def salted(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across tasks; other rows get 0.

        Salts are assigned round-robin, which also separates identical rows. Each partition is first
        sorted by row hash, so the assignment is deterministic if a task is retried.
        """
        if not self:
            return rows.withColumn(name, lit(0))
        digest = when(col("_salts") > 1, row_hash(rows))
        sorted_rows = (
            self._with_salt_count(rows)
            .withColumn("_digest", digest)
            .sortWithinPartitions("_digest")
        )
        round_robin_index = monotonically_increasing_id() + spark_partition_id()
        return sorted_rows.withColumn(
            name, pmod(round_robin_index, "_salts").cast("int")
        ).drop("_salts", "_digest")

    def under_every_salt(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row once for every salt that `salted` can assign to its key."""
        salts = sequence(lit(0), col("_salts") - 1)
        return (
            self._with_salt_count(rows).withColumn(name, explode(salts)).drop("_salts")
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each regular key is in one partition and each hot key is spread over several.

        This keeps the file count low for writes partitioned by key.
        """
        keys = columns(self.key_schema.names)
        return (
            self.salted(rows, "_salt")
            .repartition(get_shuffle_partitions(rows), *keys, "_salt")
            .drop("_salt")
        )

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.withColumn("_salts", lit(1))
        counts = [
            (key_hash, PIECES_PER_TASK * num_tasks)
            for key_hash, num_tasks in self.tasks_needed.items()
        ]
        salt_counts = create_small_df(
            rows.sparkSession, counts, "_hash bigint, _salts int"
        )
        return (
            rows.join(broadcast(salt_counts), self._hash() == col("_hash"), "left")
            .fillna(1, "_salts")
            .drop("_hash")
        )

    def _hash(self) -> Column:
        return xxhash64(
            *[column(field.name).try_cast(field.dataType) for field in self.key_schema]
        )


def _filter_hot_keys(counts: DataFrame) -> DataFrame:
    rows_per_task = counts.select(
        greatest(F.sum("_rows") / get_shuffle_partitions(counts), lit(MIN_HOT_ROWS))
    ).scalar()
    return (
        counts.withColumn("_tasks", ceil(col("_rows") / rows_per_task))
        .filter("_tasks > 1")
        .drop("_rows")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions, with a minimum of `MIN_TASKS`."""
    spark = rows.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    num_partitions = (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )
    return max(num_partitions, MIN_TASKS)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order, treating null as a regular key value.

    Spark runs this as a partial group limit: each input task emits one row per key,
    so even a hot key's rows are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*columns(keys)).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return rows.select(*columns(keys)).distinct()


def replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times. A row's n copies are generated in about sqrt(n) chunks across all tasks."""
    total = col("_times")
    chunk_size = col("_piece_size")
    chunk_start = col("_piece_start")
    return (
        rows.withColumns({"_times": num_copies, "_piece_size": ceil(sqrt(num_copies))})
        .filter(total > 0)
        .withColumn("_piece_start", explode(sequence(lit(1), total, chunk_size)))
        .repartition(get_shuffle_partitions(rows))
        .withColumn(
            "_copy",
            explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, total))),
        )
        .select(*columns(rows.columns))
    )
