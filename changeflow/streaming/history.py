"""Streaming job that maintains an SCD Type 2 history table from a change feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, floor, lit, unix_seconds

from changeflow.changes import COMMIT_TIME, is_change
from changeflow.functions.columns import all_not_null
from changeflow.operators.history import VALID_TO, to_validity_periods, with_valid_to
from changeflow.sinks.tables import Manifest, Partitioning, Snapshot
from changeflow.streaming.job import TableJob, bucket_by_keys, validate_key_partitioning

DAYS_PER_ERA = 30

_OPEN_PERIOD = "open"


class KeepHistory(TableJob):
    """Stores deduplicated changes, each with the end of its validity period.

    Periods are partitioned by `partitioning`, which must depend only on the keys, and by the 30-day bucket of their
    end time, with open periods stored separately. A change can only shorten a period that extends to its commit time,
    so for each affected key partition a batch reads and rewrites only the open periods and the time buckets from its
    earliest change onward.
    """

    PERIODS = "periods"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        super().__init__(spark, folder)
        self.keys = keys
        self.partitioning = partitioning or bucket_by_keys(keys)

    def read(self) -> DataFrame:
        """Return the history table in the same format as `build_row_history`."""
        return to_validity_periods(self.store.read(self.PERIODS))

    def select(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(is_change() & all_not_null(self.keys))

    def empty_tables(self, empty_df: DataFrame) -> Mapping[str, DataFrame]:
        validate_key_partitioning(empty_df, self.keys, self.partitioning)
        return {self.PERIODS: empty_df.withColumn(VALID_TO, col(COMMIT_TIME))}

    def next_tables(
        self, batch_df: DataFrame, manifest: Manifest
    ) -> Mapping[str, Snapshot]:
        snapshot = manifest[self.PERIODS]
        key_partition_col = self.partitioning.label()
        earliest_buckets = dict(
            batch_df.groupBy(key_partition_col)
            .agg(F.min(_time_bucket(COMMIT_TIME)))
            .collect()
        )

        def is_affected(partition: str) -> bool:
            end_bucket, _, key_partition = partition.partition("_")
            return key_partition in earliest_buckets and (
                end_bucket == _OPEN_PERIOD
                or int(end_bucket) >= earliest_buckets[key_partition]
            )

        affected_partitions = set(filter(is_affected, snapshot.partitions))
        existing_df = self.store.scan(snapshot.only(affected_partitions)).drop(VALID_TO)
        updated_df = with_valid_to(
            batch_df.unionByName(existing_df, allowMissingColumns=True), self.keys
        )
        partition_col = concat_ws(
            "_",
            coalesce(_time_bucket(VALID_TO).cast("string"), lit(_OPEN_PERIOD)),
            key_partition_col,
        )
        return {
            self.PERIODS: self.write_partitions(updated_df, partition_col).over(
                snapshot, affected_partitions
            )
        }


def _time_bucket(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / (DAYS_PER_ERA * 86_400))
