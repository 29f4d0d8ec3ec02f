"""Build a change log for a source that only publishes full table snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from changeflow.changes import COMMIT_VERSION
from changeflow.errors import ConfigError
from changeflow.functions.times import to_utc_datetime
from changeflow.operators.align import align_schemas
from changeflow.operators.diff import (
    find_invalid_key_rows,
    diff_as_feed,
    with_change_ids,
)
from changeflow.operators.latest import get_current_rows
from changeflow.parallel import run_in_parallel
from changeflow.session import create_small_df
from changeflow.sinks.folders import BatchFolder, ChangeLog
from changeflow.sources.parquet import HISTORY_SCHEMA, ParquetSource


class SnapshotLog:
    """Records snapshot diffs as commits, using the subdirectories `log`, `history` and `quarantine`.

    A commit is added to the history only after its rows are written, so deliveries never see a partial commit.
    Ingestion is idempotent: repeating a version is a no-op, or completes an interrupted attempt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str, keys: Sequence[str]
    ):
        self.table, self.keys = table, keys
        self.log = ChangeLog(spark, f"{folder}/log")
        self.history = BatchFolder(spark, f"{folder}/history")
        self.quarantine = BatchFolder(spark, f"{folder}/quarantine")

    def source(self, **options) -> ParquetSource:
        """Return the log as a source for syncs, exports and streams."""
        paths = {
            "feed_path": str(self.log.location),
            "history_path": str(self.history.location),
        }
        return ParquetSource(
            self.log.spark, self.table, feed_outlives_history=True, **paths, **options
        )

    def take_copy(
        self, snapshot_df: DataFrame, version: int, committed: datetime
    ) -> None:
        """Diff a snapshot against the log's current state and commit the changes.

        Rows with null or duplicate keys are quarantined, and those keys keep their previous state.
        """
        current_df = empty_df = snapshot_df.filter(lit(False))
        if self.log.declared_schema():
            current_df = get_current_rows(
                self.log.read().filter(col(COMMIT_VERSION) < version), self.keys
            )
        new_df, old_df = align_schemas(snapshot_df, current_df)
        self._commit(
            old_df,
            new_df,
            find_invalid_key_rows(empty_df, snapshot_df, self.keys),
            version,
            committed,
        )

    def take_differences(
        self, old_df: DataFrame, new_df: DataFrame, version: int, committed: datetime
    ) -> None:
        """Commit the diff from `old_df` to `new_df`.

        Rows whose key is invalid on either side are quarantined with a `side` column.
        """
        self._commit(
            old_df,
            new_df,
            find_invalid_key_rows(old_df, new_df, self.keys),
            version,
            committed,
        )

    def _commit(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        rejected_df: DataFrame,
        version: int,
        committed: datetime,
    ) -> None:
        if self._is_listed(version, to_utc_datetime(committed)):
            return
        changes_df = with_change_ids(
            diff_as_feed(old_df, new_df, self.keys, version, committed), self.keys
        )
        rejected_df = rejected_df.withColumn(
            COMMIT_VERSION, lit(version).cast("bigint")
        )
        self.log.declare(changes_df.schema)
        self.quarantine.declare(rejected_df.schema)
        spark = self.log.spark
        run_in_parallel(
            spark,
            [
                lambda: self.log.add(changes_df, version),
                lambda: self.quarantine.add(rejected_df, version),
            ],
        )
        self.history.declare(StructType.fromDDL(HISTORY_SCHEMA))
        self.history.add(
            create_small_df(
                spark,
                [(self.table, version, to_utc_datetime(committed), "COPY")],
                HISTORY_SCHEMA,
            ),
            version,
        )

    def _is_listed(self, version: int, committed: datetime) -> bool:
        if not self.history.declared_schema():
            return False
        is_later = (col("commit_version") > version) | (
            col("commit_timestamp") > committed
        )
        same_version_count, later_commit_count = (
            self.history.read()
            .agg(count_if(col("commit_version") == version), count_if(is_later))
            .first()
        )
        if later_commit_count and not same_version_count:
            raise ConfigError(
                f"version {version} of {self.table} is older than the last commit of its log"
            )
        return bool(same_version_count)
