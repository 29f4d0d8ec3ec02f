"""Streaming jobs that write a change feed to a target table or to export files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, when

from changeflow.changes import (
    COMMIT_VERSION,
    DELETE,
    is_change,
    is_deliverable,
    has_change_type,
)
from changeflow.functions.columns import all_not_null
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.staging import drop_change_columns
from changeflow.plans.progress import FILE_DESTINATION
from changeflow.sinks.folders import BatchFolder
from changeflow.sinks.rewrite import get_partition_values
from changeflow.sinks.status import StatusTable
from changeflow.sinks.tables import Manifest, Partitioning, Snapshot
from changeflow.streaming.job import (
    StreamJob,
    TableJob,
    bucket_by_keys,
    validate_key_partitioning,
)


@dataclass(frozen=True)
class VersionProgress:
    """Tracks a table's last processed version in a status table. Jobs update it after publishing each batch."""

    status: StatusTable
    table: str
    destination_type: str = FILE_DESTINATION

    def advance(self, batch_df: DataFrame) -> None:
        """Advance the high-water mark to the batch's maximum commit version. Late rows never lower it."""
        batch_version = batch_df.agg(F.max(COMMIT_VERSION)).first()[0]
        status_row = self.status.get(self.table, self.destination_type)
        stored_version = status_row.last_processed_version if status_row else None
        if batch_version is not None and (
            stored_version is None or batch_version > stored_version
        ):
            self.status.record(
                (self.table, self.destination_type, datetime.now(UTC), batch_version)
            )


class ApplyChanges(TableJob):
    """Maintains the `target` table with the latest change for each non-deleted key.

    The `deleted` table holds tombstones so that an older, late-arriving change cannot restore a deleted row.
    Both tables use `partitioning`, which must depend only on the keys. Each batch rewrites only affected partitions.
    """

    TARGET = "target"
    DELETED = "deleted"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        progress: VersionProgress | None = None,
        partitioning: Partitioning | None = None,
    ):
        super().__init__(spark, folder)
        self.keys = keys
        self.progress = progress
        self.partitioning = partitioning or bucket_by_keys(keys)

    def latest(self) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        manifest = self.store.manifest()
        return self.store.scan(manifest[self.TARGET]).unionByName(
            self.store.scan(manifest[self.DELETED])
        )

    def read(self) -> DataFrame:
        """Return the current rows with a plain scan of the target table."""
        return self.store.read(self.TARGET)

    def select(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(is_change())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        if self.progress:
            self.progress.advance(batch_df)

    def empty_tables(self, empty_df: DataFrame) -> Mapping[str, DataFrame]:
        validate_key_partitioning(empty_df, self.keys, self.partitioning)
        return {self.TARGET: empty_df, self.DELETED: empty_df}

    def next_tables(
        self, batch_df: DataFrame, manifest: Manifest
    ) -> Mapping[str, Snapshot]:
        changes_df = batch_df.filter(all_not_null(self.keys))
        partition_values = get_partition_values(changes_df, self.partitioning)
        affected_partitions = {
            name: [f"{name}-{value}" for value in partition_values]
            for name in (self.TARGET, self.DELETED)
        }
        for name, partitions in affected_partitions.items():
            changes_df = changes_df.unionByName(
                self.store.scan(manifest[name].only(partitions)),
                allowMissingColumns=True,
            )
        # Prefix each partition with its table name so that both tables can be written in one pass.
        table_col = when(has_change_type(DELETE), self.DELETED).otherwise(self.TARGET)
        partition_col = concat_ws("-", table_col, self.partitioning.label())
        snapshot = self.write_partitions(
            get_latest_changes(changes_df, self.keys),
            partition_col,
            gather=len(partition_values) > 1,
        )
        return {
            name: snapshot.only(partitions).over(manifest[name], partitions)
            for name, partitions in affected_partitions.items()
        }


class ExportChanges(StreamJob):
    """Appends each batch to the `export` subfolder as Parquet files, without the change metadata columns."""

    def __init__(
        self, spark: SparkSession, folder: str, progress: VersionProgress | None = None
    ):
        super().__init__(spark, folder)
        self.export = BatchFolder(spark, f"{folder}/export")
        self.progress = progress

    def read(self) -> DataFrame:
        return self.export.read()

    def select(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(is_deliverable())

    def prepare(self, empty_df: DataFrame) -> None:
        self.export.declare(drop_change_columns(empty_df).schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.export.add(drop_change_columns(batch_df), batch_id)
        if self.progress:
            self.progress.advance(batch_df)
