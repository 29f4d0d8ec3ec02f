"""Track delivery progress with watermarks: commit timestamps for syncs and commit versions for exports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from changeflow.changes import COMMIT_TIME, COMMIT_VERSION
from changeflow.functions.times import to_utc_datetime

# The `destination_type` values used in config and status tables.
DATABASE_DESTINATION = "sqlserver"
FILE_DESTINATION = "s3"

STATUS_KEY = ("table_name", "destination_type")


@dataclass(frozen=True)
class StatusTableSpec:
    """A status table's name, schema and value columns, listed in the sort order used to pick the latest row."""

    name: str
    schema: str
    values: tuple[str, ...]

    def newest(self, status: DataFrame) -> DataFrame:
        """Return the latest row per table and destination, as status tables may retain stale rows. Nulls rank lowest."""
        return (
            status.groupBy(*STATUS_KEY)
            .agg(F.max(struct(*self.values)).alias("newest"))
            .select(*STATUS_KEY, "newest.*")
        )

    def newest_for(self, status: DataFrame, destination_type: str) -> DataFrame:
        """Return the latest row per table for the given destination type."""
        return self.newest(
            status.filter(col("destination_type") == destination_type)
        ).drop("destination_type")


SYNC_STATUS = StatusTableSpec(
    "sync_status",
    "table_name string, destination_type string, latest_updated_timestamp timestamp",
    ("latest_updated_timestamp",),
)
EXPORT_STATUS = StatusTableSpec(
    "export_status",
    "table_name string, destination_type string, last_run_time timestamp, last_processed_version bigint",
    ("last_run_time", "last_processed_version"),
)


@dataclass(frozen=True)
class DeliveryProgress:
    """A table's watermark for each destination type; None if it has never been delivered there."""

    exported_version: int | None = None
    synced_to: datetime | None = None

    def pending(self) -> dict[str, Column]:
        """Return a predicate per destination type that matches undelivered feed rows."""
        return {
            FILE_DESTINATION: (
                lit(True)
                if self.exported_version is None
                else col(COMMIT_VERSION) > self.exported_version
            ),
            DATABASE_DESTINATION: (
                lit(True)
                if self.synced_to is None
                else col(COMMIT_TIME) > self.synced_to
            ),
        }

    def still_needed(self) -> Column:
        """Return a predicate for feed rows that the next run will read. Syncs reread the commit at their watermark."""
        if self.exported_version is None or self.synced_to is None:
            return lit(True)
        return (col(COMMIT_VERSION) > self.exported_version) | (
            col(COMMIT_TIME) >= self.synced_to
        )


def get_delivery_progress(
    tables: Sequence[str], export_status: DataFrame, sync_status: DataFrame
) -> dict[str, DeliveryProgress]:
    """Collect the given tables' watermarks to the driver so that filters on them are pushed down to the file scan."""
    exported = EXPORT_STATUS.newest_for(export_status, FILE_DESTINATION)
    synced = SYNC_STATUS.newest_for(sync_status, DATABASE_DESTINATION)
    watermarks = exported.join(synced, "table_name", "full").filter(
        col("table_name").isin(*tables)
    )
    rows = watermarks.select(
        "table_name", "last_processed_version", "latest_updated_timestamp"
    ).collect()
    progress_by_table = {
        table: DeliveryProgress(version, to_utc_datetime(synced_to))
        for table, version, synced_to in rows
    }
    return {table: progress_by_table.get(table, DeliveryProgress()) for table in tables}
