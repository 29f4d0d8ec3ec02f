"""Source tables backed by a Parquet change log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeflow.changes import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    VERSIONS_FROM,
    VERSIONS_PER_FOLDER,
    is_deliverable,
)
from changeflow.errors import ConfigError
from changeflow.functions.columns import require_columns
from changeflow.plans.definitions import DESCRIPTION_SCHEMA, parse_described_columns
from changeflow.sinks.folders import AppendOnlyFolder
from changeflow.sources.table import (
    SourceTable,
    with_synthetic_change_ids,
    is_within_bounds,
)

HISTORY_SCHEMA = "table_name string, commit_version bigint, commit_timestamp timestamp, operation_name string"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


@dataclass(eq=False)
class ParquetSource(SourceTable):
    """A source backed by Parquet files. Version and timestamp filters are pushed down to the scan.

    The feed must have change type, commit version and commit timestamp columns. Without `_change_id`, identical rows
    are not treated as duplicates and rows within a commit are unordered.

    feed_schema: the feed's schema as a DDL string. Set it if older files lack columns that were added later.
    history_path: commit history by `table_name`. Without it, every run scans the feed's commit columns.
    snapshot_path, snapshot_time: a full snapshot and the time it was taken, used for full loads.
    description_path: catalog descriptions by `table_name`, used for declared string lengths.
    feed_outlives_history: whether the feed retains rows of commits that have expired from the history. If not, a
        window that starts before the oldest listed commit raises `HistoryExpiredError`.
    """

    spark: SparkSession
    name: str
    feed_path: str
    layer: str = "silver"
    feed_schema: str | None = None
    history_path: str | None = None
    snapshot_path: str | None = None
    snapshot_time: datetime | None = None
    description_path: str | None = None
    feed_outlives_history: bool = False

    def __post_init__(self):
        if self.snapshot_path and not self.snapshot_time:
            raise ConfigError(
                f"the snapshot of table {self.name} needs the time at which it was taken"
            )

    @property
    def expires(self) -> bool:
        return bool(self.history_path) and not self.feed_outlives_history

    def feed(self) -> DataFrame:
        return with_synthetic_change_ids(self._stored_rows().drop(VERSIONS_FROM))

    def changes_by_version(self, start: int | None, end: int | None) -> DataFrame:
        """Return the changes in a version range, pruning partitions if the log is partitioned by version."""
        self._require_retained("commit_version", start)
        df = self._stored_rows().filter(
            is_deliverable() & is_within_bounds(COMMIT_VERSION, start, end)
        )
        if VERSIONS_FROM in df.columns:
            df = df.filter(
                is_within_bounds(
                    VERSIONS_FROM, start and start - start % VERSIONS_PER_FOLDER, end
                )
            )
        return with_synthetic_change_ids(df.drop(VERSIONS_FROM))

    def stream(self, **options) -> DataFrame:
        with self._reading("change feed"):
            return with_synthetic_change_ids(
                read_parquet_stream(
                    self.spark, self.feed_path, self._checked_schema, **options
                )
            )

    def history(self) -> DataFrame:
        if not self.history_path:
            return super().history()
        with self._reading("commit history"):
            return self._own_rows(self.history_path, HISTORY_SCHEMA).drop("table_name")

    def snapshot(self, keys: Sequence[str]) -> tuple[DataFrame, datetime | None]:
        if not self.snapshot_path:
            return super().snapshot(keys)
        with self._reading("snapshot"):
            return self.spark.read.parquet(self.snapshot_path), self.snapshot_time

    def declared_types(self) -> dict[str, str]:
        if not self.description_path:
            return {}
        with self._reading("description"):
            columns_df = parse_described_columns(
                self._own_rows(self.description_path, DESCRIPTION_SCHEMA)
            )
            return dict(columns_df.select("name", "data_type").collect())

    @cached_property
    def _checked_schema(self) -> StructType:
        """The feed schema. Files are validated once even with a declared schema, which reads absent columns as null."""
        log_schema = AppendOnlyFolder(self.spark, self.feed_path).declared_schema()
        stored_schema = (
            log_schema
            or self.spark.read.parquet(self.feed_path).drop(VERSIONS_FROM).schema
        )
        require_columns(
            stored_schema.names,
            [CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIME],
            self.feed_path,
        )
        if not self.feed_schema:
            return stored_schema
        declared_schema = StructType.fromDDL(self.feed_schema)
        require_columns(
            stored_schema.names,
            {CHANGE_ID} & set(declared_schema.names),
            self.feed_path,
        )
        return StructType(
            [
                stored_schema[CHANGE_ID] if field.name == CHANGE_ID else field
                for field in declared_schema
            ]
        )

    def _stored_rows(self) -> DataFrame:
        with self._reading("change feed"):
            return self.spark.read.schema(self._checked_schema).parquet(self.feed_path)

    def _own_rows(self, path: str, schema: str) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*StructType.fromDDL(schema).names)
        )
        return df.filter(col("table_name") == self.name)
