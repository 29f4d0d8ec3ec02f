"""Delta Lake source tables with the change data feed enabled. Requires the Delta Spark connector."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changeflow.changes import is_deliverable
from changeflow.functions.columns import quoted
from changeflow.functions.times import to_utc_datetime
from changeflow.operators.align import destination_name
from changeflow.operators.commits import history_bounds
from changeflow.sources.table import (
    SourceTable,
    with_synthetic_change_ids,
    is_within_bounds,
)


@dataclass(eq=False)
class DeltaSource(SourceTable):
    """A source backed by the Delta table `catalog.layer.name`. Reading a window scans only its commits' files.

    Delta has no sequence number for rows within a commit, so `_change_id` is synthetic.
    This is sufficient for loads, syncs and exports, but not for pairing update pre- and post-images.
    """

    spark: SparkSession
    name: str
    layer: str = "silver"
    catalog: str = "spark_catalog"

    @property
    def identifier(self) -> str:
        return ".".join(map(quoted, (self.catalog, self.layer, self.name)))

    @property
    def expires(self) -> bool:
        return True

    def feed(self) -> DataFrame:
        return self._commits(None, None)

    def stream(self, **options) -> DataFrame:
        with self._reading("change feed"):
            reader = self.spark.readStream.options(readChangeFeed=True, **options)
            return with_synthetic_change_ids(reader.table(self.identifier))

    def changes_by_version(self, start: int | None, end: int | None) -> DataFrame:
        self._require_retained("commit_version", start)
        return self._commits(start, end).filter(is_deliverable())

    def changes_by_time(
        self, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Resolve the timestamps to versions before reading, because Delta rejects timestamps outside its history."""
        self._require_retained("commit_timestamp", start)
        bounds = history_bounds(
            self.history().filter(is_within_bounds("commit_timestamp", start, end))
        ).first()
        if bounds.min_version is not None:
            return self._commits(bounds.min_version, bounds.max_version).filter(
                is_deliverable()
            )
        latest_version = history_bounds(self.history()).first().max_version
        return self._commits(latest_version, latest_version).filter(lit(False))

    def history(self) -> DataFrame:
        with self._reading("commit history"):
            df = self.spark.sql(f"DESCRIBE HISTORY {self.identifier}").select(
                "version", "timestamp", "operation"
            )
            return df.toDF("commit_version", "commit_timestamp", "operation_name")

    def snapshot(self, keys: Sequence[str]) -> tuple[DataFrame, datetime | None]:
        """Read the table pinned to its latest version, so the returned timestamp stays accurate after new commits."""
        bounds = history_bounds(self.history()).first()
        with self._reading("snapshot"):
            return self._table(versionAsOf=bounds.max_version), to_utc_datetime(
                bounds.max_ts
            )

    def declared_types(self) -> dict[str, str]:
        with self._reading("description"):
            rows = self.spark.sql(f"DESCRIBE TABLE {self.identifier}").collect()
            return {destination_name(row.col_name): row.data_type for row in rows}

    def _commits(self, start: int | None, end: int | None) -> DataFrame:
        if start is None:
            start = history_bounds(self.history()).first().min_version
        end_option = {} if end is None else {"endingVersion": end}
        with self._reading("change feed"):
            return with_synthetic_change_ids(
                self._table(readChangeFeed=True, startingVersion=start, **end_option)
            )

    def _table(self, **options) -> DataFrame:
        return self.spark.read.options(**options).table(self.identifier)
