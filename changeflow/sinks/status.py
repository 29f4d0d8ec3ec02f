"""Status tables that track delivery progress per table and destination type."""

import hashlib
import json
import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit, md5, struct, to_json, zeroifnull
from pyspark.sql.types import StructType, TimestampType

from changeflow.changes import CHANGE_TYPE, MERGE
from changeflow.functions.columns import quoted
from changeflow.functions.serialize import TIMESTAMP_FORMAT_OPTIONS
from changeflow.functions.times import to_utc_datetime
from changeflow.plans.progress import STATUS_KEY, StatusTableSpec
from changeflow.session import create_small_df
from changeflow.sinks.jdbc import Database
from changeflow.sinks.jdbc_destination import CHANGE_TYPE_COLUMN, StagingTable
from changeflow.storage import Location

_INSERT_LOCK = threading.Lock()


class StatusTable(ABC):
    """A status table with one row per table and destination type. It is created on initialization if missing."""

    def __init__(self, spark: SparkSession, layout: StatusTableSpec):
        self.spark = spark
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, using the layout's schema."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, overwriting existing rows even if they are newer."""

    def record(self, *rows: Sequence) -> None:
        """Upsert rows given as sequences of values in the layout's column order."""
        if rows:
            self.upsert(create_small_df(self.spark, rows, self.schema))

    def get(self, table: str, destination_type: str) -> Row | None:
        """Return the row for a table and destination type with timestamps in UTC, or None if there is none."""
        return self._newest_row(self.read(), table, destination_type)

    def _newest_row(
        self, status_df: DataFrame, table: str, destination_type: str
    ) -> Row | None:
        # Compare as a struct to prevent predicate pushdown, as the database might ignore case or trailing spaces.
        matched_df = status_df.filter(
            struct(*STATUS_KEY) == struct(lit(table), lit(destination_type))
        )
        latest_row = matched_df.orderBy(
            *map(desc_nulls_last, self.layout.values)
        ).first()
        if latest_row is None:
            return None
        values = latest_row.asDict()
        return Row(
            **values
            | {
                name: to_utc_datetime(ts)
                for name, ts in values.items()
                if isinstance(ts, datetime)
            }
        )


class FileStatusTable(StatusTable):
    """A status table stored under `root` as one small JSON file per table and destination type.

    Each job atomically replaces only its own table's file, so concurrent jobs do not block or
    overwrite each other. A new table is seeded with the latest rows of `initial`, if given.
    These are stored as Parquet and serve as the fallback for keys that have no file yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: StatusTableSpec,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, layout)
        folder = Location(spark, f"{root}/{layout.name}")
        self._initial = folder / "initial"
        self._recorded = folder / "recorded"
        if not self._recorded.exists():
            if initial is not None:
                # Appending is safe: an interrupted attempt only leaves duplicates, which are dropped on read.
                initial.to(self.schema).write.parquet(str(self._initial), mode="append")
            self._recorded.make_folder()

    def read(self) -> DataFrame:
        status_df = self.spark.read.options(
            mode="FAILFAST", **TIMESTAMP_FORMAT_OPTIONS
        ).json(str(self._recorded), self.schema)
        if not self._initial.exists():
            return status_df
        initial_df = self.layout.newest(self._initial_rows())
        return status_df.unionByName(
            initial_df.join(status_df, list(STATUS_KEY), "left_anti")
        )

    def upsert(self, df: DataFrame) -> None:
        self.record(*self.layout.newest(df.to(self.schema)).collect())

    def record(self, *rows: Sequence) -> None:
        for row in rows:
            entry = json.dumps(
                dict(zip(self.schema.names, row, strict=True)),
                default=_format_utc_timestamp,
            )
            self._file(*row[:2]).publish_text(entry, replace=True)

    def get(self, table: str, destination_type: str) -> Row | None:
        file = self._file(table, destination_type)
        if file.exists():
            entry = json.loads(file.read_text())
            timestamp_cols = [
                field.name
                for field in self.schema
                if isinstance(field.dataType, TimestampType)
            ]
            return Row(
                **entry
                | {
                    name: datetime.fromisoformat(entry[name])
                    for name in timestamp_cols
                    if entry[name]
                }
            )
        return (
            self._newest_row(self._initial_rows(), table, destination_type)
            if self._initial.exists()
            else None
        )

    def _initial_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(self._initial))

    def _file(self, table: str, destination_type: str) -> Location:
        """Return the key's status file. The digest prevents name collisions, e.g. on case-insensitive file systems."""
        digest = hashlib.sha256(
            json.dumps([table, destination_type]).encode()
        ).hexdigest()[:32]
        sanitized_name = re.sub(
            r"\W", "_", f"{table}_{destination_type}", flags=re.ASCII
        )[:100]
        return self._recorded / f"status-{sanitized_name}-{digest}.json"


class CatalogStatusTable(StatusTable):
    """A status table stored in the Spark catalog, where operators can query it as `<schema>.<layout.name>`.

    That name is a view of the last entry per key in `<name>_log`. The log is append-only, so it works with any table
    format and also serves as the run history. A new table is seeded with the latest rows of `initial`.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        layout: StatusTableSpec,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, layout)
        namespace = ".".join(map(quoted, schema.split(".")))
        self.name = f"{namespace}.{layout.name}"
        self._log = f"{namespace}.{layout.name}_log"
        if spark.catalog.tableExists(self.name):
            return
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._log} ({layout.schema}, entry_no bigint)"
        )
        if initial is not None:
            self.upsert(initial)
        keys = ", ".join(STATUS_KEY)
        values = ", ".join(layout.values)
        latest_sql = f"SELECT {keys}, max_by(struct({values}), entry_no) AS last FROM {self._log} GROUP BY {keys}"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT {keys}, last.* FROM ({latest_sql})"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._log)
        return self.spark.table(self.name)

    def upsert(self, df: DataFrame) -> None:
        # Concurrent inserts into the same Parquet table would delete each other's uncommitted files.
        with _INSERT_LOCK:
            self.spark.catalog.refreshTable(self._log)
            entry_no = (
                self.spark.table(self._log)
                .agg(zeroifnull(F.max("entry_no")) + 1)
                .first()[0]
            )
            self.layout.newest(df.to(self.schema)).withColumn(
                "entry_no", lit(entry_no)
            ).write.insertInto(self._log)


class JdbcStatusTable(StatusTable):
    """A status table stored in a database. A new table is seeded with the latest rows of `initial`, if given.

    If the database ignores case or trailing spaces when comparing strings, a digest of
    the exact key values is added to the primary key.
    """

    NAME_LENGTHS = {"table_name": 320, "destination_type": 64, "key_digest": 32}

    def __init__(
        self,
        database: Database,
        layout: StatusTableSpec,
        initial: DataFrame | None = None,
    ):
        super().__init__(database.spark, layout)
        dialect = database.dialect
        self._database = database
        self._key = [*STATUS_KEY, "key_digest"] if dialect.loose_text else [*STATUS_KEY]
        self._types = {
            field.name: dialect.column_type(field.dataType) for field in self.schema
        }
        self._types |= {
            name: dialect.sized_text.format(length=self.NAME_LENGTHS[name])
            for name in self._key
        }
        with database.transaction() as connection:
            is_new = not connection.columns(layout.name)
            if is_new:
                database.create_table(
                    connection, layout.name, self._types, primary_key=self._key
                )
        if is_new and initial is not None:
            self.upsert(initial)

    def read(self) -> DataFrame:
        return self._database.read(self.layout.name).to(self.schema)

    def upsert(self, df: DataFrame) -> None:
        database = self._database
        digest = md5(to_json(struct(*STATUS_KEY)))
        column_types = {**self._types, CHANGE_TYPE: CHANGE_TYPE_COLUMN}
        changes_df = self.layout.newest(df).withColumns(
            {"key_digest": digest, CHANGE_TYPE: lit(MERGE)}
        )
        # Many jobs share a status table, so each upsert uses a uniquely named staging table.
        staging = StagingTable(
            database,
            self.layout.name,
            f"status_{uuid4().hex}",
            column_types,
            frozenset(),
        )
        try:
            database.write_anew(
                staging.name, changes_df.select(*column_types), column_types
            )
            with database.transaction() as connection:
                connection.execute(staging.merge_statement(self._key))
        finally:
            with database.transaction() as connection:
                database.drop_table(connection, staging.name)


def _format_utc_timestamp(moment: datetime) -> str:
    return to_utc_datetime(moment).isoformat(timespec="microseconds")
