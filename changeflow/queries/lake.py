"""Schemas, keys, and snapshot and replica timestamps for the insurance data lake."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, when

from changeflow.changes import COMMIT_TIME
from changeflow.jobs.groups import CONFIG_SCHEMA
from changeflow.operators.align import union_aligned
from changeflow.operators.reconcile import widen_for_sum
from changeflow.parallel import run_in_parallel
from changeflow.plans.definitions import DESCRIPTION_SCHEMA
from changeflow.plans.progress import EXPORT_STATUS, SYNC_STATUS, StatusTableSpec
from changeflow.session import new_work_folder
from changeflow.sinks.rewrite import write_table
from changeflow.sinks.status import FileStatusTable, StatusTable
from changeflow.sinks.tables import NULL_PARTITION, Partitioning, Snapshot, TableStore
from changeflow.sources.parquet import HISTORY_SCHEMA, ParquetSource
from changeflow.sources.table import SourceRegistry, is_within_bounds

TABLE_KEYS = {
    "accounts": ["account_id"],
    "coverages": ["account_id", "plan_code"],
    "payments": ["payment_id"],
}
AMOUNT_COLUMNS = {"accounts": "balance", "coverages": "premium"}

SNAPSHOT_TIME = datetime(2025, 3, 1, tzinfo=UTC)
REPLICA_TIMES = {
    "accounts": datetime(2025, 2, 1, tzinfo=UTC),
    "coverages": datetime(2025, 2, 15, tzinfo=UTC),
}
RUN_TIME = datetime(2025, 4, 6, 7, tzinfo=UTC)

_ACCOUNT_SCHEMA = (
    "account_id bigint, holder_name string, account_status string, balance decimal(18,2), risk_score double, "
    "is_paperless boolean, opened_on date, address struct<street:string,city:string,postal_code:string>, "
    "tags array<string>, card_token binary, notes string, updated_at timestamp"
)
_COVERAGE_SCHEMA = (
    "account_id bigint, plan_code string, tier tinyint, dependents smallint, premium decimal(10,2), "
    "copay_rate float, starts_on date, ends_on date, sponsor string, updated_at timestamp"
)
_PAYMENT_SCHEMA = (
    "payment_id bigint, account_id bigint, amount_bytes binary, fee_base64 string, paid_text string, "
    "receipt_uri string, line_items array<struct<service_code:string,units:int,charge:decimal(12,2)>>, "
    "extras map<string,string>"
)
_FEED_SCHEMA_TEMPLATE = "_change_id bigint, {}, _change_type string, _commit_version bigint, _commit_timestamp timestamp"

SCHEMAS = {
    "account_changes": _FEED_SCHEMA_TEMPLATE.format(_ACCOUNT_SCHEMA),
    "account_snapshot": _ACCOUNT_SCHEMA,
    "account_replica": _ACCOUNT_SCHEMA,
    "coverage_changes": _FEED_SCHEMA_TEMPLATE.format(
        f"{_COVERAGE_SCHEMA}, network string"
    ),
    "coverage_snapshot": f"{_COVERAGE_SCHEMA}, network string",
    "coverage_replica": f"{_COVERAGE_SCHEMA}, legacy_ref string",
    "payment_changes": _FEED_SCHEMA_TEMPLATE.format(_PAYMENT_SCHEMA),
    "commit_history": HISTORY_SCHEMA,
    "sync_status": SYNC_STATUS.schema,
    "export_status": EXPORT_STATUS.schema,
    "outbound_config": CONFIG_SCHEMA,
    "source_columns": DESCRIPTION_SCHEMA,
}


def partition_by_id_range(table: str) -> Partitioning:
    """Partition by ranges of ten million IDs. New rows get high IDs, so recent changes touch few partitions."""
    return Partitioning("id_range", f"{TABLE_KEYS[table][0]} div 10000000")


def get_dataset_name(table: str, dataset_type: str) -> str:
    """Return the dataset name for a source's changes, snapshot or replica, e.g. `account_changes`."""
    return f"{table.removesuffix('s')}_{dataset_type}"


@dataclass(frozen=True)
class Lake:
    """A data lake directory with one Parquet file or subdirectory per table in `SCHEMAS`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def feed(
        self, table: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read a source's feed with all change types, optionally within an inclusive commit timestamp range."""
        return self.read(get_dataset_name(table, "changes")).filter(
            is_within_bounds(COMMIT_TIME, start, end)
        )

    def source(self, table: str) -> ParquetSource:
        snapshot_name = get_dataset_name(table, "snapshot")
        return ParquetSource(
            self.spark,
            table,
            feed_path=self.path(get_dataset_name(table, "changes")),
            feed_schema=SCHEMAS[get_dataset_name(table, "changes")],
            history_path=self.path("commit_history"),
            snapshot_path=(
                self.path(snapshot_name) if snapshot_name in SCHEMAS else None
            ),
            snapshot_time=SNAPSHOT_TIME,
            feed_outlives_history=True,
        )

    def sources(self) -> SourceRegistry:
        return SourceRegistry(map(self.source, TABLE_KEYS))

    def new_store(self, **seed_datasets: str) -> TableStore:
        """Create a store in the work directory. Each keyword maps a table to the lake dataset that seeds it."""
        store = TableStore(self.spark, new_work_folder(self.spark, "tables"))
        for table, name in seed_datasets.items():
            store.adopt(table, self.path(name), self.read(name).schema)
        return store

    def new_replicas(self, partitioning: Mapping[str, Partitioning]) -> TableStore:
        """Create a store in the work directory with a partitioned copy of each given table's replica."""
        store = self.new_store()
        write_tasks = [
            partial(
                write_table, store, self.read(get_dataset_name(table, "replica")), spec
            )
            for table, spec in partitioning.items()
        ]
        store.publish(
            dict(
                zip(partitioning, run_in_parallel(self.spark, write_tasks), strict=True)
            )
        )
        return store

    def new_status(
        self, spec: StatusTableSpec, *, seeded: bool = True
    ) -> FileStatusTable:
        """Create a status table in the work directory, either seeded from the lake or empty."""
        initial_df = self.read(spec.name) if seeded else None
        return FileStatusTable(
            self.spark, new_work_folder(self.spark, "status"), spec, initial_df
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_table_reports(
    build_report: Callable[[str], DataFrame], tables: Iterable[str] = TABLE_KEYS
) -> DataFrame:
    """Union the per-table reports, adding `table_name` as the first column."""
    return union_all(
        build_report(table).select(lit(table).alias("table_name"), "*")
        for table in tables
    )


def build_total_aggregates(
    df: DataFrame, amount_column: str, count_alias: str, sum_alias: str
) -> list[Column]:
    """Build the control totals used to verify a delivery: row count and sum of the amount column."""
    return [
        count("*").alias(count_alias),
        F.sum(widen_for_sum(df, amount_column)).alias(sum_alias),
    ]


def build_partition_report(
    store: TableStore, before: Snapshot, after: Snapshot, amount_column: str
) -> DataFrame:
    """Report each partition's row counts in both snapshots, its total in `after`, and whether it was rewritten."""
    rewritten_partitions = {
        partition for _, partition in before.folders.items() ^ after.folders.items()
    }
    combined_df = union_aligned(store.scan(before), store.scan(after))
    is_after = col("side") == "right"
    partition_stats_df = combined_df.groupBy(
        before.partitioning.label().alias("folder")
    ).agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        F.sum(when(is_after, widen_for_sum(combined_df, amount_column))).alias(
            "amount_after"
        ),
    )
    partition_label = col("folder")
    return partition_stats_df.withColumns(
        {
            "rewritten": partition_label.isin(rewritten_partitions),
            "folder": nullif(partition_label, lit(NULL_PARTITION)),
        }
    )


def stored_value(
    status: StatusTable, table: str, destination_type: str, name: str
) -> Column:
    """Return a field of the table's current status as a literal column, or null if it has no status row."""
    row = status.get(table, destination_type)
    return lit(row[name] if row else None).cast(status.schema[name].dataType)
