"""Full loads and incremental syncs.

Queries that target a database use an embedded one, so they require a local Spark session. The others
write to Parquet tables and run on any cluster.
"""

from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeflow.changes import CHANGE_ID, CHANGE_TYPE, COMMIT_VERSION
from changeflow.functions.decimals import binary_to_decimal
from changeflow.jobs.export import Exporter, ExportSpec
from changeflow.jobs.groups import GroupRunner
from changeflow.jobs.replicate import Replicator, WorkItem
from changeflow.jobs.snapshots import SnapshotLog
from changeflow.operators.staging import flatten, drop_change_columns
from changeflow.parallel import run_in_parallel
from changeflow.plans.progress import DATABASE_DESTINATION, EXPORT_STATUS, SYNC_STATUS
from changeflow.queries.lake import (
    AMOUNT_COLUMNS,
    TABLE_KEYS,
    REPLICA_TIMES,
    RUN_TIME,
    SNAPSHOT_TIME,
    Lake,
    build_partition_report,
    partition_by_id_range,
    get_dataset_name,
    union_table_reports,
    stored_value,
    build_total_aggregates,
)
from changeflow.session import create_small_df, new_work_folder
from changeflow.sinks.jdbc import embedded_database
from changeflow.sinks.jdbc_destination import JdbcDestination
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.tables import Partitioning, Snapshot, TableStore
from changeflow.sources.parquet import ParquetSource
from changeflow.sources.table import SourceRegistry

FOLDER_RULES = {
    "accounts": Partitioning("opened_month", "date_format(opened_on, 'yyyy-MM')"),
    "coverages": Partitioning("plan", "plan_code"),
}


def historical_load_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the database's outdated coverages table with the snapshot's schema and data."""
    lake = Lake(spark, data_dir)
    database = _create_seeded_database("coverages", lake.read("coverage_replica"))
    Replicator(database, lake.new_status(SYNC_STATUS, seeded=False)).load(
        build_work_list(lake, "coverages")
    )
    return database.read("coverages").to(lake.read("coverage_snapshot").schema)


def historical_load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the database's accounts table.

    The table keeps its schema, which stores nested and binary values as text.
    """
    lake = Lake(spark, data_dir)
    database = _create_seeded_database(
        "accounts", flatten(lake.read("account_replica"), binary=True)
    )
    replicator = Replicator(
        database, lake.new_status(SYNC_STATUS, seeded=False), binary_as_base64=True
    )
    replicator.load(build_work_list(lake, "accounts"), recreate=False)
    return database.read("accounts")


def cdc_sync_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the database's accounts table using a staging table and a single MERGE."""
    lake = Lake(spark, data_dir)
    database = _create_seeded_database("accounts", lake.read("account_replica"))
    Replicator(database, lake.new_status(SYNC_STATUS)).sync(
        build_work_list(lake, "accounts")
    )
    return database.read("accounts")


def cdc_sync_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync accounts and coverages in one transaction, and report what changed in each."""
    lake = Lake(spark, data_dir)
    replicator = build_replica_replicator(lake)
    counts = {
        result.table: asdict(result.counts)
        for result in replicator.sync(build_work_list(lake, *REPLICA_TIMES))
    }
    return union_table_reports(
        lambda table: _with_counts(
            counts[table], build_target_report(replicator, table)
        ),
        counts,
    )


def bootstrap_then_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap accounts by calling `load_or_sync` twice: load the snapshot, then sync from its timestamp."""
    lake = Lake(spark, data_dir)
    replicator = _build_empty_replicator(lake)
    items = build_work_list(lake, "accounts")
    replicator.load_or_sync(items)
    replicator.load_or_sync(items)
    return replicator.destination.read("accounts")


def load_with_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current payments by replaying the full change feed, with a transform that decodes the amounts."""
    lake = Lake(spark, data_dir)

    def decode_amount(payments: DataFrame) -> DataFrame:
        renamed = payments.withColumnRenamed("amount_bytes", "amount")
        return renamed.withColumn("amount", binary_to_decimal(col("amount"), scale=4))

    replicator = _build_empty_replicator(lake)
    feed_only_source = replace(lake.source("payments"), history_path=None)
    replicator.load(
        [WorkItem(feed_only_source, TABLE_KEYS["payments"], transform=decode_amount)]
    )
    return replicator.destination.read("payments").select(
        "payment_id", "account_id", "amount", "receipt_uri"
    )


def catch_up_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the account replica in windows of 100 commits, and report its state after each window."""
    lake = Lake(spark, data_dir)
    store = lake.new_replicas({"accounts": partition_by_id_range("accounts")})
    replicator = Replicator(
        ParquetDestination(store),
        lake.new_status(SYNC_STATUS, seeded=False),
        nested_as_json=False,
    )
    replicator.status.record(
        ("accounts", DATABASE_DESTINATION, REPLICA_TIMES["accounts"])
    )
    report_rows = []
    for window_number, result in enumerate(
        replicator.catch_up(*build_work_list(lake, "accounts"), commits_per_window=100),
        1,
    ):
        target = store.read("accounts")
        report_rows.append(
            (
                window_number,
                result.synced_to,
                result.rows,
                *target.agg(
                    *build_total_aggregates(target, "balance", "rows", "sum")
                ).first(),
            )
        )
        store.expire()
    schema = "round_no int, window_end timestamp, changed_keys bigint, target_rows bigint, balance_total decimal(38,2)"
    return create_small_df(spark, report_rows, schema)


def sync_partitioned_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync accounts (partitioned by month) and coverages (by plan) in one transaction, and report per partition."""
    lake = Lake(spark, data_dir)
    store = lake.new_replicas(FOLDER_RULES)
    before = store.manifest()
    build_replica_replicator(lake, store).sync(build_work_list(lake, *FOLDER_RULES))
    after = store.manifest()
    return union_table_reports(
        lambda table: build_partition_report(
            store, before[table], after[table], AMOUNT_COLUMNS[table]
        ),
        FOLDER_RULES,
    )


def deliver_feed_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and sync coverages from a feed without change IDs. The sync skips keys whose latest changes conflict."""
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "unordered")
    lake.feed("coverages").drop(CHANGE_ID).write.parquet(f"{folder}/feed")
    source = ParquetSource(spark, "coverages", f"{folder}/feed")
    exporter = Exporter(
        SourceRegistry([source]), lake.new_status(EXPORT_STATUS, seeded=False)
    )
    destination = ParquetDestination(lake.new_store(coverages="coverage_snapshot"))
    replicator = Replicator(
        destination,
        lake.new_status(SYNC_STATUS, seeded=False),
        quarantine=lake.new_store(),
    )
    replicator.status.record((source.name, DATABASE_DESTINATION, SNAPSHOT_TIME))
    export = partial(
        exporter.export_versions,
        ExportSpec(source.layer, source.name, folder),
        None,
        None,
        RUN_TIME,
    )
    run_in_parallel(
        spark,
        [export, partial(replicator.sync, [WorkItem(source, TABLE_KEYS[source.name])])],
    )
    return destination.read(source.name)


def replicate_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change log by diffing two account snapshots, then sync an empty target from that log."""
    lake = Lake(spark, data_dir)
    keys = TABLE_KEYS["accounts"]
    snapshot_log = SnapshotLog(
        spark, new_work_folder(spark, "snapshots"), "accounts", keys
    )
    snapshot_log.take_copy(lake.read("account_replica"), 1, REPLICA_TIMES["accounts"])
    snapshot_log.take_copy(lake.read("account_snapshot"), 2, SNAPSHOT_TIME)

    def add_lineage_columns(changes: DataFrame) -> DataFrame:
        return changes.withColumns(
            {"source_version": col(COMMIT_VERSION), "last_change": col(CHANGE_TYPE)}
        )

    source = snapshot_log.source()
    store = lake.new_store()
    store.publish(
        {
            "accounts": Snapshot(
                drop_change_columns(add_lineage_columns(source.feed())).schema
            )
        }
    )
    replicator = Replicator(
        ParquetDestination(store),
        lake.new_status(SYNC_STATUS, seeded=False),
        nested_as_json=False,
    )
    replicator.sync([WorkItem(source, keys, transform=add_lineage_columns)])
    return store.read("accounts")


def run_configured_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured delivery groups, using a work directory instead of S3 buckets, and report on each entry."""
    lake = Lake(spark, data_dir)
    sources = SourceRegistry(
        replace(source, description_path=lake.path("source_columns"))
        for source in lake.sources()
    )
    exporter = Exporter(sources, lake.new_status(EXPORT_STATUS))
    runner = GroupRunner(
        exporter,
        build_replica_replicator(lake),
        s3_root=new_work_folder(spark, "buckets") + "/",
    )
    return runner.run(
        lake.read("outbound_config"), lake.read("commit_history"), RUN_TIME
    )


def build_work_list(lake: Lake, *tables: str) -> list[WorkItem]:
    return [WorkItem(lake.source(table), TABLE_KEYS[table]) for table in tables]


def build_replica_replicator(lake: Lake, store: TableStore | None = None) -> Replicator:
    """Build a replicator for Parquet targets, seeded with the lake's replicas and sync status."""
    store = store or lake.new_store(
        **{table: get_dataset_name(table, "replica") for table in REPLICA_TIMES}
    )
    return Replicator(
        ParquetDestination(store),
        lake.new_status(SYNC_STATUS),
        nested_as_json=False,
        tables_at_once=2,
    )


def build_target_report(replicator: Replicator, table: str) -> DataFrame:
    """Return a single row with the target's current row count, total amount and stored watermark."""
    target = replicator.destination.read(table)
    watermark = stored_value(
        replicator.status, table, DATABASE_DESTINATION, "latest_updated_timestamp"
    )
    return target.agg(
        *build_total_aggregates(
            target, AMOUNT_COLUMNS[table], "target_rows", "amount_total"
        ),
        watermark.alias("synced_to"),
    )


def _with_counts(counts: Mapping[str, int], report: DataFrame) -> DataFrame:
    return report.select(
        *[lit(count).cast("bigint").alias(name) for name, count in counts.items()], "*"
    )


def _build_empty_replicator(lake: Lake) -> Replicator:
    return Replicator(
        ParquetDestination(lake.new_store()), lake.new_status(SYNC_STATUS, seeded=False)
    )


def _create_seeded_database(table: str, rows: DataFrame) -> JdbcDestination:
    database = JdbcDestination(embedded_database(rows.sparkSession, "silver"))
    database.stage(table, rows, declared_types={})
    with database.transaction() as transaction:
        transaction.recreate(table, TABLE_KEYS[table])
    return database
