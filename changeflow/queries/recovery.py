"""Recovery scenarios that inject failures and crashes into real jobs and return the resulting target state."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from changeflow.errors import HistoryExpiredError
from changeflow.functions.times import to_utc_datetime
from changeflow.jobs.export import Exporter, ExportOutcome, ExportSpec
from changeflow.jobs.faults import (
    FaultyDestination,
    SimulatedCrash,
    CrashingStatusTable,
)
from changeflow.jobs.outcomes import collect_outcomes
from changeflow.jobs.replicate import Replicator, TableOutcome, WorkItem
from changeflow.operators.commits import history_bounds
from changeflow.plans.progress import (
    DATABASE_DESTINATION,
    EXPORT_STATUS,
    FILE_DESTINATION,
    SYNC_STATUS,
)
from changeflow.queries.lake import (
    AMOUNT_COLUMNS,
    TABLE_KEYS,
    REPLICA_TIMES,
    RUN_TIME,
    Lake,
    union_table_reports,
    stored_value,
    build_total_aggregates,
    union_all,
)
from changeflow.queries.replication import (
    build_replica_replicator,
    build_target_report,
    build_work_list,
)
from changeflow.retry import RetryPolicy
from changeflow.session import create_small_df, new_work_folder
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.status import FileStatusTable, StatusTable
from changeflow.sinks.tables import Snapshot, TableStore
from changeflow.sources.table import SourceRegistry, SourceTable
from changeflow.storage import Location

WITHOUT_PAUSES = RetryPolicy(pause=0)
RETAINED_FROM = datetime(2025, 2, 12, tzinfo=UTC)


def export_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments in three runs without losing or duplicating rows.

    The second run crashes after writing its file but before updating the status table.
    """
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "exports")
    spec = ExportSpec("silver", "payments", folder, name_form="from_version")

    def open_status_table() -> FileStatusTable:
        return FileStatusTable(spark, folder, EXPORT_STATUS)

    Exporter(lake.sources(), open_status_table()).export_new(
        spec, RUN_TIME, until_version=179
    )
    with suppress(SimulatedCrash):
        Exporter(lake.sources(), CrashingStatusTable(open_status_table())).export_new(
            spec, RUN_TIME, until_version=359
        )
    restarted_exporter = Exporter(lake.sources(), open_status_table())
    restarted_exporter.export_new(spec, RUN_TIME)

    export_dir = Location(spark, folder) / spec.table
    exported_df = restarted_exporter.read_back(
        spec, *[str(export_dir / name) for name in export_dir.names()]
    )
    return exported_df.drop("line_items", "extras")


def historical_load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables with a write failure on the second. The other two load and record their watermarks."""
    lake = Lake(spark, data_dir)
    accounts, coverages = build_work_list(lake, "accounts", "coverages")
    archive = WorkItem(replace(coverages.source, name="coverages_archive"))
    store = lake.new_store()
    destination = FaultyDestination(
        ParquetDestination(store), failing_write=archive.target
    )
    replicator = Replicator(
        destination, lake.new_status(SYNC_STATUS, seeded=False), retry=WITHOUT_PAUSES
    )
    outcomes = _build_outcome_report(
        spark, lambda: replicator.load([accounts, archive, coverages])
    )

    def build_report(table: str) -> DataFrame:
        amount_column = AMOUNT_COLUMNS[table.removesuffix("_archive")]
        target = store.scan(
            store.manifest().tables.get(
                table, Snapshot(StructType.fromDDL(f"{amount_column} decimal(38,2)"))
            )
        )
        watermark = stored_value(
            replicator.status, table, DATABASE_DESTINATION, "latest_updated_timestamp"
        )
        return target.agg(
            *build_total_aggregates(
                target, amount_column, "target_rows", "amount_total"
            ),
            watermark.alias("synced_to"),
        )

    return outcomes.join(
        union_table_reports(
            build_report, [item.target for item in (accounts, archive, coverages)]
        ),
        "table_name",
    )


def deliver_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and sync two tables whose early commits have expired. Deliveries that need expired commits fail."""
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "expiry")
    lake.read("commit_history").filter(
        col("commit_timestamp") >= RETAINED_FROM
    ).write.parquet(f"{folder}/history")
    retention_overrides = {
        "history_path": f"{folder}/history",
        "feed_outlives_history": False,
    }
    sources = [
        replace(lake.source(table), **retention_overrides) for table in REPLICA_TIMES
    ]
    exporter = Exporter(SourceRegistry(sources), lake.new_status(EXPORT_STATUS))
    replicator = build_replica_replicator(lake)

    def build_work_item(source: SourceTable) -> WorkItem:
        item = WorkItem(source, TABLE_KEYS[source.name])
        bounds = history_bounds(source.history()).first()
        start = replicator.synced_to(item) or to_utc_datetime(bounds.min_ts)
        end = to_utc_datetime(bounds.max_ts)
        return replace(item, window=(start, end if end and start <= end else None))

    def run_delivery(
        destination: str, status: StatusTable, job: Callable[[], list]
    ) -> list[tuple]:
        status_before = {
            source.name: status.get(source.name, destination) for source in sources
        }
        return [
            (
                result.table,
                destination,
                _classify_delivery_outcome(result),
                result.rows,
                status.get(result.table, destination) != status_before[result.table],
            )
            for result in collect_outcomes(job)
        ]

    export = partial(
        exporter.export_group,
        [ExportSpec(source.layer, source.name, folder) for source in sources],
        RUN_TIME,
    )
    sync = partial(
        replicator.sync, list(map(build_work_item, sources)), rollback_on_error=False
    )
    rows = run_delivery(FILE_DESTINATION, exporter.status, export) + run_delivery(
        DATABASE_DESTINATION, replicator.status, sync
    )
    schema = "table_name string, destination_type string, outcome string, delivered_rows bigint, status_moved boolean"
    return create_small_df(spark, rows, schema)


def cdc_sync_continue_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync two tables independently. The accounts merge fails without advancing its watermark; coverages succeed."""
    lake = Lake(spark, data_dir)
    healthy_replicator = build_replica_replicator(lake)
    destination = FaultyDestination(
        healthy_replicator.destination, failing_merge="accounts"
    )
    faulty_replicator = replace(
        healthy_replicator, destination=destination, retry=WITHOUT_PAUSES
    )
    outcomes = _build_outcome_report(
        spark,
        lambda: faulty_replicator.sync(
            build_work_list(lake, *REPLICA_TIMES), rollback_on_error=False
        ),
    )
    return outcomes.join(_build_replica_reports(healthy_replicator), "table_name")


def cdc_sync_rollback_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync two tables atomically. A failed coverages merge rolls back accounts; the second attempt syncs both."""
    lake = Lake(spark, data_dir)
    healthy_replicator = build_replica_replicator(lake)
    items = build_work_list(lake, *REPLICA_TIMES)
    faulty_replicator = replace(
        healthy_replicator,
        destination=FaultyDestination(
            healthy_replicator.destination, failing_merge="coverages"
        ),
        retry=RetryPolicy(1),
    )

    def attempt_sync(attempt: int, replicator: Replicator) -> DataFrame:
        collect_outcomes(lambda: replicator.sync(items, rollback_on_error=True))
        return _build_replica_reports(healthy_replicator).select(
            lit(attempt).alias("attempt"), "*"
        )

    return union_all(
        [attempt_sync(1, faulty_replicator), attempt_sync(2, healthy_replicator)]
    )


def cdc_sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync coverages in three runs. The first crashes after staging, the second before updating the status table."""
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "tables")
    shared_schema = lake.read("coverage_replica").drop("legacy_ref").schema
    TableStore(spark, folder).adopt(
        "coverages", lake.path("coverage_replica"), shared_schema
    )

    def open_destination() -> ParquetDestination:
        return ParquetDestination(TableStore(spark, folder))

    def open_status_table() -> FileStatusTable:
        return FileStatusTable(
            spark, folder, SYNC_STATUS, initial=lake.read("sync_status")
        )

    items = build_work_list(lake, "coverages")
    with suppress(SimulatedCrash):
        Replicator(
            FaultyDestination(open_destination(), stops_after_staging=True),
            open_status_table(),
        ).sync(items)
    with suppress(SimulatedCrash):
        Replicator(open_destination(), CrashingStatusTable(open_status_table())).sync(
            items
        )
    Replicator(open_destination(), open_status_table()).sync(items)
    return open_destination().read("coverages")


def _classify_delivery_outcome(result: ExportOutcome | TableOutcome) -> str:
    if isinstance(result.error, HistoryExpiredError):
        return "expired"
    if result.error:
        raise result.error
    return (
        "delivered"
        if (result.path if isinstance(result, ExportOutcome) else result.synced_to)
        else "idle"
    )


def _build_outcome_report(spark: SparkSession, job: Callable[[], list]) -> DataFrame:
    rows = [(result.table, result.outcome) for result in collect_outcomes(job)]
    return create_small_df(spark, rows, "table_name string, outcome string")


def _build_replica_reports(replicator: Replicator) -> DataFrame:
    return union_table_reports(
        lambda table: build_target_report(replicator, table), REPLICA_TIMES
    )
