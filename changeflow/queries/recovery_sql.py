"""DuckDB reference SQL for the queries in `recovery`."""

from changeflow.queries.exports_sql import RETAINED_PAYMENTS
from changeflow.queries.lake import AMOUNT_COLUMNS
from changeflow.queries.lake_sql import (
    IS_DELIVERABLE,
    FEED_TABLES,
    FLAT_PAYMENT_COLUMNS,
    MAR_1,
    SHARED_COVERAGE_COLUMNS,
    exported_version,
    union_tables_sql,
    latest,
    merge_result_sql,
    synced_to,
)
from changeflow.queries.replication_sql import replica_report_sql, sync_window_sql

EXPORT_RESTART_AFTER_STOP = f"SELECT {FLAT_PAYMENT_COLUMNS} FROM {RETAINED_PAYMENTS}"

HISTORICAL_LOAD_ALL_TABLES = f"""
SELECT 'accounts' AS table_name, 'loaded' AS outcome, count(*) AS target_rows, sum(balance) AS amount_total,
       {MAR_1} AS synced_to
FROM account_snapshot
UNION ALL SELECT 'coverages_archive', 'failed', 0, NULL, NULL
UNION ALL SELECT 'coverages', 'loaded', count(*), sum(premium), {MAR_1} FROM coverage_snapshot
"""

CDC_SYNC_CONTINUE_ON_ERROR = f"""
SELECT 'accounts' AS table_name, 'failed' AS outcome, * FROM ({replica_report_sql("accounts", synced=False)})
UNION ALL
SELECT 'coverages', 'synced', * FROM ({replica_report_sql("coverages", synced=True)})
"""

CDC_SYNC_ROLLBACK_ON_ERROR = f"""
SELECT 1 AS attempt, * FROM ({union_tables_sql(lambda table: replica_report_sql(table, synced=False), AMOUNT_COLUMNS)})
UNION ALL
SELECT 2, * FROM ({union_tables_sql(lambda table: replica_report_sql(table, synced=True), AMOUNT_COLUMNS)})
"""

CDC_SYNC_RESTART_AFTER_STOP = f"""
SELECT * FROM {merge_result_sql("coverage_replica", "coverages", sync_window_sql("coverages"), SHARED_COVERAGE_COLUMNS)}
"""


def _delivery_after_expiry_sql(table: str) -> str:
    def delivery_sql(
        destination: str,
        watermark_column: str,
        stored_start: str,
        relation: str,
        advances_watermark: str,
    ) -> str:
        return f"""(
            WITH bounds AS (
                SELECT coalesce(any_value(stored), min({watermark_column})) AS low, max({watermark_column}) AS high,
                       CASE WHEN (low <= high) IS NOT TRUE THEN 'idle'
                            WHEN low < min({watermark_column}) AND min(commit_version) <> 0 THEN 'expired'
                            ELSE 'delivered' END AS outcome
                FROM (SELECT *, {stored_start} AS stored FROM commit_history)
                WHERE table_name = '{table}' AND commit_timestamp >= TIMESTAMPTZ '2025-02-12 00:00:00+00'
            ), counted AS (
                SELECT *, if(outcome = 'delivered', (SELECT count(*) FROM {relation}), 0) AS delivered_rows FROM bounds
            )
            SELECT '{destination}' AS destination_type, outcome, delivered_rows,
                   outcome = 'delivered' AND {advances_watermark} AS status_moved
            FROM counted
        )"""

    within_bounds = "BETWEEN (SELECT low FROM bounds) AND (SELECT high FROM bounds)"
    exported_rows = f"{FEED_TABLES[table]} WHERE {IS_DELIVERABLE} AND _commit_version {within_bounds}"
    export_sql = delivery_sql(
        "s3",
        "commit_version",
        f"{exported_version(table)} + 1",
        exported_rows,
        "delivered_rows > 0",
    )
    synced_rows = latest(table, f"_commit_timestamp {within_bounds}")
    watermark = synced_to(table)
    sync_sql = delivery_sql(
        "sqlserver",
        "commit_timestamp",
        watermark,
        synced_rows,
        f"high IS DISTINCT FROM {watermark}",
    )
    return f"{export_sql} UNION ALL {sync_sql}"


DELIVER_AFTER_EXPIRY = union_tables_sql(_delivery_after_expiry_sql, AMOUNT_COLUMNS)
