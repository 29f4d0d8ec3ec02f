"""DuckDB reference SQL for the queries in `exports`."""

from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    IS_CHANGE,
    COVERAGE_COLUMNS,
    IS_DELIVERABLE,
    FEED_TABLES,
    FLAT_PAYMENT_COLUMNS,
    RUN_TIME,
    exported_version,
    union_tables_sql,
    history_aggregate_sql,
)


def _window(table: str) -> str:
    """Build a subquery for the table's next version range: one row, or none if there is nothing to export."""
    min_version = history_aggregate_sql("min(commit_version)", table)
    max_version = history_aggregate_sql("max(commit_version)", table)
    return f"""(
        SELECT coalesce({exported_version(table)} + 1, {min_version}) AS first_version, {max_version} AS last_version
        WHERE coalesce({exported_version(table)} + 1, {min_version}) <= {max_version}
    )"""


def _new_rows_sql(table: str) -> str:
    return f"""(
        FROM {FEED_TABLES[table]} JOIN {_window(table)} ON _commit_version BETWEEN first_version AND last_version
        WHERE {IS_DELIVERABLE}
    )"""


RETAINED_PAYMENTS = f"""(
    FROM payment_changes WHERE {IS_DELIVERABLE} AND _commit_version
    BETWEEN {history_aggregate_sql("min(commit_version)", "payments")} AND {history_aggregate_sql("max(commit_version)", "payments")}
)"""

EXPORT_INCREMENTAL_JSON = f"SELECT {ACCOUNT_COLUMNS} FROM {_new_rows_sql('accounts')}"

EXPORT_INCREMENTAL_CSV = f"SELECT {COVERAGE_COLUMNS} FROM {_new_rows_sql('coverages')}"

EXPORT_FIRST_RUN_PARQUET = f"""
SELECT {FLAT_PAYMENT_COLUMNS}, line_items, cardinality(extras)::INT AS extras_count FROM {RETAINED_PAYMENTS}
"""

EXPORT_VERSION_RANGE = f"""
SELECT 'accounts' AS table_name, count(*) AS rows_written, sum(balance) AS balance_total,
       max(_commit_version) AS stored_version, max({RUN_TIME}) AS stored_run_time
FROM account_changes WHERE _commit_version BETWEEN 100 AND 299 AND {IS_DELIVERABLE}
"""

_FORMATS = {"accounts": "json", "coverages": "csv", "payments": "parquet"}

EXPORT_TABLE_GROUP = union_tables_sql(lambda table: f"""
    SELECT '{_FORMATS[table]}' AS output_format,
           (SELECT first_version FROM {_window(table)}) AS first_version,
           (SELECT last_version FROM {_window(table)}) AS last_version,
           count(*) AS rows_written, coalesce(max(_commit_version), {exported_version(table)}) AS stored_version
    FROM {_new_rows_sql(table)}
    """)

VERIFY_EXPORTS = union_tables_sql(lambda table: f"""
    SELECT count(*) AS source_rows, count(*) AS target_rows, true AS agrees, NULL::VARCHAR AS reason
    FROM {_new_rows_sql(table)}
    """)

# Each run's stored status is derived from the previous runs: the highest version any of them
# exported, and the date of the first run to export it.
EXPORT_WEEKLY_REPORTS = f"""
WITH feed AS (SELECT _commit_version AS version FROM coverage_changes WHERE {IS_DELIVERABLE}),
seen AS (
    SELECT run::DATE AS run_date, min(commit_version) AS lowest, max(commit_version) AS last_version,
           min(commit_timestamp)::DATE AS earliest
    FROM generate_series(TIMESTAMPTZ '2025-01-05 07:00:00+00', {RUN_TIME}, INTERVAL 168 HOURS) runs(run)
    JOIN commit_history ON table_name = 'coverages' AND commit_timestamp <= run GROUP BY run
), reached AS (
    SELECT *, (SELECT max(version) FROM feed WHERE version BETWEEN lowest AND last_version) AS reaches FROM seen
), resumed AS (
    SELECT *, max(reaches) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS saved
    FROM reached
), runs AS (
    SELECT run_date, coalesce(saved + 1, lowest) AS first_version, last_version,
           coalesce((SELECT min(e.run_date) FROM reached e WHERE e.reaches = r.saved), earliest) AS start_date
    FROM resumed r
)
SELECT run_date, first_version, last_version,
       (SELECT count(*) FROM feed WHERE version BETWEEN first_version AND last_version) AS rows_written,
       'weekly_report_' || start_date || '_to_' || run_date || '_prod.json' AS file_name
FROM runs WHERE first_version <= last_version
"""

EXPORT_PARTITIONED_FOLDERS = f"""
SELECT nullif(account_status, '') AS account_status, count(*) AS row_count,
       count(DISTINCT account_id) AS account_count, sum(balance) AS balance_total
FROM account_changes WHERE {IS_DELIVERABLE} GROUP BY 1
"""

EXPORT_WITH_CHANGE_TYPE = f"SELECT DISTINCT * FROM coverage_changes WHERE {IS_CHANGE}"

EXPORT_WRITE_MODES = f"""
SELECT write_mode, outcome, count(_commit_version) AS file_rows, sum(premium) AS premium_total,
       coalesce(max(_commit_version), (
           SELECT max(_commit_version) FROM coverage_changes WHERE {IS_DELIVERABLE} AND _commit_version <= 179
       )) AS stored_version
FROM (VALUES ('overwrite', 'replaced', false, true), ('append', 'appended', true, true),
             ('ignore', 'skipped', true, false), ('error', 'refused', true, false)
) modes(write_mode, outcome, holds_first, holds_second)
LEFT JOIN coverage_changes ON {IS_DELIVERABLE} AND if(_commit_version <= 179, holds_first, holds_second)
GROUP BY write_mode, outcome
"""


def _layer_runs_sql(layer: str, feed: str, status_filter: str) -> str:
    """Build SQL for two export runs of a layer, each resuming from the previously stored version and run time."""

    def build_run_sql(run_time: str, previous_run: str) -> str:
        visible_commits = f"FROM commit_history WHERE table_name = 'accounts' AND commit_timestamp <= {run_time}"
        stored_version = f"(SELECT stored_version FROM {previous_run})"
        return f"""(
            SELECT ({run_time})::DATE AS run_date, '{layer}' AS layer, count(*) AS rows_written,
                   coalesce(max(_commit_version), {stored_version}) AS stored_version,
                   coalesce(max({run_time}), (SELECT stored_run_time FROM {previous_run})) AS stored_run_time
            FROM {feed} WHERE {IS_DELIVERABLE} AND _commit_version
            BETWEEN coalesce({stored_version} + 1, (SELECT min(commit_version) {visible_commits})) AND (SELECT max(commit_version) {visible_commits})
        )"""

    return f"""(
        WITH initial AS (
            SELECT last_processed_version AS stored_version, last_run_time AS stored_run_time FROM export_status
            WHERE {status_filter} ORDER BY last_run_time DESC NULLS LAST, last_processed_version DESC NULLS LAST LIMIT 1
        ), march AS {build_run_sql("TIMESTAMPTZ '2025-03-02 07:00:00+00'", "initial")}
        FROM march UNION ALL FROM {build_run_sql(RUN_TIME, "march")}
    )"""


_CLEAN_ACCOUNTS = (
    "(SELECT DISTINCT COLUMNS('^_') FROM account_changes WHERE account_id IS NOT NULL)"
)

EXPORT_ACROSS_LAYERS = f"""
{_layer_runs_sql("bronze", "account_changes", "false")}
UNION ALL {_layer_runs_sql("silver", _CLEAN_ACCOUNTS, "table_name = 'accounts' AND destination_type = 's3'")}
"""
