"""SQL fragments shared by the DuckDB reference queries. The session time zone must be UTC."""

from changeflow.queries.lake import TABLE_KEYS, get_dataset_name

FEED_TABLES = {table: get_dataset_name(table, "changes") for table in TABLE_KEYS}

IS_CHANGE = "_change_type IN ('insert', 'update_postimage', 'merge', 'delete')"
IS_KNOWN_TYPE = "_change_type IN ('insert', 'update_preimage', 'update_postimage', 'merge', 'delete')"
IS_DELIVERABLE = "_change_type <> 'update_preimage'"

FEB_1 = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"
FEB_15 = "TIMESTAMPTZ '2025-02-15 00:00:00+00'"
MAR_1 = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
RUN_TIME = "TIMESTAMPTZ '2025-04-06 07:00:00+00'"

ACCOUNT_COLUMNS = (
    "account_id, holder_name, account_status, balance, risk_score, is_paperless, opened_on, address, tags, "
    "card_token, notes, updated_at"
)
SHARED_COVERAGE_COLUMNS = "account_id, plan_code, tier, dependents, premium, copay_rate, starts_on, ends_on, sponsor, updated_at"
COVERAGE_COLUMNS = f"{SHARED_COVERAGE_COLUMNS}, network"
FLAT_PAYMENT_COLUMNS = (
    "payment_id, account_id, amount_bytes, fee_base64, paid_text, receipt_uri"
)


def each(columns: str, template: str, separator: str = ", ") -> str:
    """Format `template` with each comma-separated column name and join the results."""
    return separator.join(template.format(column) for column in columns.split(", "))


def union_tables_sql(build_query, tables=TABLE_KEYS) -> str:
    """Build a UNION ALL of `build_query(table)` for each table, adding `table_name` as the first column."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in tables
    )


def same(columns: str, left: str, right: str) -> str:
    return (
        "("
        + each(columns, f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", " AND ")
        + ")"
    )


def changed_columns_sql(columns: str, left: str, right: str) -> str:
    sorted_columns = ", ".join(sorted(columns.split(", ")))
    cases = each(
        sorted_columns,
        f"CASE WHEN {left}.{{0}} IS DISTINCT FROM {right}.{{0}} THEN '{{0}}' END",
    )
    return f"nullif(concat_ws(',', {cases}), '')"


def strip_whitespace_sql(expression: str) -> str:
    return rf"regexp_replace({expression}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"


def latest(table: str, feed_filter: str = "true", *, null_keys: bool = False) -> str:
    keys = ", ".join(TABLE_KEYS[table])
    key_filter = "true" if null_keys else each(keys, "{} IS NOT NULL", " AND ")
    return f"""(
        SELECT * FROM {FEED_TABLES[table]} WHERE {IS_CHANGE} AND {key_filter} AND {feed_filter}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _commit_timestamp DESC, _change_id DESC) = 1
    )"""


def merge_result_sql(
    target: str, table: str, feed_filter: str, columns: str, *, null_keys: bool = False
) -> str:
    """Select `columns` after a merge: unmatched target rows, plus each upsert once per match (once if unmatched)."""
    latest_changes = latest(table, feed_filter, null_keys=null_keys)
    equality_operator = "IS NOT DISTINCT FROM" if null_keys else "="
    join_condition = each(
        ", ".join(TABLE_KEYS[table]), f"t.{{0}} {equality_operator} c.{{0}}", " AND "
    )
    return f"""(
        SELECT {columns} FROM {target} t ANTI JOIN {latest_changes} c ON {join_condition}
        UNION ALL
        SELECT {each(columns, "c.{}")} FROM {latest_changes} c LEFT JOIN {target} t ON {join_condition} WHERE _change_type <> 'delete'
    )"""


def history_aggregate_sql(aggregate: str, table: str) -> str:
    return f"(SELECT {aggregate} FROM commit_history WHERE table_name = '{table}')"


def exported_version(table: str) -> str:
    return f"""(
        SELECT last_processed_version FROM export_status WHERE table_name = '{table}' AND destination_type = 's3'
        ORDER BY last_run_time DESC NULLS LAST, last_processed_version DESC NULLS LAST LIMIT 1
    )"""


def synced_to(table: str) -> str:
    return f"""(
        SELECT max(latest_updated_timestamp) FROM sync_status
        WHERE table_name = '{table}' AND destination_type = 'sqlserver'
    )"""


ALL_FEEDS = (
    "("
    + union_tables_sql(lambda table: f"SELECT COLUMNS('^_') FROM {FEED_TABLES[table]}")
    + ")"
)

UPDATE_PAIRS = """
(SELECT DISTINCT * FROM account_changes WHERE _change_type = 'update_postimage') post
JOIN (SELECT DISTINCT * FROM account_changes WHERE _change_type = 'update_preimage') pre
  ON pre._change_id = post._change_id - 1 AND pre._commit_version = post._commit_version
"""
