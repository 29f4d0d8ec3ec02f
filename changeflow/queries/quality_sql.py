"""DuckDB reference SQL for the queries in `quality`."""

from changeflow.queries.lake import TABLE_KEYS
from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    ALL_FEEDS,
    IS_CHANGE,
    COVERAGE_COLUMNS,
    FEED_TABLES,
    FLAT_PAYMENT_COLUMNS,
    IS_KNOWN_TYPE,
    MAR_1,
    each,
    union_tables_sql,
    latest,
    merge_result_sql,
    same,
)


def _quarantine_counts_sql(table: str) -> str:
    keys = ", ".join(TABLE_KEYS[table])
    return f"""
    WITH changes AS (
        SELECT _change_id, {keys}, _change_type, _commit_version, _commit_timestamp, count(*) AS copies
        FROM {FEED_TABLES[table]} GROUP BY ALL
    )
    SELECT _change_id, 'repeat' AS reason, copies - 1 AS row_count FROM changes WHERE copies > 1
    UNION ALL
    SELECT _change_id,
           CASE WHEN ({IS_KNOWN_TYPE}) IS NOT TRUE THEN 'unknown_type'
                WHEN {each(keys, "{} IS NULL", " OR ")} THEN 'null_key'
                WHEN table_name IS NULL THEN 'unknown_commit' END AS reason,
           1
    FROM changes LEFT JOIN commit_history
      ON table_name = '{table}' AND commit_version = _commit_version AND commit_timestamp = _commit_timestamp
    WHERE reason IS NOT NULL
    """


def _sequence_breaks_sql(table: str) -> str:
    keys = ", ".join(TABLE_KEYS[table])
    extras_match = each(
        "c, p", "list_sort(map_entries({}.extras))", " IS NOT DISTINCT FROM "
    )
    values_match = {
        "accounts": same(ACCOUNT_COLUMNS, "c", "p"),
        "coverages": same(COVERAGE_COLUMNS, "c", "p"),
        "payments": same(f"{FLAT_PAYMENT_COLUMNS}, line_items", "c", "p")
        + f" AND {extras_match}",
    }
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _commit_timestamp, _change_id) AS place
        FROM (SELECT DISTINCT * FROM {FEED_TABLES[table]} WHERE {IS_KNOWN_TYPE} AND {each(keys, "{} IS NOT NULL", " AND ")})
    )
    SELECT c._change_id, {each(keys, "c.{}")}, p._change_id AS previous_change_id,
           CASE WHEN p._change_type = 'update_preimage' AND c._change_type <> 'update_postimage'
                    THEN 'missing_postimage'
                WHEN p._change_type <> 'update_preimage' AND c._change_type = 'update_postimage' THEN 'missing_preimage'
                WHEN p._change_type <> 'delete' AND c._change_type = 'insert' THEN 'insert_on_live'
                WHEN c._change_type NOT IN ('update_preimage', 'delete') THEN NULL
                WHEN p._change_type = 'delete' THEN 'change_after_delete'
                WHEN NOT ({values_match[table]}) THEN 'stale_image' END AS problem
    FROM placed c JOIN placed p ON {same(keys, "c", "p")} AND p.place = c.place - 1
    WHERE problem IS NOT NULL
    """


VALIDATE_CHANGE_FEED = _quarantine_counts_sql("accounts")

FEED_HISTORY_GAPS = f"""
SELECT table_name, commit_version,
       CASE WHEN count(commit_timestamp) = 0 THEN 'not_in_history'
            WHEN bool_or(_commit_timestamp <> commit_timestamp) THEN 'time_mismatch'
            WHEN count(_change_id) = 0 AND min(operation_name) IN ('MERGE', 'WRITE', 'UPDATE', 'DELETE') THEN 'no_rows'
       END AS problem,
       count(_change_id) AS feed_rows
FROM (SELECT * RENAME (_commit_version AS commit_version) FROM {ALL_FEEDS})
FULL JOIN (SELECT * FROM commit_history WHERE table_name IN ('accounts', 'coverages', 'payments'))
    USING (table_name, commit_version)
GROUP BY 1, 2 HAVING problem IS NOT NULL
"""

CHANGE_SEQUENCE_BREAKS = _sequence_breaks_sql("accounts")

FEED_HEALTH = union_tables_sql(lambda table: f"""
    SELECT 'rows' AS subject, reason AS problem, sum(row_count)::BIGINT AS cases FROM ({_quarantine_counts_sql(table)}) GROUP BY 2
    UNION ALL SELECT 'commits', problem, count(*) FROM ({FEED_HISTORY_GAPS}) WHERE table_name = '{table}' GROUP BY 2
    UNION ALL SELECT 'sequences', problem, count(*) FROM ({_sequence_breaks_sql(table)}) GROUP BY 2
    """)

MERGE_TIE_CONFLICTS = f"""
SELECT account_id, _commit_timestamp AS commit_timestamp, count(*) AS tied_rows,
       count(DISTINCT _change_id) AS distinct_changes,
       string_agg(DISTINCT _change_type, ',' ORDER BY _change_type) AS change_types,
       EXISTS (SELECT 1 FROM account_replica r WHERE r.account_id = tied.account_id) AS in_target
FROM (
    SELECT * FROM account_changes WHERE {IS_CHANGE} AND account_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY _commit_timestamp DESC) = 1
) tied
GROUP BY account_id, _commit_timestamp HAVING count(*) > 1
"""

MERGE_KEY_VIOLATIONS = union_tables_sql(
    lambda name: f"""
    SELECT account_id, {"plan_code" if "coverage" in name else "NULL::VARCHAR"} AS plan_code,
           CASE WHEN account_id IS NULL {"OR plan_code IS NULL" if "coverage" in name else ""} THEN 'null_key'
                WHEN sum(copies) > 1 THEN 'repeated_key' END AS problem,
           sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
    FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)
    GROUP BY 1, 2 HAVING problem IS NOT NULL
    """,
    ["account_snapshot", "account_replica", "coverage_snapshot", "coverage_replica"],
)

_COMPATIBILITY_RULES = {
    "negative": "{} < 0",
    "not_finite": "NOT isfinite({})",
    "non_ascii": "regexp_matches({}, '[^[:ascii:]]')",
}

TARGET_FIT_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}s' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, count({column}) AS values_checked,
           count(*) FILTER ({_COMPATIBILITY_RULES[rule].format(column)}) AS values_failing
    FROM {table}_snapshot
    """
    for table, column, rule in [
        ("account", "holder_name", "non_ascii"),
        ("account", "account_status", "non_ascii"),
        ("account", "risk_score", "not_finite"),
        ("account", "notes", "non_ascii"),
        ("coverage", "plan_code", "non_ascii"),
        ("coverage", "tier", "negative"),
        ("coverage", "copay_rate", "not_finite"),
        ("coverage", "sponsor", "non_ascii"),
        ("coverage", "network", "non_ascii"),
    ]
)

_SINCE_SNAPSHOT = f"_commit_timestamp >= {MAR_1}"

ORPHANS_AFTER_SYNC = f"""
SELECT account_id, count(*) AS coverage_rows, sum(premium) AS premium_total, max(_commit_timestamp) AS deleted_at
FROM {merge_result_sql("coverage_snapshot", "coverages", _SINCE_SNAPSHOT, "account_id, premium")}
ANTI JOIN {merge_result_sql("account_snapshot", "accounts", _SINCE_SNAPSHOT, "account_id")} USING (account_id)
LEFT JOIN {latest("accounts", _SINCE_SNAPSHOT)} USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id
"""
