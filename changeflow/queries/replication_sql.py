"""DuckDB reference SQL for the queries in `replication`."""

from changeflow.queries.lake import AMOUNT_COLUMNS, TABLE_KEYS, get_dataset_name
from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    IS_CHANGE,
    COVERAGE_COLUMNS,
    FEB_1,
    MAR_1,
    each,
    union_tables_sql,
    history_aggregate_sql,
    latest,
    merge_result_sql,
    same,
    synced_to,
)


def last_commit_sql(table: str) -> str:
    return history_aggregate_sql("max(commit_timestamp)", table)


def sync_window_sql(table: str) -> str:
    return f"(_commit_timestamp >= {synced_to(table)}) IS NOT FALSE AND _commit_timestamp <= {last_commit_sql(table)}"


def replica_report_sql(table: str, *, synced: bool) -> str:
    """Return SQL for a replica's row count, total amount and watermark, either before or after its sync."""
    replica = get_dataset_name(table, "replica")
    amount_column = AMOUNT_COLUMNS[table]
    return f"""
        SELECT count(*) AS target_rows, sum({amount_column}) AS amount_total,
               coalesce({last_commit_sql(table) if synced else "NULL"}, {synced_to(table)}) AS synced_to
        FROM {merge_result_sql(replica, table, sync_window_sql(table), amount_column) if synced else replica}
    """


_AS_JSON = "to_json(address)::VARCHAR AS address, to_json(tags)::VARCHAR AS tags"
_FINITE_RISK = "if(isfinite(risk_score), risk_score, NULL) AS risk_score"

HISTORICAL_LOAD_RECREATE = """
SELECT * REPLACE (if(isfinite(copay_rate), copay_rate, NULL) AS copay_rate) FROM coverage_snapshot
"""

HISTORICAL_LOAD_TRUNCATE = f"""
SELECT * REPLACE ({_AS_JSON}, {_FINITE_RISK}, to_base64(card_token) AS card_token) FROM account_snapshot
"""

CDC_SYNC_DATABASE = f"""
SELECT * REPLACE ({_AS_JSON}, {_FINITE_RISK})
FROM {merge_result_sql("account_replica", "accounts", sync_window_sql("accounts"), ACCOUNT_COLUMNS)}
"""

CDC_SYNC_ALL_TABLES = union_tables_sql(
    lambda table: f"""
    SELECT * FROM (
        SELECT count(*) FILTER (_change_type <> 'delete' AND present IS NULL) AS inserted,
               count(*) FILTER (_change_type <> 'delete' AND present) AS updated,
               count(*) FILTER (_change_type = 'delete' AND present) AS deleted,
               count(*) FILTER (_change_type = 'delete' AND present IS NULL) AS ignored
        FROM {latest(table, sync_window_sql(table))}
        NATURAL LEFT JOIN (SELECT DISTINCT {", ".join(TABLE_KEYS[table])}, true AS present FROM {get_dataset_name(table, "replica")})
    ) POSITIONAL JOIN ({replica_report_sql(table, synced=True)})
    """,
    AMOUNT_COLUMNS,
)

BOOTSTRAP_THEN_SYNC = f"""
SELECT * REPLACE ({_AS_JSON}) FROM
{merge_result_sql("account_snapshot", "accounts", f"_commit_timestamp BETWEEN {MAR_1} AND {last_commit_sql('accounts')}", ACCOUNT_COLUMNS)}
"""

# Duplicate replica rows remain until their key's latest change in a window is a delete. If reinserted, it has one row.
CATCH_UP_IN_WINDOWS = f"""
WITH times AS (
    SELECT commit_timestamp, ((row_number() OVER (ORDER BY commit_timestamp) + 99) // 100)::INT AS round_no
    FROM commit_history WHERE table_name = 'accounts' AND commit_timestamp > {FEB_1} GROUP BY commit_timestamp
), windows AS (
    SELECT round_no, max(commit_timestamp) AS window_end,
           lag(max(commit_timestamp), 1, {FEB_1}) OVER (ORDER BY round_no) AS window_start
    FROM times GROUP BY round_no
), applied AS (
    SELECT round_no, account_id, balance, _change_type = 'delete' AS deletes
    FROM windows JOIN account_changes ON _commit_timestamp BETWEEN window_start AND window_end
    WHERE {IS_CHANGE} AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY round_no, account_id ORDER BY _commit_timestamp DESC, _change_id DESC) = 1
), so_far AS (
    SELECT w.round_no, account_id, arg_max_null(balance, a.round_no) AS balance,
           arg_max(deletes, a.round_no) AS is_deleted, bool_or(deletes) AS was_deleted
    FROM windows w JOIN applied a ON a.round_no <= w.round_no GROUP BY ALL
), targets AS (
    SELECT w.round_no, r.balance FROM windows w, account_replica r
    WHERE NOT EXISTS (SELECT 1 FROM so_far s WHERE s.round_no = w.round_no AND s.account_id = r.account_id)
    UNION ALL
    SELECT round_no, s.balance
    FROM so_far s LEFT JOIN account_replica r ON r.account_id = if(was_deleted, NULL, s.account_id) WHERE NOT is_deleted
)
SELECT round_no, window_end,
       (SELECT count(*) FROM applied a WHERE a.round_no = w.round_no) AS changed_keys,
       (SELECT count(*) FROM targets t WHERE t.round_no = w.round_no) AS target_rows,
       (SELECT sum(balance) FROM targets t WHERE t.round_no = w.round_no) AS balance_total
FROM windows w
"""


def _partition_report_sql(table: str) -> str:
    replica = get_dataset_name(table, "replica")
    amount_column = AMOUNT_COLUMNS[table]
    keys = ", ".join(TABLE_KEYS[table])
    source_column, partition_expr = (
        ("opened_on", "strftime(opened_on, '%Y-%m')")
        if table == "accounts"
        else ("plan_code", "plan_code")
    )
    return f"""
    WITH c AS {latest(table, sync_window_sql(table))},
    roles AS (
        SELECT {source_column}, {amount_column}, 'before' AS role FROM {replica}
        UNION ALL SELECT *, 'after' FROM {merge_result_sql(replica, table, sync_window_sql(table), f"{source_column}, {amount_column}")}
        UNION ALL SELECT {source_column}, {amount_column}, 'touched' FROM {replica} SEMI JOIN c USING ({keys})
        UNION ALL SELECT {source_column}, {amount_column}, 'touched' FROM c WHERE _change_type <> 'delete'
    )
    SELECT nullif({partition_expr}, '') AS folder,
           count(*) FILTER (role = 'before') AS rows_before, count(*) FILTER (role = 'after') AS rows_after,
           sum({amount_column}) FILTER (role = 'after') AS amount_after, bool_or(role = 'touched') AS rewritten
    FROM roles GROUP BY 1
    """


SYNC_PARTITIONED_TARGETS = union_tables_sql(_partition_report_sql, AMOUNT_COLUMNS)

DELIVER_FEED_WITHOUT_IDS = f"""
WITH tied AS (
    FROM coverage_changes
    WHERE {IS_CHANGE} AND _commit_timestamp >= {MAR_1} AND account_id IS NOT NULL AND plan_code IS NOT NULL
    QUALIFY _commit_timestamp = max(_commit_timestamp) OVER (PARTITION BY account_id, plan_code)
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, plan_code) AS rivals
    FROM (SELECT DISTINCT {COVERAGE_COLUMNS} FROM tied WHERE _change_type <> 'delete')
), applied AS (FROM tied ANTI JOIN (FROM versions WHERE rivals > 1) USING (account_id, plan_code))
SELECT {COVERAGE_COLUMNS} FROM coverage_snapshot ANTI JOIN applied USING (account_id, plan_code)
UNION ALL
SELECT {each(COVERAGE_COLUMNS, "v.{}")}
FROM versions v LEFT JOIN coverage_snapshot USING (account_id, plan_code) WHERE rivals = 1
"""

REPLICATE_FROM_SNAPSHOTS = f"""
WITH earlier AS (FROM account_replica QUALIFY count(account_id) OVER (PARTITION BY account_id) = 1),
later AS (FROM account_snapshot QUALIFY count(account_id) OVER (PARTITION BY account_id) = 1),
changed AS (
    SELECT l.*, 2::BIGINT AS source_version, if(e.account_id IS NULL, 'insert', 'update_postimage') AS last_change
    FROM later l LEFT JOIN earlier e ON l.account_id = e.account_id WHERE NOT {same(ACCOUNT_COLUMNS, "l", "e")}
)
FROM changed UNION ALL
SELECT *, 1, 'insert' FROM earlier SEMI JOIN account_snapshot USING (account_id) ANTI JOIN changed USING (account_id)
"""
