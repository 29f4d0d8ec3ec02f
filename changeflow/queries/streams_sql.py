"""DuckDB reference SQL for the final results of the queries in `streams`."""

from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    IS_CHANGE,
    COVERAGE_COLUMNS,
    IS_DELIVERABLE,
    FEED_TABLES,
    FLAT_PAYMENT_COLUMNS,
    IS_KNOWN_TYPE,
    UPDATE_PAIRS,
    union_tables_sql,
    latest,
)

STREAM_INCREMENTAL_APPLY = f"""
SELECT _change_id, {ACCOUNT_COLUMNS}, _commit_timestamp FROM {latest("accounts")} WHERE _change_type <> 'delete'
"""

STREAM_INCREMENTAL_EXPORT = (
    f"SELECT {COVERAGE_COLUMNS} FROM coverage_changes WHERE {IS_DELIVERABLE}"
)

STREAM_LAND_CHANGE_LOG = f"""
SELECT DISTINCT _change_id, {FLAT_PAYMENT_COLUMNS}, _change_type, _commit_version, _commit_timestamp
FROM payment_changes WHERE {IS_KNOWN_TYPE} AND payment_id IS NOT NULL
"""

STREAM_CHANGE_RATES = f"""
SELECT date_trunc('hour', _commit_timestamp) AS hour_start,
       count(DISTINCT _change_id) FILTER (_change_type = 'insert') AS inserts,
       count(DISTINCT _change_id) FILTER (_change_type IN ('update_postimage', 'merge')) AS updates,
       count(DISTINCT _change_id) FILTER (_change_type = 'delete') AS deletes,
       max(_commit_version) AS last_version
FROM account_changes WHERE {IS_CHANGE} GROUP BY 1
"""

STREAM_ROW_HISTORY = f"""
SELECT _change_id, account_id, plan_code, tier, premium, _commit_timestamp AS valid_from,
       lead(_commit_timestamp) OVER (PARTITION BY account_id, plan_code ORDER BY _commit_timestamp, _change_id)
           AS valid_to
FROM (SELECT DISTINCT * FROM coverage_changes WHERE {IS_CHANGE} AND account_id IS NOT NULL AND plan_code IS NOT NULL)
QUALIFY _change_type <> 'delete'
"""

STREAM_PAIR_UPDATE_IMAGES = f"""
SELECT post._change_id, post.account_id, post._commit_timestamp, pre.balance AS old_balance, post.balance AS new_balance
FROM {UPDATE_PAIRS} WHERE pre.balance IS DISTINCT FROM post.balance
"""

STREAM_SYNC_ALL_TABLES = union_tables_sql(lambda table: f"""
    SELECT count(*) FILTER (_change_type <> 'delete') AS live_rows,
           count(*) FILTER (_change_type = 'delete') AS deleted_keys,
           (SELECT max(_commit_version) FROM {FEED_TABLES[table]} WHERE {IS_CHANGE}) AS stored_version
    FROM {latest(table)}
    """)
