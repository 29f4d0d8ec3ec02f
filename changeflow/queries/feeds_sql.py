"""DuckDB reference SQL for the queries in `feeds`."""

from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    ALL_FEEDS,
    IS_CHANGE,
    IS_DELIVERABLE,
    FEB_1,
    FEB_15,
    FEED_TABLES,
    MAR_1,
    UPDATE_PAIRS,
    changed_columns_sql,
    exported_version,
    union_tables_sql,
    latest,
    synced_to,
)

FEED_BY_VERSION = f"SELECT * FROM account_changes WHERE _commit_version BETWEEN 100 AND 299 AND {IS_DELIVERABLE}"

FEED_BY_TIMESTAMP = f"""
SELECT * FROM coverage_changes WHERE _commit_timestamp BETWEEN {FEB_1} AND {FEB_15} AND {IS_DELIVERABLE}
"""

COMMIT_HISTORY_FROM_FEED = f"""
SELECT table_name, _commit_version AS commit_version, max(_commit_timestamp) AS commit_timestamp,
       count(*) AS feed_rows,
       count(DISTINCT _change_id) FILTER (_change_type = 'insert') AS inserts,
       count(DISTINCT _change_id) FILTER (_change_type IN ('update_postimage', 'merge')) AS updates,
       count(DISTINCT _change_id) FILTER (_change_type = 'delete') AS deletes
FROM {ALL_FEEDS} GROUP BY ALL
"""

FEED_BOUNDS = union_tables_sql(lambda table: f"""
    SELECT min(version) AS min_version, max(version) AS max_version, min(committed) AS min_ts, max(committed) AS max_ts
    FROM (SELECT _commit_version AS version, max(_commit_timestamp) AS committed FROM {FEED_TABLES[table]} GROUP BY 1)
    """)

MAX_COMMIT_PER_KEY = f"""
SELECT account_id, plan_code, max(_commit_timestamp) AS max_commit_timestamp FROM coverage_changes
WHERE {IS_DELIVERABLE} AND account_id IS NOT NULL AND plan_code IS NOT NULL GROUP BY ALL
"""

LATEST_CHANGE_KEEP_TIES = f"""
SELECT *, max(_commit_timestamp) OVER (PARTITION BY account_id) AS max_commit_timestamp
FROM account_changes WHERE account_id IS NOT NULL AND {IS_DELIVERABLE}
QUALIFY _commit_timestamp = max_commit_timestamp AND {IS_CHANGE}
"""

LATEST_CHANGE_ONE_ROW = f"SELECT * FROM {latest('coverages', null_keys=True)}"

NET_CHANGES = f"""
WITH changes AS (
    SELECT DISTINCT * FROM account_changes
    WHERE {IS_CHANGE} AND account_id IS NOT NULL AND _commit_timestamp BETWEEN {FEB_1} AND {MAR_1}
), ends AS (
    SELECT *, first_value(_change_type) OVER in_order AS first_type,
           count(*) OVER (PARTITION BY account_id) AS change_count
    FROM changes WINDOW in_order AS (PARTITION BY account_id ORDER BY _commit_timestamp, _change_id)
    QUALIFY row_number() OVER in_order = change_count
)
SELECT {ACCOUNT_COLUMNS},
       CASE WHEN first_type = 'insert' THEN 'insert' WHEN _change_type = 'delete' THEN 'delete' ELSE 'update' END
           AS net_type,
       change_count
FROM ends WHERE NOT (first_type = 'insert' AND _change_type = 'delete')
"""

COMPACT_CHANGE_LOG = f"""
SELECT DISTINCT _change_id, account_id, balance, _change_type, _commit_version, _commit_timestamp FROM (
    SELECT * FROM {latest("accounts", f"_commit_timestamp <= {MAR_1}")}
    UNION ALL
    SELECT * FROM account_changes WHERE _commit_timestamp > {MAR_1}
)
"""

PURGE_DELIVERED_CHANGES = union_tables_sql(lambda table: f"""
    SELECT count(*) FILTER (goes) AS rows_purged, count(*) FILTER (NOT goes) AS rows_kept,
           min(_commit_version) FILTER (NOT goes) AS first_kept_version
    FROM (
        SELECT _commit_version,
               (_commit_version <= {exported_version(table)} AND _commit_timestamp < {synced_to(table)}) IS TRUE AS goes
        FROM {FEED_TABLES[table]}
    )
    """)

UPDATE_COLUMN_AUDIT = f"""
SELECT post._change_id, post.account_id, post._commit_timestamp, {changed_columns_sql(ACCOUNT_COLUMNS, "pre", "post")} AS changed_columns
FROM {UPDATE_PAIRS}
"""

REKEY_CHAINS = f"""
WITH RECURSIVE rekeys AS (
    SELECT post._change_id, pre.account_id AS old_account_id, post.account_id AS new_account_id
    FROM {UPDATE_PAIRS} WHERE pre.account_id <> post.account_id
), linked AS (
    SELECT *, (
        SELECT min(later._change_id) FROM rekeys later
        WHERE later.old_account_id = r.new_account_id AND later._change_id > r._change_id
    ) AS successor
    FROM rekeys r
), walk AS (
    SELECT * EXCLUDE (successor), new_account_id AS final_account_id, 1::BIGINT AS hops, successor FROM linked
    UNION ALL
    SELECT w._change_id, w.old_account_id, w.new_account_id, l.new_account_id, w.hops + 1, l.successor
    FROM walk w JOIN linked l ON l._change_id = w.successor
)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
"""
