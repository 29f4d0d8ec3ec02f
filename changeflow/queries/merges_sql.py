"""DuckDB reference SQL for the queries in `merges`."""

from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    IS_CHANGE,
    COVERAGE_COLUMNS,
    FEB_1,
    FEB_15,
    IS_KNOWN_TYPE,
    MAR_1,
    SHARED_COVERAGE_COLUMNS,
    UPDATE_PAIRS,
    each,
    latest,
    merge_result_sql,
    same,
)

_SINCE_FEB_1 = f"_commit_timestamp >= {FEB_1}"
_SINCE_FEB_15 = f"_commit_timestamp >= {FEB_15}"
_SINCE_MAR_1 = f"_commit_timestamp >= {MAR_1}"
_ONE_DAY = f"_commit_timestamp BETWEEN {FEB_1} AND {FEB_1} + INTERVAL 24 HOURS"

MERGE_APPLY = f"SELECT * FROM {merge_result_sql('account_replica', 'accounts', _SINCE_FEB_1, ACCOUNT_COLUMNS)}"

MERGE_SCHEMA_EVOLUTION = f"""
WITH c AS {latest("coverages", _SINCE_FEB_15)}
SELECT *, NULL::VARCHAR AS network FROM coverage_replica ANTI JOIN c USING (account_id, plan_code)
UNION ALL
SELECT {each(SHARED_COVERAGE_COLUMNS, "c.{}")}, legacy_ref, network
FROM c LEFT JOIN coverage_replica USING (account_id, plan_code) WHERE _change_type <> 'delete'
"""

MERGE_ROW_ACTIONS = f"""
SELECT c.account_id, c.plan_code, _change_id, count(r.account_id) AS matched_rows,
       CASE WHEN _change_type = 'delete' THEN if(matched_rows > 0, 'deleted', 'ignored')
            ELSE if(matched_rows > 0, 'updated', 'inserted') END AS action
FROM {latest("coverages", _SINCE_FEB_15)} c LEFT JOIN coverage_replica r USING (account_id, plan_code)
GROUP BY c.account_id, c.plan_code, _change_id, _change_type
"""

MERGE_NULL_SAFE_KEYS = f"""
SELECT * FROM {merge_result_sql("coverage_snapshot", "coverages", _SINCE_MAR_1, COVERAGE_COLUMNS, null_keys=True)}
"""

MERGE_SOFT_DELETE = f"""
SELECT *, NULL::TIMESTAMPTZ AS deleted_at FROM {merge_result_sql("coverage_snapshot", "coverages", _SINCE_MAR_1, COVERAGE_COLUMNS)}
UNION ALL
SELECT s.*, _commit_timestamp
FROM coverage_snapshot s JOIN {latest("coverages", _SINCE_MAR_1)} USING (account_id, plan_code)
WHERE _change_type = 'delete'
"""

MERGE_CHANGED_ONLY = f"""
SELECT DISTINCT _change_id, {each(ACCOUNT_COLUMNS, "c.{}")},
       CASE WHEN _change_type = 'delete' THEN if(r.account_id IS NULL, NULL, 'delete')
            WHEN r.account_id IS NULL THEN 'insert'
            WHEN NOT {same(ACCOUNT_COLUMNS, "c", "r")} THEN 'update' END AS action
FROM {latest("accounts", _SINCE_FEB_1)} c LEFT JOIN account_replica r ON r.account_id = c.account_id
WHERE action IS NOT NULL
"""

# A rekey's pre-image is replaced by a delete, or by the row that reused the old ID in that commit and retained it.
MERGE_WITH_REKEYS = f"""
WITH feed AS (SELECT DISTINCT * FROM account_changes WHERE {IS_KNOWN_TYPE} AND {_SINCE_FEB_1}),
moves AS (
    SELECT pre._change_id, pre.account_id, post.account_id AS new_id, post._commit_version, post._commit_timestamp
    FROM {UPDATE_PAIRS} WHERE pre.account_id <> post.account_id AND pre.{_SINCE_FEB_1} AND post.{_SINCE_FEB_1}
), entered AS (
    SELECT new_id AS account_id, _commit_version FROM moves
    UNION SELECT account_id, _commit_version FROM feed WHERE _change_type = 'insert'
), sightings AS (
    FROM feed SEMI JOIN entered USING (account_id, _commit_version)
    QUALIFY _change_id = max(_change_id) OVER (PARTITION BY {ACCOUNT_COLUMNS}, _commit_version)
), staying AS (
    SELECT * EXCLUDE (_change_id, _commit_timestamp) FROM sightings WHERE {IS_CHANGE} AND _change_type <> 'delete'
    QUALIFY _change_id = max(_change_id) OVER (PARTITION BY account_id, _commit_version)
), left_behind AS (FROM moves LEFT JOIN staying USING (account_id, _commit_version)),
amended AS (
    FROM feed UNION ALL BY NAME SELECT * REPLACE (coalesce(_change_type, 'delete') AS _change_type) FROM left_behind
)
FROM ({MERGE_APPLY.replace("account_changes", "amended")})
"""

MERGE_PARTITIONED_TARGET = f"""
WITH c AS {latest("accounts", _ONE_DAY)},
roles AS (
    SELECT opened_on, balance, 'before' AS role FROM account_replica
    UNION ALL SELECT *, 'after' FROM {merge_result_sql("account_replica", "accounts", _ONE_DAY, "opened_on, balance")}
    UNION ALL SELECT opened_on, balance, 'touched' FROM account_replica SEMI JOIN c USING (account_id)
    UNION ALL SELECT opened_on, balance, 'touched' FROM c WHERE _change_type <> 'delete'
)
SELECT coalesce(strftime(opened_on, '%Y-%m'), 'unknown') AS opened_month,
       count(*) FILTER (role = 'before') AS rows_before, count(*) FILTER (role = 'after') AS rows_after,
       sum(balance) FILTER (role = 'after') AS balance_after, bool_or(role = 'touched') AS rewritten
FROM roles GROUP BY 1
"""

SNAPSHOT_REWIND = f"""
WITH earliest AS (
    SELECT * FROM account_changes
    WHERE {IS_KNOWN_TYPE} AND account_id IS NOT NULL
      AND _commit_timestamp > TIMESTAMPTZ '2025-01-15 00:00:00+00' AND _commit_timestamp <= {MAR_1}
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _commit_timestamp, _change_id) = 1
)
SELECT *, 'snapshot' AS origin FROM account_snapshot ANTI JOIN earliest USING (account_id)
UNION ALL BY NAME
SELECT {ACCOUNT_COLUMNS}, 'restored' AS origin FROM earliest WHERE _change_type IN ('update_preimage', 'delete')
UNION ALL BY NAME
SELECT account_id, 'unknown' AS origin FROM earliest WHERE _change_type IN ('update_postimage', 'merge')
"""

ROW_HISTORY = f"""
SELECT _change_id, account_id, account_status, balance, _commit_timestamp AS valid_from,
       lead(_commit_timestamp) OVER (PARTITION BY account_id ORDER BY _commit_timestamp, _change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM account_changes WHERE {IS_CHANGE} AND account_id IS NOT NULL)
QUALIFY _change_type <> 'delete'
"""

POINT_IN_TIME_LOOKUP = f"""
WITH p AS (SELECT DISTINCT _change_id, payment_id, account_id, _commit_timestamp FROM payment_changes WHERE {IS_CHANGE}),
a AS (
    SELECT * FROM account_changes WHERE {IS_CHANGE}
    QUALIFY row_number() OVER (PARTITION BY account_id, _commit_timestamp ORDER BY _change_id DESC) = 1
)
SELECT p._change_id, payment_id, p.account_id, a._change_id AS account_change_id,
       CASE WHEN _change_type IS NULL THEN 'unknown' WHEN _change_type = 'delete' THEN 'deleted' ELSE 'live' END
           AS account_state,
       if(account_state = 'live', a.account_status, NULL) AS account_status,
       if(account_state = 'live', a.balance, NULL) AS balance
FROM p ASOF LEFT JOIN a ON a.account_id = p.account_id AND a._commit_timestamp <= p._commit_timestamp
"""
