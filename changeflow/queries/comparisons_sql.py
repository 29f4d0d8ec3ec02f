"""DuckDB reference SQL for the queries in `comparisons`."""

from changeflow.queries.lake_sql import (
    ACCOUNT_COLUMNS,
    FEB_1,
    FEB_15,
    MAR_1,
    SHARED_COVERAGE_COLUMNS,
    changed_columns_sql,
    merge_result_sql,
    same,
)

SNAPSHOT_DIFF_FEED = f"""
WITH repeated AS (
    SELECT account_id FROM account_replica GROUP BY 1 HAVING count(*) > 1
    UNION
    SELECT account_id FROM account_snapshot GROUP BY 1 HAVING count(*) > 1
), o AS (SELECT * FROM account_replica ANTI JOIN repeated USING (account_id) WHERE account_id IS NOT NULL),
n AS (SELECT * FROM account_snapshot ANTI JOIN repeated USING (account_id) WHERE account_id IS NOT NULL),
changed AS (SELECT account_id FROM o JOIN n USING (account_id) WHERE NOT {same(ACCOUNT_COLUMNS, "o", "n")})
SELECT *, 1::BIGINT AS _commit_version, {MAR_1} AS _commit_timestamp FROM (
    SELECT *, 'insert' AS _change_type FROM n ANTI JOIN o USING (account_id)
    UNION ALL SELECT *, 'delete' FROM o ANTI JOIN n USING (account_id)
    UNION ALL SELECT *, 'update_preimage' FROM o SEMI JOIN changed USING (account_id)
    UNION ALL SELECT *, 'update_postimage' FROM n SEMI JOIN changed USING (account_id)
)
"""

ROWS_NEW = "SELECT * FROM coverage_snapshot ANTI JOIN coverage_replica USING (account_id, plan_code)"

ROWS_REMOVED = f"""
SELECT * FROM coverage_replica r ANTI JOIN coverage_snapshot s ON {same("account_id, plan_code", "r", "s")}
"""

ROWS_MODIFIED = f"""
SELECT s.* FROM coverage_snapshot s
SEMI JOIN coverage_replica USING (account_id, plan_code)
ANTI JOIN coverage_replica r ON {same(SHARED_COVERAGE_COLUMNS, "s", "r")}
"""

CHANGED_COLUMNS = f"""
SELECT s.account_id, r.account_id IS NOT NULL AS in_target,
       CASE WHEN in_target THEN {changed_columns_sql(ACCOUNT_COLUMNS, "s", "r")} END AS changed_columns
FROM account_snapshot s LEFT JOIN account_replica r ON r.account_id = s.account_id
"""

MATCH_PLAIN_AND_NULL_SAFE = f"""
SELECT account_id, plan_code,
       s.premium = r.premium AND s.ends_on = r.ends_on AND s.sponsor = r.sponsor AS plain_match,
       NOT plain_match AS plain_not_match,
       {same("premium, ends_on, sponsor", "s", "r")} AS safe_match,
       NOT safe_match AS safe_not_match
FROM coverage_snapshot s JOIN coverage_replica r USING (account_id, plan_code)
"""

SCHEMA_ALIGN_UNION = f"""
SELECT *, NULL::VARCHAR AS network, 'left' AS side FROM coverage_replica
UNION ALL
SELECT {SHARED_COVERAGE_COLUMNS}, NULL, network, 'right' FROM coverage_snapshot
"""

REPLICA_RECONCILE = f"""
WITH target AS {merge_result_sql("account_replica", "accounts", f"_commit_timestamp BETWEEN {FEB_1} AND {MAR_1}", ACCOUNT_COLUMNS)},
unequal AS ((FROM account_snapshot EXCEPT ALL FROM target) UNION ALL (FROM target EXCEPT ALL FROM account_snapshot)),
counted AS (
    SELECT account_id,
           (SELECT count(*) FROM account_snapshot s WHERE s.account_id = u.account_id) AS source_rows,
           (SELECT count(*) FROM target t WHERE t.account_id = u.account_id) AS target_rows
    FROM (SELECT DISTINCT account_id FROM unequal WHERE account_id IS NOT NULL) u
)
SELECT *, CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
               WHEN source_rows <> target_rows THEN 'row_count' ELSE 'values' END AS problem
FROM counted
"""

REPLICA_CONTROL_TOTALS = f"""
WITH sides AS (
    SELECT account_id, premium, true AS in_source FROM coverage_snapshot
    UNION ALL
    SELECT *, false FROM
    {merge_result_sql("coverage_replica", "coverages", f"_commit_timestamp BETWEEN {FEB_15} AND {MAR_1}", "account_id, premium")}
)
SELECT ((account_id::HUGEINT - (account_id % 100 + 100) % 100) // 100)::BIGINT AS key_range,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
       coalesce(sum(premium) FILTER (in_source), 0) AS source_premium,
       coalesce(sum(premium) FILTER (NOT in_source), 0) AS target_premium,
       source_rows = target_rows AND source_premium = target_premium AS agrees
FROM sides GROUP BY 1
"""
