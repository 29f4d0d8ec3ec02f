"""DuckDB reference SQL for the queries in `planning`."""

from changeflow.queries.lake_sql import (
    ALL_FEEDS,
    IS_DELIVERABLE,
    FEED_TABLES,
    RUN_TIME,
    exported_version,
    union_tables_sql,
    strip_whitespace_sql,
    synced_to,
)

_LATEST_EXPORT_STATUS = """(
    SELECT table_name, destination_type, last_run_time, last_processed_version FROM export_status
    QUALIFY row_number() OVER (
        PARTITION BY table_name, destination_type
        ORDER BY last_run_time DESC NULLS LAST, last_processed_version DESC NULLS LAST
    ) = 1
)"""

_NAMED_COLUMNS = f"""(
    SELECT *, '"' || lower({strip_whitespace_sql("col_name")}) || '"' AS standard_name FROM source_columns
    WHERE standard_name <> '""' AND NOT starts_with(standard_name, '"#')
)"""

PLAN_EXPORT_WINDOWS = f"""
WITH due AS (
    SELECT c.table_name, last_processed_version AS saved, last_run_time, count(commit_version) > 0 AS needs_run,
           min(commit_version) AS lowest, max(commit_version) AS max_version,
           min(commit_timestamp) AS min_ts, max(commit_timestamp) AS max_ts
    FROM (SELECT DISTINCT source_table AS table_name FROM outbound_config WHERE destination_type = 's3') c
    LEFT JOIN {_LATEST_EXPORT_STATUS} s ON s.table_name = c.table_name AND destination_type = 's3'
    LEFT JOIN commit_history h ON h.table_name = c.table_name AND (commit_version > last_processed_version) IS NOT FALSE
    WHERE c.table_name IS NOT NULL GROUP BY ALL
)
SELECT table_name, needs_run, if(needs_run, coalesce(saved + 1, lowest), NULL) AS min_version, max_version,
       min_ts, max_ts, if(needs_run, coalesce(last_run_time, if(saved IS NULL, min_ts, NULL)), NULL)::DATE AS start_date
FROM due
"""

PLAN_EXPORT_TARGETS = f"""
WITH entries AS (
    SELECT * REPLACE (coalesce(lower(output_format), 'parquet') AS output_format),
           auto_find IS NULL OR lower({strip_whitespace_sql("auto_find")}) IN ('true', '1', 'yes') AS by_keyword,
           regexp_extract_all(regexp_replace(bucket_url, '^s3://', ''), '[^/]+') AS pieces
    FROM outbound_config WHERE destination_type = 's3'
)
SELECT entry_id, output_format, by_keyword,
       CASE WHEN coalesce({strip_whitespace_sql("source_table")}, '') = '' THEN 'blank_table'
            WHEN by_keyword AND {strip_whitespace_sql("bucket_keyword")} = '' THEN 'blank_keyword'
            WHEN NOT by_keyword AND coalesce({strip_whitespace_sql("bucket_url")}, '') = '' THEN 'blank_url'
            WHEN (layer IN ('bronze', 'silver', 'gold')) IS NOT TRUE THEN 'bad_layer'
            WHEN output_format NOT IN ('json', 'csv', 'parquet') THEN 'bad_format' END AS problem,
       if(problem IS NULL AND NOT by_keyword, 's3://' || array_to_string(pieces || [source_table], '/'), NULL) AS folder
FROM entries
"""

PLAN_SYNC_WORK_LIST = f"""
WITH entries AS (
    SELECT entry_id, source_table, coalesce(nullif(target_table, ''), source_table) AS target_table, merge_keys,
           (SELECT max(latest_updated_timestamp) FROM sync_status s
            WHERE table_name = source_table AND s.destination_type = 'sqlserver') AS min_ts,
           (SELECT max(commit_timestamp) FROM commit_history WHERE table_name = source_table) AS max_ts
    FROM outbound_config WHERE destination_type = 'sqlserver'
)
SELECT entry_id, source_table, target_table, left(target_table, 118) || '_temp_load' AS staging_table, merge_keys,
       min_ts, max_ts,
       CASE WHEN coalesce({strip_whitespace_sql("source_table")}, '') = '' OR coalesce(len(merge_keys), 0) = 0 THEN 'invalid'
            WHEN max_ts IS NULL THEN 'skip' WHEN min_ts IS NULL THEN 'historical'
            WHEN min_ts < max_ts THEN 'cdc' ELSE 'skip' END AS load_kind
FROM entries
"""

PLAN_BACKFILL_WINDOWS = f"""
WITH RECURSIVE commits AS (
    SELECT table_name, _commit_version AS version, count(*) AS size,
           row_number() OVER (PARTITION BY table_name ORDER BY _commit_version) AS place,
           ceil(sum(count(*)) OVER (PARTITION BY table_name) / 20) AS budget
    FROM {ALL_FEEDS} WHERE {IS_DELIVERABLE} GROUP BY 1, 2
), packed AS (
    SELECT table_name, version, place, 1 AS window_no, size AS filled FROM commits WHERE place = 1
    UNION ALL
    SELECT c.table_name, c.version, c.place, window_no + (filled + size > budget)::INT,
           if(filled + size > budget, size, filled + size)
    FROM packed p JOIN commits c ON c.table_name = p.table_name AND c.place = p.place + 1
)
SELECT table_name, window_no, min(version) AS first_version, max(version) AS last_version, max(filled) AS row_count
FROM packed GROUP BY ALL
"""

TARGET_TABLE_DEFINITIONS = rf"""
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY row_no))::INT AS column_no,
       standard_name AS column_name,
       CASE WHEN starts_with(data_type, 'varchar') OR starts_with(data_type, 'char') THEN lower(data_type)
            WHEN regexp_full_match(data_type, 'tinyint|smallint|int|bigint|date|decimal\(\d+,\d+\)')
                THEN upper(data_type)
            WHEN regexp_matches(data_type, '^(array|map|struct)<') THEN 'NVARCHAR(MAX)'
            ELSE CASE data_type WHEN 'boolean' THEN 'BIT' WHEN 'float' THEN 'REAL' WHEN 'double' THEN 'FLOAT'
                                WHEN 'binary' THEN 'VARBINARY(MAX)' WHEN 'timestamp' THEN 'DATETIMEOFFSET'
                                WHEN 'timestamp_ntz' THEN 'DATETIME2' ELSE 'VARCHAR(MAX)' END
       END AS target_type
FROM (FROM {_NAMED_COLUMNS} QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, standard_name))
"""

STANDARDIZE_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY table_name, standard_name) > 1 AS collides
FROM (SELECT DISTINCT table_name, col_name, standard_name FROM {_NAMED_COLUMNS})
"""

STATUS_UPSERT_VERSION = f"""
WITH upserts AS (
    SELECT table_name, 's3' AS destination_type, {RUN_TIME} AS last_run_time,
           max(_commit_version) AS last_processed_version
    FROM {ALL_FEEDS} WHERE {IS_DELIVERABLE} GROUP BY table_name
)
SELECT * FROM upserts UNION ALL SELECT * FROM {_LATEST_EXPORT_STATUS} ANTI JOIN upserts USING (table_name, destination_type)
"""

STATUS_UPSERT_TIMESTAMP = """
WITH upserts AS (
    SELECT table_name, 'sqlserver' AS destination_type, max(commit_timestamp) AS latest_updated_timestamp
    FROM commit_history
    WHERE table_name IN (SELECT source_table FROM outbound_config c WHERE c.destination_type = 'sqlserver')
    GROUP BY table_name
)
SELECT * FROM upserts
UNION ALL
SELECT table_name, destination_type, max(latest_updated_timestamp)
FROM sync_status ANTI JOIN upserts USING (table_name, destination_type) GROUP BY ALL
"""

DELIVERY_BACKLOG = union_tables_sql(
    lambda table: " UNION ALL ".join(
        f"""
        SELECT '{destination}' AS destination_type, count(*) AS pending_rows,
               count(DISTINCT _commit_version) AS pending_commits, min(_commit_timestamp) AS oldest_pending
        FROM {FEED_TABLES[table]} WHERE {IS_DELIVERABLE} AND ({pending_filter}) IS NOT FALSE
        """
        for destination, pending_filter in [
            ("s3", f"_commit_version > {exported_version(table)}"),
            ("sqlserver", f"_commit_timestamp > {synced_to(table)}"),
        ]
    )
)
