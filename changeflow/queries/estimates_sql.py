"""DuckDB reference SQL for the only query in `estimates` with an exact result."""

from changeflow.queries.lake_sql import IS_DELIVERABLE, FEED_TABLES, union_tables_sql

CHANGE_VOLUME_FORECAST = union_tables_sql(lambda table: f"""
    WITH daily AS (
        SELECT day_no, day_no % 7 AS weekday, count(_change_id) AS volume
        FROM range(90) days(day_no)
        LEFT JOIN {FEED_TABLES[table]} ON _commit_timestamp::DATE - DATE '2025-01-01' = day_no AND {IS_DELIVERABLE}
        GROUP BY ALL
    ), weekdays AS (
        SELECT weekday, avg(day_no) AS mean_day, avg(volume) AS mean_volume,
               sum(regr_sxy(volume, day_no)) OVER () / sum(regr_sxx(volume, day_no)) OVER () AS slope
        FROM daily GROUP BY weekday
    )
    SELECT DATE '2025-01-01' + day_no::INT AS forecast_date,
           greatest(mean_volume + slope * (day_no - mean_day), 0) AS expected_rows
    FROM range(90, 104) days(day_no) JOIN weekdays ON weekday = day_no % 7
    """)
