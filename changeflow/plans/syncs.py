"""Plan database syncs: determine the load type and commit time range for each configured table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, size, substring

from changeflow.functions.columns import first_matching_condition
from changeflow.functions.text import is_blank
from changeflow.functions.times import to_utc_datetime
from changeflow.plans.progress import DATABASE_DESTINATION, SYNC_STATUS
from changeflow.sinks.destination import STAGING_STEM_LENGTH, STAGING_SUFFIX


def build_sync_work_list(
    config: DataFrame, status: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the config's database entries with their target and staging tables, sync window and `load_kind`.

    `load_kind` is invalid (missing table or merge keys), skip (no new commits), historical (initial load) or cdc.
    """
    watermarks = SYNC_STATUS.newest_for(status, DATABASE_DESTINATION).toDF(
        "source_table", "min_ts"
    )
    latest_commits = (
        history.groupBy("table_name")
        .agg(F.max("commit_timestamp"))
        .toDF("source_table", "max_ts")
    )
    source, keys, start, end = map(
        col, ("source_table", "merge_keys", "min_ts", "max_ts")
    )
    target = coalesce(nullif(col("target_table"), lit("")), source)
    staging = concat(substring(target, 1, STAGING_STEM_LENGTH), lit(STAGING_SUFFIX))
    load_kind = first_matching_condition(
        invalid=is_blank(source) | keys.isNull() | (size(keys) == 0),
        skip=end.isNull() | (start >= end),
        historical=start.isNull(),
        cdc=start < end,
    )
    return (
        config.filter(col("destination_type") == DATABASE_DESTINATION)
        .join(watermarks, "source_table", "left")
        .join(latest_commits, "source_table", "left")
        .withColumns(
            {"target_table": target, "staging_table": staging, "load_kind": load_kind}
        )
    )


def next_window_end(
    history: DataFrame, watermark: datetime | None, max_commits: int
) -> datetime | None:
    """Return the last of the next `max_commits` distinct commit timestamps after `watermark`, or None if there are none."""
    commit_ts = col("commit_timestamp")
    pending = history if watermark is None else history.filter(commit_ts > watermark)
    return to_utc_datetime(
        pending.select(commit_ts)
        .distinct()
        .orderBy(commit_ts)
        .limit(max_commits)
        .agg(F.max(commit_ts))
        .first()[0]
    )
