"""Estimates and models for delivery scheduling, capacity planning and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.operators import sketches
from changeflow.operators.anomalies import score_commits
from changeflow.operators.commits import summarize_commits
from changeflow.operators.forecast import forecast_daily_rows
from changeflow.queries.lake import TABLE_KEYS, Lake, union_table_reports
from changeflow.session import materialize


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keys a daily, weekly or one-time sync of each table would stage."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: sketches.estimate_changed_keys_by_period(
            lake.feed(table), TABLE_KEYS[table]
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: account IDs that make up at least 1% of the account feed."""
    return sketches.find_frequent_keys(
        Lake(spark, data_dir).feed("accounts"), "account_id", share=0.01
    )


def approx_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from upstream update to commit for the account and coverage feeds."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: sketches.estimate_commit_delays(lake.feed(table), "updated_at"),
        ["accounts", "coverages"],
    )


def approx_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the account ID bounds that partition a full load evenly across 16 writers."""
    return sketches.estimate_key_range_bounds(
        Lake(spark, data_dir).read("account_snapshot"), "account_id", ranges=16
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's daily export row count for the two weeks after Q1 2025."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: forecast_daily_rows(
            lake.feed(table), date(2025, 1, 1), date(2025, 3, 31), 14
        )
    )


def unusual_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each commit against its table's baseline, setting `finding` for anomalies to review before a sync.

    The operation name from the commit history is included for context and does not affect the finding.
    """
    lake = Lake(spark, data_dir)
    scored = score_commits(
        materialize(
            union_table_reports(lambda table: summarize_commits(lake.feed(table))),
            "commits",
        )
    )
    operations = lake.read("commit_history").drop("commit_timestamp")
    flagged = scored.withColumn("is_unusual", col("finding").isNotNull())
    return flagged.join(operations, ["table_name", "commit_version"], "left")
