"""Queries that read, summarize and maintain change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from changeflow.changes import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    is_deliverable,
)
from changeflow.jobs.upkeep import compact_log, purge_logs
from changeflow.operators import commits, latest, rekeys, updates
from changeflow.plans.progress import get_delivery_progress
from changeflow.queries.lake import (
    TABLE_KEYS,
    REPLICA_TIMES,
    SNAPSHOT_TIME,
    Lake,
    get_dataset_name,
    union_table_reports,
)


def feed_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw account changes for versions 100 to 299, excluding pre-images."""
    return Lake(spark, data_dir).source("accounts").changes_by_version(100, 299)


def feed_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw coverage changes for the first two weeks of February, excluding pre-images."""
    source = Lake(spark, data_dir).source("coverages")
    return source.changes_by_time(REPLICA_TIMES["accounts"], REPLICA_TIMES["coverages"])


def commit_history_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each table's commit history from its feed, with change counts per commit."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: commits.summarize_commits(lake.feed(table))
    )


def feed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum commit version and timestamp retained in each feed."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: commits.history_bounds(
            commits.infer_commit_history(lake.feed(table))
        )
    )


def max_commit_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest commit timestamp for each coverage."""
    return latest.get_last_commit_times(
        Lake(spark, data_dir).feed("coverages").filter(is_deliverable()),
        TABLE_KEYS["coverages"],
    )


def latest_change_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes at each account's latest commit timestamp."""
    return latest.get_latest_changes_with_ties(
        Lake(spark, data_dir).feed("accounts"), TABLE_KEYS["accounts"]
    )


def latest_change_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single latest change for each coverage, including keys that contain nulls."""
    return latest.get_latest_changes(
        Lake(spark, data_dir).feed("coverages"),
        TABLE_KEYS["coverages"],
        keep_null_keys=True,
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each account's February changes into one net insert, update or delete."""
    february_df = Lake(spark, data_dir).feed(
        "accounts", REPLICA_TIMES["accounts"], SNAPSHOT_TIME
    )
    return latest.compute_net_changes(february_df, TABLE_KEYS["accounts"])


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account change log up to the snapshot time and return the published log."""
    store = Lake(spark, data_dir).new_store(log="account_changes")
    compact_log(store, "log", TABLE_KEYS["accounts"], SNAPSHOT_TIME)
    return store.read("log").select(
        CHANGE_ID, "account_id", "balance", CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIME
    )


def purge_delivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge changes delivered to both destinations and count the purged and retained rows in each log."""
    lake = Lake(spark, data_dir)
    store = lake.new_store(
        **{table: get_dataset_name(table, "changes") for table in TABLE_KEYS}
    )
    purge_logs(
        store,
        get_delivery_progress(
            list(TABLE_KEYS), lake.read("export_status"), lake.read("sync_status")
        ),
    )

    def build_purge_report(table: str) -> DataFrame:
        before_df = lake.feed(table).agg(count("*").alias("rows_before"))
        after_df = store.read(table).agg(
            count("*").alias("rows_kept"),
            F.min(COMMIT_VERSION).alias("first_kept_version"),
        )
        return after_df.select(
            (before_df.scalar() - col("rows_kept")).alias("rows_purged"), "*"
        )

    return union_table_reports(build_purge_report)


def update_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each account update."""
    audit_df = updates.audit_updates(Lake(spark, data_dir).feed("accounts"))
    return audit_df.select(
        CHANGE_ID, "after.account_id", COMMIT_TIME, "changed_columns"
    )


def column_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table, how often updates change each column and how often it is the only column changed."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: updates.compute_column_churn(lake.feed(table))
    )


def rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account ID change to the account's final ID."""
    return rekeys.resolve_rekey_chains(
        Lake(spark, data_dir).feed("accounts"), TABLE_KEYS["accounts"]
    ).select(
        CHANGE_ID,
        col("before.account_id").alias("old_account_id"),
        col("after.account_id").alias("new_account_id"),
        col("final.account_id").alias("final_account_id"),
        "hops",
    )
