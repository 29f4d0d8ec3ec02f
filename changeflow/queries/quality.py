"""Data quality checks on change feeds and tables, before and after delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from changeflow.changes import CHANGE_COLUMNS, CHANGE_ID, UPSERTS, has_change_type
from changeflow.jobs.upkeep import QUARANTINE_TABLE, validate_and_publish_feed
from changeflow.operators import commits, health, quality, reconcile
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.merge import merge
from changeflow.operators.staging import drop_change_columns
from changeflow.queries.lake import (
    AMOUNT_COLUMNS,
    TABLE_KEYS,
    SNAPSHOT_TIME,
    Lake,
    get_dataset_name,
    union_table_reports,
    build_total_aggregates,
)


def validate_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the account feed and count the quarantined rows by change ID and reason."""
    lake = Lake(spark, data_dir)
    store = lake.new_store()
    accounts = lake.source("accounts")
    raw_feed = spark.read.parquet(accounts.feed_path)
    validate_and_publish_feed(
        store, raw_feed, TABLE_KEYS["accounts"], accounts.history()
    )
    return (
        store.read(QUARANTINE_TABLE)
        .groupBy(CHANGE_ID, "reason")
        .agg(count("*").alias("row_count"))
    )


def feed_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that are missing from a feed or have no match in the commit history."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: commits.find_history_mismatches(
            lake.feed(table), lake.source(table).history()
        )
    )


def change_sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same account."""
    return quality.find_sequence_breaks(
        Lake(spark, data_dir).feed("accounts"), TABLE_KEYS["accounts"]
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's invalid rows, commit mismatches and sequence breaks by problem type."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: health.summarize_feed_issues(
            lake.feed(table), TABLE_KEYS[table], lake.source(table).history()
        )
    )


def merge_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with multiple changes at their latest commit timestamp."""
    lake = Lake(spark, data_dir)
    return quality.find_tie_conflicts(
        lake.feed("accounts"), lake.read("account_replica"), TABLE_KEYS["accounts"]
    )


def merge_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate merge keys in the snapshots and replicas."""
    lake = Lake(spark, data_dir)
    dataset_kinds = ("snapshot", "replica")
    keys = {
        get_dataset_name(table, kind): TABLE_KEYS[table]
        for table in ("coverages", "accounts")
        for kind in dataset_kinds
    }
    return union_table_reports(
        lambda name: quality.find_key_violations(lake.read(name), keys[name]), keys
    )


def target_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot values that the standard database types would reject or corrupt."""
    lake = Lake(spark, data_dir)
    return union_table_reports(
        lambda table: quality.check_type_compatibility(
            lake.read(get_dataset_name(table, "snapshot"))
        ),
        AMOUNT_COLUMNS,
    )


def text_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check upserted string values in each feed against the column widths declared in the catalog."""
    lake = Lake(spark, data_dir)

    def check_widths(table: str) -> DataFrame:
        source = replace(
            lake.source(table), description_path=lake.path("source_columns")
        )
        upserts = drop_change_columns(
            lake.feed(table).filter(has_change_type(*UPSERTS))
        )
        return quality.check_text_widths(upserts, source.declared_types())

    return union_table_reports(check_widths)


def orphans_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs with orphaned coverages after merging the latest changes into both snapshots."""
    lake = Lake(spark, data_dir)

    def sync_snapshot(table: str, *value_columns: str) -> tuple[DataFrame, DataFrame]:
        keys = TABLE_KEYS[table]
        latest_changes = get_latest_changes(
            lake.feed(table, SNAPSHOT_TIME).select(
                *CHANGE_COLUMNS, *keys, *value_columns
            ),
            keys,
        )
        return (
            merge(
                lake.read(get_dataset_name(table, "snapshot")).select(
                    *keys, *value_columns
                ),
                latest_changes,
                keys,
            ),
            latest_changes,
        )

    (accounts, account_changes), (coverages, _) = sync_snapshot(
        "accounts"
    ), sync_snapshot("coverages", "premium")
    aggregates = build_total_aggregates(
        coverages, "premium", "coverage_rows", "premium_total"
    )
    return reconcile.find_orphans(
        coverages, accounts, account_changes, TABLE_KEYS["accounts"], aggregates
    )
