"""Queries that merge changes into tables and reconstruct historical table state."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changeflow.changes import (
    CHANGE_COLUMNS,
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    DELETE,
)
from changeflow.jobs.upkeep import merge_into
from changeflow.operators import history
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.merge import filter_effective_changes, merge, preview_merge
from changeflow.operators.rekeys import add_rekey_deletes
from changeflow.queries.lake import (
    TABLE_KEYS,
    REPLICA_TIMES,
    SNAPSHOT_TIME,
    Lake,
    build_partition_report,
)
from changeflow.sinks.tables import Partitioning


def merge_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes into the account replica and publish the result as a new snapshot."""
    lake = Lake(spark, data_dir)
    store = lake.new_store(accounts="account_replica")
    merge_into(
        store,
        "accounts",
        lake.feed("accounts", REPLICA_TIMES["accounts"]),
        TABLE_KEYS["accounts"],
    )
    return store.read("accounts")


def merge_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the coverage replica, adding the new source column and keeping the target-only column."""
    lake = Lake(spark, data_dir)
    store = lake.new_store(coverages="coverage_replica")
    changes_df = lake.feed("coverages", REPLICA_TIMES["coverages"])
    merge_into(
        store, "coverages", changes_df, TABLE_KEYS["coverages"], add_columns=True
    )
    return store.read("coverages")


def merge_row_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action a merge into the coverage replica would take for each changed key."""
    lake = Lake(spark, data_dir)
    keys = TABLE_KEYS["coverages"]
    latest_df = get_latest_changes(
        lake.feed("coverages", REPLICA_TIMES["coverages"]), keys
    )
    return preview_merge(lake.read("coverage_replica"), latest_df, keys).select(
        *keys, CHANGE_ID, "matched_rows", "action"
    )


def merge_null_safe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the coverage snapshot using null-safe key matching."""
    lake = Lake(spark, data_dir)
    keys = TABLE_KEYS["coverages"]
    latest_df = get_latest_changes(
        lake.feed("coverages", SNAPSHOT_TIME), keys, keep_null_keys=True
    )
    return merge(lake.read("coverage_snapshot"), latest_df, keys, null_safe=True)


def merge_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the coverage snapshot using soft deletes."""
    lake = Lake(spark, data_dir)
    keys = TABLE_KEYS["coverages"]
    latest_df = get_latest_changes(lake.feed("coverages", SNAPSHOT_TIME), keys)
    return merge(
        lake.read("coverage_snapshot"), latest_df, keys, deleted_at="deleted_at"
    )


def merge_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest account changes, excluding those that would leave the replica unchanged."""
    lake = Lake(spark, data_dir)
    keys = TABLE_KEYS["accounts"]
    latest_df = get_latest_changes(
        lake.feed("accounts", REPLICA_TIMES["accounts"]), keys
    )
    return filter_effective_changes(lake.read("account_replica"), latest_df, keys).drop(
        CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIME
    )


def merge_with_rekeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the account replica, also deleting stale rows for accounts whose ID has changed."""
    lake = Lake(spark, data_dir)
    keys = TABLE_KEYS["accounts"]
    store = lake.new_store(accounts="account_replica")
    merge_into(
        store,
        "accounts",
        add_rekey_deletes(lake.feed("accounts", REPLICA_TIMES["accounts"]), keys),
        keys,
    )
    return store.read("accounts")


def merge_partitioned_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one day of changes into accounts partitioned by opening month and report on each partition."""
    lake = Lake(spark, data_dir)
    start = REPLICA_TIMES["accounts"]
    store = lake.new_replicas(
        {"accounts": Partitioning("opened_month", "date_format(opened_on, 'yyyy-MM')")}
    )
    snapshot_before = store.manifest()["accounts"]
    merge_into(
        store,
        "accounts",
        lake.feed("accounts", start, start + timedelta(days=1)),
        TABLE_KEYS["accounts"],
    )
    report_df = build_partition_report(
        store, snapshot_before, store.manifest()["accounts"], "balance"
    ).fillna({"folder": "unknown"})
    return report_df.withColumnsRenamed(
        {"folder": "opened_month", "amount_after": "balance_after"}
    )


def snapshot_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the account snapshot as of mid-January."""
    lake = Lake(spark, data_dir)
    as_of_time = datetime(2025, 1, 15, tzinfo=UTC)
    return history.rewind_snapshot(
        lake.read("account_snapshot"),
        lake.feed("accounts"),
        TABLE_KEYS["accounts"],
        SNAPSHOT_TIME,
        as_of_time,
    )


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 account history and return each row version's status, balance and validity period."""
    lake = Lake(spark, data_dir)
    store = lake.new_store()
    store.save(
        "history",
        history.build_row_history(lake.feed("accounts"), TABLE_KEYS["accounts"]),
    )
    return store.read("history").select(
        CHANGE_ID,
        "account_id",
        "account_status",
        "balance",
        "valid_from",
        "valid_to",
        "is_current",
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment change to its account's state as of the payment's commit timestamp."""
    lake = Lake(spark, data_dir)
    payments_df = lake.feed("payments").select(
        *CHANGE_COLUMNS, "payment_id", "account_id"
    )
    accounts_df = lake.feed("accounts").select(
        *CHANGE_COLUMNS, "account_id", "account_status", "balance"
    )
    account = col("account")
    is_live = account[CHANGE_TYPE] != DELETE
    return history.join_parent_as_of(
        payments_df, accounts_df, TABLE_KEYS["accounts"], "account"
    ).select(
        CHANGE_ID,
        "payment_id",
        "account_id",
        account[CHANGE_ID].alias("account_change_id"),
        when(is_live, "live")
        .when(~is_live, "deleted")
        .otherwise("unknown")
        .alias("account_state"),
        *[
            when(is_live, account[name]).alias(name)
            for name in ("account_status", "balance")
        ],
    )
