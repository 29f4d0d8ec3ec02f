"""Compare source snapshots with destination replicas."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.changes import CHANGE_ID
from changeflow.jobs.snapshots import SnapshotLog
from changeflow.operators import align, diff, reconcile
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.merge import merge
from changeflow.queries.lake import (
    TABLE_KEYS,
    REPLICA_TIMES,
    SNAPSHOT_TIME,
    Lake,
    get_dataset_name,
)
from changeflow.session import new_work_folder


def snapshot_diff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diff from the account replica to the snapshot as a commit, quarantining rows with invalid keys."""
    snapshot, replica, keys = _copies(Lake(spark, data_dir), "accounts")
    snapshot_log = SnapshotLog(
        spark, new_work_folder(spark, "snapshots"), "accounts", keys
    )
    snapshot_log.take_differences(replica, snapshot, version=1, committed=SNAPSHOT_TIME)
    return snapshot_log.source().feed().drop(CHANGE_ID)


def rows_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverages whose key is missing from the replica. Keys containing nulls never match."""
    return diff.anti_join_on_keys(*_copies(Lake(spark, data_dir), "coverages"))


def rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replica coverages whose key is no longer in the source, using a null-safe anti join."""
    snapshot, replica, keys = _copies(Lake(spark, data_dir), "coverages")
    return diff.anti_join_on_keys(replica, snapshot, keys, null_safe=True)


def rows_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverages whose key exists in the replica but whose values match no replica row for that key."""
    return diff.find_modified_rows(*_copies(Lake(spark, data_dir), "coverages"))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that differ between the snapshot and the replica for each account."""
    return diff.changed_columns(*_copies(Lake(spark, data_dir), "accounts"))


def match_plain_and_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverages with the replica using standard and null-safe equality, showing where `=` returns null."""
    return diff.compare_plain_and_null_safe(
        *_copies(Lake(spark, data_dir), "coverages"), ["premium", "ends_on", "sponsor"]
    )


def schema_align_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the coverage replica and snapshot, aligning their columns to handle schema drift."""
    snapshot, replica, _ = _copies(Lake(spark, data_dir), "coverages")
    return align.union_aligned(replica, snapshot)


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that still differ from the snapshot after syncing the replica to the snapshot time."""
    lake = Lake(spark, data_dir)
    source = lake.read("account_snapshot")
    target = _build_synced_replica(lake, "accounts")
    return reconcile.find_mismatched_keys(source, target, TABLE_KEYS["accounts"])


def replica_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and premium totals of the coverage snapshot and synced replica per range of 100 account IDs."""
    lake = Lake(spark, data_dir)
    source = lake.read("coverage_snapshot")
    target = _build_synced_replica(lake, "coverages")
    return reconcile.compute_control_totals(
        source, target, "account_id", range_size=100, amount="premium"
    )


def _copies(lake: Lake, table: str) -> tuple[DataFrame, DataFrame, list[str]]:
    return (
        lake.read(get_dataset_name(table, "snapshot")),
        lake.read(get_dataset_name(table, "replica")),
        TABLE_KEYS[table],
    )


def _build_synced_replica(lake: Lake, table: str) -> DataFrame:
    latest_changes = get_latest_changes(
        lake.feed(table, REPLICA_TIMES[table], SNAPSHOT_TIME), TABLE_KEYS[table]
    )
    return merge(
        lake.read(get_dataset_name(table, "replica")), latest_changes, TABLE_KEYS[table]
    )
