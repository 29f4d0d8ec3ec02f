"""Reduce a change feed to the latest changes per key, ordered by commit time and then by log position."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from changeflow.changes import (
    CHANGE_COLUMNS,
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    LOG_ORDER,
    UPSERTS,
    is_change,
    is_deliverable,
    deduplicate_changes,
    source_columns,
    has_change_type,
)
from changeflow.functions.columns import all_not_null, columns
from changeflow.functions.compare import row_struct
from changeflow.operators.joins import lookup_join
from changeflow.operators.skew import HotKeys, first_per_key
from changeflow.session import materialize


def get_latest_changes(
    feed: DataFrame, keys: Sequence[str], *, keep_null_keys: bool = False
) -> DataFrame:
    """Return the single latest change for each key, including deletes, as required by a merge."""
    changes = feed.filter(
        is_change() if keep_null_keys else is_change() & all_not_null(keys)
    )
    return first_per_key(changes, keys, [desc(name) for name in LOG_ORDER])


def get_current_rows(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the snapshot produced by replaying the feed into an empty table."""
    return (
        get_latest_changes(feed, keys)
        .filter(~has_change_type(DELETE))
        .drop(*CHANGE_COLUMNS)
    )


def get_last_commit_times(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `max_commit_timestamp` for each key, excluding keys that contain nulls."""
    return (
        feed.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(F.max(COMMIT_TIME).alias("max_commit_timestamp"))
    )


def get_latest_changes_with_ties(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all changes at each key's latest commit time, including duplicates, with `max_commit_timestamp`.

    Rows with an unknown change type can determine that time but are not returned. Ranking drops
    most rows before the shuffle, but the number of ties is unbounded. The pass that detects hot keys
    therefore also computes their latest commit times, so their ties can be selected directly and
    salted. Value columns are scanned only once.
    """
    candidates = feed.filter(is_deliverable() & all_not_null(keys))
    partition_cols = columns(keys)
    hot_keys, last_commit_times = HotKeys.summarised(
        candidates, keys, F.max(COMMIT_TIME).alias("_last")
    )
    if hot_keys:
        joined = candidates.join(broadcast(last_commit_times), list(keys), "left")
        # Salt so that only duplicates of a change from the same input partition stay together.
        id_cols = [name for name in feed.columns if name == CHANGE_ID]
        salt = when(isnotnull("_last"), xxhash64(spark_partition_id(), *id_cols))
        candidates = joined.filter(
            isnull("_last") | (col("_last") == col(COMMIT_TIME))
        ).withColumn("_salt", salt)
        partition_cols.append("_salt")
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc(COMMIT_TIME)))
    tied_changes = candidates.withColumn("_place", rank).filter(
        (col("_place") == 1) & is_change()
    )
    return tied_changes.select(
        *columns(feed.columns), col(COMMIT_TIME).alias("max_commit_timestamp")
    )


def settle_unordered(
    feed: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the latest change per key and the conflicting changes, for a feed with no ordering within commits.

    At a key's latest commit time, upserts take precedence over deletes. If the upserts have different values, the key
    is in conflict: it is excluded from the first DataFrame, and all its changes at that time go into the second.
    """
    tied_changes = materialize(
        get_latest_changes_with_ties(feed.filter(is_change()), keys).drop(
            "max_commit_timestamp"
        ),
        "ties",
    )
    new_values = when(
        has_change_type(*UPSERTS), row_struct(tied_changes.drop(*CHANGE_COLUMNS))
    )
    conflict_flags = tied_changes.groupBy(*columns(keys)).agg(
        (F.min(new_values) != F.max(new_values)).alias("_conflict")
    )
    conflicts = materialize(
        conflict_flags.filter("_conflict").drop("_conflict"), "conflicts"
    )
    return get_latest_changes(
        lookup_join(tied_changes, conflicts, keys, "left_anti"), keys
    ), lookup_join(tied_changes, conflicts, keys, "left_semi")


def compute_net_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one net insert, update or delete per key, with its latest values and `change_count`.

    Rows that were inserted and then deleted within the feed are excluded.
    """
    summary = (
        feed.filter(is_change() & all_not_null(keys))
        .select(*columns(keys), *LOG_ORDER, has_change_type(INSERT).alias("_inserts"))
        .distinct()
        .groupBy(*columns(keys))
        .agg(
            min_by("_inserts", struct(*LOG_ORDER)).alias("_is_new"),
            count("*").alias("change_count"),
        )
    )
    is_new = col("_is_new")
    is_deleted = col(CHANGE_TYPE) == DELETE
    net_type = when(is_new, INSERT).when(is_deleted, DELETE).otherwise("update")
    return (
        get_latest_changes(feed, keys)
        .join(summary, list(keys))
        .filter(~(is_new & is_deleted))
        .select(
            *columns(source_columns(feed)), net_type.alias("net_type"), "change_count"
        )
    )


def compact_feed(feed: DataFrame, keys: Sequence[str], cutoff: datetime) -> DataFrame:
    """Keep only the latest change per key up to and including `cutoff`, and deduplicate later rows."""
    within_cutoff = col(COMMIT_TIME) <= cutoff
    return get_latest_changes(feed.filter(within_cutoff), keys).unionByName(
        deduplicate_changes(feed.filter(~within_cutoff))
    )
