"""SCD Type 2 history, as-of joins and point-in-time snapshots built from a change feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from changeflow.changes import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    LOG_ORDER,
    PRE_IMAGE,
    has_known_type,
    is_change,
    source_columns,
    has_change_type,
)
from changeflow.functions.columns import all_not_null, column, columns
from changeflow.operators.diff import anti_join_on_keys
from changeflow.operators.skew import first_per_key
from changeflow.operators.timeline import look_ahead, look_back

VALID_TO = "valid_to"


def with_valid_to(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate changes, including deletes, and add `valid_to`: the commit time of the key's next change."""
    changes_df = feed.filter(is_change() & all_not_null(keys))
    return look_ahead(changes_df, keys, LOG_ORDER, COMMIT_TIME, VALID_TO)


def to_validity_periods(changes: DataFrame) -> DataFrame:
    """Convert the output of `with_valid_to` to an SCD Type 2 table. A delete closes a period without opening one."""
    return changes.filter(~has_change_type(DELETE)).select(
        CHANGE_ID,
        *columns(source_columns(changes.drop(VALID_TO))),
        col(COMMIT_TIME).alias("valid_from"),
        VALID_TO,
        col(VALID_TO).isNull().alias("is_current"),
    )


def build_row_history(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every version of each row with its validity period."""
    return to_validity_periods(with_valid_to(feed, keys))


def join_parent_as_of(
    feed: DataFrame, parent_feed: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Join each distinct change in `feed` to its parent's latest change committed at or before it.

    The `output_col` struct holds the parent change's id, type and source columns, or null if there
    is no match. The feeds are unioned and ordered per key, which avoids a many-to-many join.
    """
    parent_state = struct(
        CHANGE_ID, CHANGE_TYPE, *columns(source_columns(parent_feed.drop(*keys)))
    )
    parent_df = parent_feed.filter(is_change() & all_not_null(keys)).select(
        *columns(keys),
        *LOG_ORDER,
        lit(False).alias("_asks"),
        parent_state.alias("_state"),
    )
    child_df = feed.filter(is_change()).withColumn("_asks", lit(True))
    timeline_df = child_df.unionByName(parent_df, allowMissingColumns=True)
    filled_df = look_back(
        timeline_df, keys, [COMMIT_TIME, "_asks", CHANGE_ID], "_state", output_col
    )
    return filled_df.filter("_asks").drop("_asks", "_state")


def rewind_snapshot(
    snapshot: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    snapshot_ts: datetime,
    target_ts: datetime,
) -> DataFrame:
    """Roll back a snapshot taken at `snapshot_ts` to its state at `target_ts`, adding each row's `origin`.

    A changed key's earliest feed row after `target_ts` determines its prior state. A pre-image or a delete
    holds the old values (`restored`), an insert means the row did not exist, and a post-image without
    a pre-image shows only that the key existed (`unknown`). All other rows come from the snapshot.
    """
    commit_ts = col(COMMIT_TIME)
    rollback_df = feed.filter(
        has_known_type()
        & all_not_null(keys)
        & (commit_ts > target_ts)
        & (commit_ts <= snapshot_ts)
    )
    has_old_values = has_change_type(PRE_IMAGE, DELETE)
    old_values = {
        name: when(has_old_values, column(name))
        for name in snapshot.drop(*keys).columns
    }
    recovered_df = (
        first_per_key(rollback_df, keys, columns(LOG_ORDER))
        .filter(~has_change_type(INSERT))
        .withColumns(old_values)
        .select(
            *columns(snapshot.columns),
            when(has_old_values, "restored").otherwise("unknown").alias("origin"),
        )
    )
    return (
        anti_join_on_keys(snapshot, rollback_df, keys)
        .withColumn("origin", lit("snapshot"))
        .unionByName(recovered_df)
    )
