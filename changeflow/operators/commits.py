"""Commit-level aggregations of a change feed. All of them pre-aggregate rows by commit before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from changeflow.changes import CHANGE_KINDS, COMMIT_TIME, COMMIT_VERSION, is_deliverable
from changeflow.functions.columns import any_of, first_matching_condition
from changeflow.operators.bitmaps import (
    ID_BLOCK,
    change_bitmap_columns,
    bitmap_union_aggs,
)

# Commit history operations that change rows; others, such as OPTIMIZE, only reorganize files.
ROW_OPERATIONS = ("MERGE", "WRITE", "UPDATE", "DELETE")


def infer_commit_history(feed: DataFrame) -> DataFrame:
    """Infer the commit history from a feed. Commits that changed no rows are not included."""
    return feed.groupBy(col(COMMIT_VERSION).alias("commit_version")).agg(
        F.max(COMMIT_TIME).alias("commit_timestamp")
    )


def summarize_commits(feed: DataFrame) -> DataFrame:
    """Return each commit's timestamp, `feed_rows`, and exact distinct counts of inserts, updates and deletes."""
    return (
        feed.select(
            col(COMMIT_VERSION).alias("commit_version"),
            COMMIT_TIME,
            *change_bitmap_columns(),
        )
        .groupBy("commit_version", ID_BLOCK)
        .agg(
            F.max(COMMIT_TIME).alias("commit_timestamp"),
            count("*").alias("feed_rows"),
            *bitmap_union_aggs(),
        )
        .groupBy("commit_version")
        .agg(
            F.max("commit_timestamp").alias("commit_timestamp"),
            F.sum("feed_rows").alias("feed_rows"),
            *[F.sum(bit_count(kind)).alias(kind) for kind in CHANGE_KINDS],
        )
    )


def history_bounds(history: DataFrame) -> DataFrame:
    """Return one row with the min and max version and timestamp of a commit history, or nulls if it is empty."""
    return history.agg(
        F.min("commit_version").alias("min_version"),
        F.max("commit_version").alias("max_version"),
        F.min("commit_timestamp").alias("min_ts"),
        F.max("commit_timestamp").alias("max_ts"),
    )


def find_history_mismatches(
    feed: DataFrame, history: DataFrame, weight: str | None = None
) -> DataFrame:
    """Reconcile a feed with its table's commit history and return each mismatched commit with its `problem`.

    For a pre-aggregated feed, `weight` names the column holding the original row counts.
    """
    row_count = F.sum(weight) if weight else count("*")
    feed_commits_df = feed.groupBy(col(COMMIT_VERSION).alias("commit_version")).agg(
        row_count.alias("feed_rows"),
        F.min(COMMIT_TIME).alias("_earliest"),
        F.max(COMMIT_TIME).alias("_latest"),
    )
    history_ts = col("commit_timestamp")
    problem = first_matching_condition(
        not_in_history=history_ts.isNull(),
        time_mismatch=(col("_earliest") != history_ts) | (col("_latest") != history_ts),
        no_rows=col("feed_rows").isNull() & col("operation_name").isin(*ROW_OPERATIONS),
    )
    return (
        feed_commits_df.join(history, "commit_version", "full")
        .select(
            "commit_version",
            problem.alias("problem"),
            zeroifnull("feed_rows").alias("feed_rows"),
        )
        .filter(col("problem").isNotNull())
    )


def compute_backlog(feed: DataFrame, **pending_filters: Column) -> DataFrame:
    """Return the pending row and commit counts for each destination passed as a keyword argument.

    Each predicate uses a row's commit version and timestamp to decide whether it is pending for that destination.
    The predicates are pushed down, so files already delivered to every destination are skipped.
    """
    pending_df = feed.filter(is_deliverable() & any_of(pending_filters.values()))
    commits_df = pending_df.groupBy(COMMIT_VERSION, COMMIT_TIME).agg(
        count("*").alias("_rows")
    )
    backlog_structs = [
        struct(
            lit(destination).alias("destination_type"),
            zeroifnull(F.sum(when(is_pending, col("_rows")))).alias("pending_rows"),
            count_distinct(when(is_pending, col(COMMIT_VERSION))).alias(
                "pending_commits"
            ),
            F.min(when(is_pending, col(COMMIT_TIME))).alias("oldest_pending"),
        )
        for destination, is_pending in pending_filters.items()
    ]
    return commits_df.agg(array(*backlog_structs).alias("backlogs")).select(
        inline("backlogs")
    )
