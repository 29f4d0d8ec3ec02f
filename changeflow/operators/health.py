"""Summarize the data quality issues in a change feed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, stack, when

from changeflow.changes import CHANGE_COLUMNS, CHANGE_ID, COMMIT_TIME, COMMIT_VERSION
from changeflow.functions.columns import first_matching_condition, require_columns
from changeflow.operators.commits import find_history_mismatches
from changeflow.operators.quality import (
    build_row_error_conditions,
    find_sequence_breaks,
)
from changeflow.session import materialize


def summarize_feed_issues(
    feed: DataFrame, keys: Sequence[str], history: DataFrame
) -> DataFrame:
    """Return each detected `problem` and its number of `cases`. The result is empty for a valid feed.

    `subject` indicates which check lists the individual cases: `validate_feed` for rows,
    `find_history_mismatches` for commits and `find_sequence_breaks` for sequences.
    """
    require_columns(feed.columns, [*keys, *CHANGE_COLUMNS], "the change feed")
    commit_cols = [COMMIT_VERSION, COMMIT_TIME]
    row_error = first_matching_condition(**build_row_error_conditions(keys)).alias(
        "fault"
    )
    change_counts_df = feed.groupBy(CHANGE_ID, *commit_cols, row_error).count()
    # A single pass aggregates to a few rows per commit, enough for all row-level and commit-level checks.
    summary_df = change_counts_df.groupBy(*commit_cols, "fault").agg(
        count("*").alias("changes"), F.sum("count").alias("rows")
    )
    summary_df = materialize(summary_df, "feed-summary")

    known_commits_df = history.select(
        "commit_version", "commit_timestamp", lit(True)
    ).toDF(*commit_cols, "listed")
    reason = coalesce("fault", when(isnull("listed"), "unknown_commit"))
    row_issue_counts = stack(
        lit(2), lit("repeat"), col("rows") - col("changes"), reason, "changes"
    )
    issues_by_subject = {
        "rows": summary_df.join(known_commits_df, commit_cols, "left").select(
            row_issue_counts
        ),
        "commits": find_history_mismatches(summary_df, history, weight="rows").select(
            "problem", lit(1)
        ),
        "sequences": find_sequence_breaks(feed, keys).select("problem", lit(1)),
    }
    issue_dfs = [
        df.toDF("problem", "cases").withColumn("subject", lit(subject))
        for subject, df in issues_by_subject.items()
    ]
    detected_df = reduce(DataFrame.union, issue_dfs).filter(
        "problem IS NOT NULL AND cases > 0"
    )
    return detected_df.groupBy("subject", "problem").agg(F.sum("cases").alias("cases"))
