"""Detect commits whose size or change type distribution is anomalous for their table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from changeflow.changes import CHANGE_KINDS
from changeflow.functions.columns import first_matching_condition

# Median of the G statistic under the null hypothesis: chi-squared with two degrees of freedom.
CHI_SQUARED_MEDIAN = 1.386
# A score of s is reached by chance once in exp(s / 2) commits, so the false positive rate is about 1 in 3 million.
DEFAULT_THRESHOLD = 30.0
# A commit with a typical change type distribution is flagged only at this multiple of the median size or above.
DEFAULT_SURGE_RATIO = 20.0


def score_commits(
    commits: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    surge_ratio: float = DEFAULT_SURGE_RATIO,
) -> DataFrame:
    """Add `mix_score`, `size_ratio` and, for anomalous commits, a `finding` to commit summaries.

    `commits` has one row per `table_name` and commit, with its insert, update and delete counts.
    A table's baseline is the mean of its per-commit change type proportions, so commits are weighted
    equally regardless of size. The score is the likelihood-ratio (G) statistic of a commit's counts
    against that baseline. When proportions vary between commits, the statistic grows with commit
    size, so it is corrected by the table's median overdispersion.
    """
    size = col("_size")
    sized_df = commits.withColumn("_size", sum(map(col, CHANGE_KINDS))).filter(size > 0)
    # The floor prevents rare change types from getting zero probability.
    baseline_proportions = [
        greatest(avg(col(kind) / size), 1 / (count("*") + 2)).alias(kind)
        for kind in CHANGE_KINDS
    ]
    baseline_df = sized_df.groupBy("table_name").agg(
        struct(*baseline_proportions, percentile_approx(size, 0.5).alias("size")).alias(
            "_usual"
        )
    )
    g_stats_df = sized_df.join(baseline_df, "table_name").withColumn(
        "_surprise", 2 * sum(map(_g_test_term, CHANGE_KINDS))
    )
    overdispersion = greatest(
        (col("_surprise") / CHI_SQUARED_MEDIAN - 1) / size, lit(0.0)
    )
    overdispersion_df = g_stats_df.groupBy("table_name").agg(
        percentile_approx(overdispersion, 0.5).alias("_wander")
    )

    score = greatest("_surprise", lit(0.0)) / (1 + col("_wander") * size)
    size_ratio = size / col("_usual.size")
    is_anomalous_mix = score >= threshold
    finding = first_matching_condition(
        overwrite=is_anomalous_mix
        & _exceeds_expected("deletes")
        & (2 * col("inserts") >= col("deletes")),
        mass_delete=is_anomalous_mix & _exceeds_expected("deletes"),
        bulk_insert=is_anomalous_mix & _exceeds_expected("inserts"),
        bulk_update=is_anomalous_mix,
        surge=size_ratio >= surge_ratio,
    )
    return g_stats_df.join(overdispersion_df, "table_name").select(
        *commits.columns,
        score.alias("mix_score"),
        size_ratio.alias("size_ratio"),
        finding.alias("finding")
    )


def _expected_count(kind: str) -> Column:
    return col("_size") * col("_usual")[kind]


def _exceeds_expected(kind: str) -> Column:
    return col(kind) > _expected_count(kind)


def _g_test_term(kind: str) -> Column:
    return when(
        col(kind) > 0, col(kind) * log(col(kind) / _expected_count(kind))
    ).otherwise(0.0)
