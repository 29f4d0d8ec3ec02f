"""Approximate statistics for planning. Each takes one scan and shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    date_sub,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    weekday,
    xxhash64,
)

from changeflow.changes import COMMIT_TIME, UPSERTS, is_change, has_change_type
from changeflow.functions.columns import all_not_null, column, columns
from changeflow.functions.times import utc_date

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.03%.
QUANTILE_SKETCH_SIZE = 8192
# Pre-merge sketches in groups of this many input partitions, so that no single task has to merge them all.
SKETCHES_PER_MERGE = 1024


def estimate_changed_keys_by_period(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change count and approximate distinct key count per UTC day, per week and overall.

    Only daily sketches are built from the rows; longer periods are unions of the daily sketches.
    """
    day = col("day")
    daily_sketches = (
        feed.filter(is_change() & all_not_null(keys))
        .groupBy(utc_date(col(COMMIT_TIME)).alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*columns(keys)), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    period_starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "all": lit(None).cast("date"),
    }
    period_structs = [
        struct(lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*period_structs)))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("rows").alias("change_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
        )
        .drop("start")
    )


def find_frequent_keys(feed: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Return every key that accounts for at least `share` of the rows, and no key below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, so with
    40 / share counters a threshold halfway between the two bounds is guaranteed to separate them.
    """
    num_counters = lit(int(40 / share))
    sketch_agg = call_function("approx_top_k_accumulate", col("value"), num_counters)
    merge_agg = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(int(2 / share)))
    return (
        _build_global_sketch(feed, column(key), sketch_agg, merge_agg)
        .select(inline(top_k), "values")
        .filter(col("count") >= 0.75 * share * col("values"))
        .toDF(key, "approx_rows", "total_rows")
    )


def estimate_integer_quantiles(
    rows: DataFrame, value: Column, quantile_indices: Sequence[int], num_quantiles: int
) -> DataFrame:
    """For each index, return an input `value` at approximately rank index / `num_quantiles`, and the total `row_count`.

    Nulls are ignored, and the result is empty if no values remain. Unlike `percentile_approx`, the sketch
    keeps 64-bit integers exact.
    """
    ranks = lit([index / num_quantiles for index in quantile_indices])
    quantiles = arrays_zip(
        lit(list(quantile_indices)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    sketch_agg = kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE)
    merge_agg = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return (
        _build_global_sketch(rows, value, sketch_agg, merge_agg)
        .select(inline(quantiles), "values")
        .toDF("mark", "value", "row_count")
    )


def estimate_commit_delays(
    feed: DataFrame, edited_at: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the delay between an upstream edit and the commit of its upsert."""
    delay = unix_micros(COMMIT_TIME) - unix_micros(column(edited_at))
    return estimate_integer_quantiles(
        feed.filter(has_change_type(*UPSERTS)), delay, percentiles, 100
    ).select(
        col("mark").alias("percentile_no"),
        "row_count",
        col("value").alias("delay_micros"),
    )


def estimate_key_range_bounds(table: DataFrame, key: str, ranges: int) -> DataFrame:
    """Estimate the integer key boundaries that split the table into `ranges` partitions of roughly equal size."""
    return estimate_integer_quantiles(
        table, column(key), range(1, ranges), ranges
    ).toDF("cut_no", f"upper_{key}", "total_rows")


def _build_global_sketch(
    rows: DataFrame, value: Column, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Return one row with the `sketch` and count (`values`) of all non-null values, or no rows if there are none.

    `sketch_agg` aggregates the `value` column into a sketch, and `merge_agg` merges the `sketch` column.
    """
    non_null_values = rows.select(value.alias("value")).filter("value IS NOT NULL")
    return (
        non_null_values.withColumn(
            "tasks", floor(spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy("tasks")
        .agg(sketch_agg.alias("sketch"), count("*").alias("values"))
        .groupBy(lit(True))
        .agg(merge_agg.alias("sketch"), F.sum("values").alias("values"))
    )
