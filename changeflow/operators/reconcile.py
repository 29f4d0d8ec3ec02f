"""Reconcile a destination with its source after a sync."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from changeflow.changes import COMMIT_TIME, DELETE, has_change_type
from changeflow.functions.columns import (
    all_not_null,
    column,
    columns,
    first_matching_condition,
)
from changeflow.functions.compare import row_struct, row_hash
from changeflow.functions.decimals import MAX_PRECISION
from changeflow.operators.skew import distinct_keys


def widen_for_sum(df: DataFrame, amount: str) -> Column:
    """Return the `amount` column, widening decimals to precision 38 to avoid overflow when summed."""
    data_type = df.schema[amount].dataType
    if isinstance(data_type, DecimalType):
        return column(amount).cast(DecimalType(MAX_PRECISION, data_type.scale))
    return column(amount)


def find_mismatched_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys whose rows differ between source and target, taking duplicate counts into account.

    The `problem` column is `missing` (source only), `extra` (target only), `row_count` or `values`.
    """
    row_values = row_struct(source).alias("_content")
    source_count = col("source_rows")
    target_count = col("target_rows")
    problem = first_matching_condition(
        missing=target_count == 0,
        extra=source_count == 0,
        row_count=source_count != target_count,
        values=lit(True),
    )
    return (
        _union_with_source_flag(source, target, [*columns(keys), row_values])
        .filter(all_not_null(keys))
        .groupBy(*columns(keys), "_content")
        .agg(*_row_count_aggregates())
        .groupBy(*columns(keys))
        .agg(
            bool_or(source_count != target_count).alias("_differs"),
            F.sum(source_count).alias("source_rows"),
            F.sum(target_count).alias("target_rows"),
        )
        .filter("_differs")
        .select(*columns(keys), source_count, target_count, problem.alias("problem"))
    )


def compute_control_totals(
    source: DataFrame, target: DataFrame, key: str, range_size: int, amount: str
) -> DataFrame:
    """Compare source and target row counts and `amount` totals per integer key range of width `range_size`."""
    # Integer division rounds toward zero, so subtract 1 when the remainder is negative to get floor division.
    key_range = call_function("div", column(key), lit(range_size)) - (
        column(key) % range_size < 0
    ).cast("int")
    in_source = col("_in_source")
    source_total = f"source_{amount}"
    target_total = f"target_{amount}"
    return (
        _union_with_source_flag(
            source,
            target,
            [
                key_range.alias("key_range"),
                widen_for_sum(source, amount).alias("_amount"),
            ],
        )
        .groupBy("key_range")
        .agg(
            *_row_count_aggregates(),
            zeroifnull(F.sum(when(in_source, col("_amount")))).alias(source_total),
            zeroifnull(F.sum(when(~in_source, col("_amount")))).alias(target_total),
        )
        .withColumn(
            "agrees",
            (col("source_rows") == col("target_rows"))
            & (column(source_total) == column(target_total)),
        )
    )


def compare_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with the source and target row counts and whether their contents match, ignoring order.

    Each checksum is the sum of the table's 64-bit row hashes, so no input rows are shuffled.
    """
    digest = row_hash(source).cast(DecimalType(MAX_PRECISION, 0)).alias("_digest")
    signed_digest = when(col("_in_source"), col("_digest")).otherwise(-col("_digest"))
    checksums_match = zeroifnull(F.sum(signed_digest)) == 0
    summary = _union_with_source_flag(source, target, [digest]).agg(
        *_row_count_aggregates(), checksums_match.alias("agrees")
    )
    return summary.withColumn(
        "agrees", col("agrees") & (col("source_rows") == col("target_rows"))
    )


def find_orphans(
    children: DataFrame,
    parents: DataFrame,
    parent_changes: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Find parent keys that have child rows but no parent row, and compute `aggregates` over those child rows.

    `parent_changes` holds each parent's latest change. If that is a delete, `deleted_at` is its commit time.
    """
    deletions = parent_changes.filter(has_change_type(DELETE)).select(
        *columns(keys), col(COMMIT_TIME).alias("deleted_at")
    )
    return (
        children.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(*aggregates)
        .join(distinct_keys(parents, keys), list(keys), "left_anti")
        .join(deletions, list(keys), "left")
    )


def _union_with_source_flag(
    source: DataFrame, target: DataFrame, select_cols: Sequence[Column | str]
) -> DataFrame:
    return source.select(*select_cols, lit(True).alias("_in_source")).unionByName(
        target.select(*select_cols, lit(False).alias("_in_source"))
    )


def _row_count_aggregates() -> list[Column]:
    in_source = col("_in_source")
    return [
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("target_rows"),
    ]
