"""Find the differences between two copies of a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count_if,
    dense_rank,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from changeflow.changes import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POST_IMAGE,
    PRE_IMAGE,
    has_change_type,
)
from changeflow.functions.columns import all_not_null, column, columns
from changeflow.functions.compare import to_comparable, differing_fields, rows_match
from changeflow.operators.joins import lookup_join, salted_join, filter_by_keys
from changeflow.operators.skew import distinct_keys

_ID_SHARDS = 1 << 14
_IDS_PER_COMMIT = 1 << 38


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is missing from `other`, such as new source rows or destination rows to delete."""
    return lookup_join(
        df, distinct_keys(other, keys), keys, "left_anti", null_safe=null_safe
    )


def find_modified_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key exists in the target but that match no target row on the shared columns."""
    values = struct(
        *[
            to_comparable(column(field.name), field.dataType)
            for field in shared_value_fields(source, target, keys)
        ]
    )
    source_values_df, target_values_df = (
        df.withColumn("_values", values) for df in (source, target)
    )
    # Most rows are unchanged, so filtering them out first keeps the second join small.
    unmatched_df = anti_join_on_keys(
        source_values_df, target_values_df, [*keys, "_values"], null_safe=True
    ).drop("_values")
    return lookup_join(
        unmatched_df, distinct_keys(target, keys), keys, "left_semi", drawn_from=source
    )


def changed_columns(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the names of the differing columns for each pair of source and target rows with the same key.

    An unmatched source row produces one row with `in_target` set to false.
    """
    fields = shared_value_fields(source, target, keys)
    changed_fields = differing_fields(col("_source"), col("_target"), fields)
    matched_df = _join_matching_rows(source, target, keys, fields).select(
        *columns(keys),
        lit(True).alias("in_target"),
        changed_fields.alias("changed_columns"),
    )
    unmatched_df = anti_join_on_keys(source, target, keys).select(
        *columns(keys), lit(False).alias("in_target")
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def compare_plain_and_null_safe(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compare each pair of source and target rows with the same key using both standard and null-safe equality."""
    fields = source.select(*columns(compare_cols)).schema.fields
    plain_match, safe_match = (
        rows_match(col("_source"), col("_target"), fields, null_safe=flag)
        for flag in (False, True)
    )
    return _join_matching_rows(source, target, keys, fields).select(
        *columns(keys),
        plain_match.alias("plain_match"),
        (~plain_match).alias("plain_not_match"),
        safe_match.alias("safe_match"),
        (~safe_match).alias("safe_not_match"),
    )


def diff_as_feed(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    version: int,
    commit_ts: datetime,
) -> DataFrame:
    """Return the diff from `old` to `new` as a single-commit feed, skipping keys flagged by `find_invalid_key_rows`."""
    row = struct(*columns(new.columns))
    before, after = col("_old"), col("_new")
    per_key_df = (
        _union_with_side(old, new)
        .groupBy(*columns(keys))
        .agg(
            _is_ambiguous(keys).alias("_ambiguous"),
            *[
                any_value(when(col("side") == side, row), True).alias(f"_{side}")
                for side in ("old", "new")
            ],
        )
    )

    def build_image(values: Column, change_type: str) -> Column:
        return values.withField(CHANGE_TYPE, lit(change_type))

    images = (
        when(before.isNull(), array(build_image(after, INSERT)))
        .when(after.isNull(), array(build_image(before, DELETE)))
        .when(
            ~rows_match(before, after, new.schema),
            array(build_image(before, PRE_IMAGE), build_image(after, POST_IMAGE)),
        )
    )
    return per_key_df.filter(~col("_ambiguous")).select(
        inline(images),
        lit(version).cast("bigint").alias(COMMIT_VERSION),
        lit(commit_ts).alias(COMMIT_TIME),
    )


def with_change_ids(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a deterministic `_change_id` to the output of `diff_as_feed`. Ids increase with the commit version.

    Keys are ranked within hash shards, so no task sorts the whole commit. Each key gets two ids, one per row image.
    """
    shard = pmod(xxhash64(*columns(keys)), lit(_ID_SHARDS))
    key_index = (
        dense_rank()
        .over(Window.partitionBy(shard).orderBy(*columns(keys)))
        .cast("bigint")
        * _ID_SHARDS
        + shard
    )
    change_id = (
        col(COMMIT_VERSION) * _IDS_PER_COMMIT
        + 2 * key_index
        + has_change_type(POST_IMAGE).cast("int")
    )
    return changes.select(change_id.alias(CHANGE_ID), "*")


def find_invalid_key_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows from both tables, tagged with `side`, whose key contains a null or is duplicated in either table."""
    combined_df = _union_with_side(old, new)
    key_flags_df = combined_df.groupBy(*columns(keys)).agg(
        _is_ambiguous(keys).alias("_ambiguous")
    )
    return filter_by_keys(combined_df, key_flags_df.filter("_ambiguous"), keys)


def shared_value_fields(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> list[StructField]:
    """Return the non-key source fields that also exist in the target."""
    target_value_cols = {name.lower() for name in target.columns} - {
        key.lower() for key in keys
    }
    return [field for field in source.schema if field.name.lower() in target_value_cols]


def _join_matching_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    fields: Sequence[StructField],
) -> DataFrame:
    """Inner join on `keys`, returning each side's values in the `_source` and `_target` structs."""
    values = struct(*[column(field.name) for field in fields])
    left = source.select(*columns(keys), values.alias("_source"))
    right = target.select(*columns(keys), values.alias("_target"))
    return salted_join(left, right, keys)


def _union_with_side(old: DataFrame, new: DataFrame) -> DataFrame:
    return new.withColumn("side", lit("new")).unionByName(
        old.withColumn("side", lit("old"))
    )


def _is_ambiguous(keys: Sequence[str]) -> Column:
    old_count, new_count = (count_if(col("side") == side) for side in ("old", "new"))
    return ~all_not_null(keys) | (old_count > 1) | (new_count > 1)
