"""Merge changes into a table. `latest_changes` must have one change per key, as returned by `get_latest_changes`.

Target keys do not have to be unique: a change applies to every matching row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, when, zeroifnull
from pyspark.sql.types import StructField

from changeflow.changes import (
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    source_columns,
    has_change_type,
)
from changeflow.functions.columns import (
    all_not_null,
    column,
    columns,
    first_matching_condition,
    require_columns,
)
from changeflow.functions.compare import rows_match
from changeflow.operators.align import align_schemas
from changeflow.operators.joins import lookup_join
from changeflow.operators.staging import drop_change_columns
from changeflow.session import can_broadcast


def merge(
    target: DataFrame,
    latest_changes: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    add_columns: bool = False,
    deleted_at: str | None = None,
) -> DataFrame:
    """Return the target with the changes applied: deletes remove matching rows, and other changes are upserted.

    Columns are matched by name, case-insensitively. Target-only columns keep their values. A small
    change set is broadcast to avoid shuffling the target. A large one uses a single full outer join,
    which reuses the shuffle that selected the latest changes.

    null_safe: treat null keys as equal; otherwise changes with a null key are ignored.
    add_columns: add source-only columns to the target; otherwise they are ignored.
    deleted_at: soft-delete rows, recording the deletion time in this column.
    """
    require_columns(target.columns, keys, "the target")
    require_columns(latest_changes.columns, [*keys, CHANGE_TYPE], "the change feed")
    if not null_safe:
        latest_changes = latest_changes.filter(all_not_null(keys))
    if add_columns:
        target, _ = align_schemas(target, drop_change_columns(latest_changes))
    if deleted_at:
        latest_changes = latest_changes.withColumn(
            deleted_at, when(has_change_type(DELETE), col(COMMIT_TIME))
        )
        target, _ = align_schemas(target, latest_changes.select(column(deleted_at)))

    shared_fields = _shared_fields(target, latest_changes)
    changes = _align_to_target_schema(latest_changes, keys, shared_fields)
    joined = lookup_join(
        target.withColumn("_stored", lit(True)),
        changes,
        keys,
        "full",
        null_safe=null_safe,
    )

    # Null for target rows with no matching change.
    is_delete = col("_deletes")
    is_upsert = ~is_delete
    merged_cols = {
        field.name.lower(): _new_value_if(is_upsert, field.name)
        for field in shared_fields
    }
    if deleted_at:
        merged_cols[deleted_at.lower()] = _new_value_if(
            is_delete.isNotNull(), deleted_at
        )
    retained_rows = joined.filter(
        is_upsert | (col("_stored") if deleted_at else is_delete.isNull())
    )
    return retained_rows.select(
        [merged_cols.get(name.lower(), column(name)) for name in target.columns]
    ).toDF(*target.columns)


def preview_merge(
    target: DataFrame, latest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each change with its `matched_rows` count and `action`: inserted, updated, deleted or ignored."""
    match_counts = target.groupBy(*columns(keys)).agg(count("*").alias("matched_rows"))
    is_matched = col("matched_rows").isNotNull()
    action = first_matching_condition(
        deleted=has_change_type(DELETE) & is_matched,
        ignored=has_change_type(DELETE),
        updated=is_matched,
        inserted=~is_matched,
    )
    return latest_changes.join(match_counts, list(keys), "left").select(
        *columns(latest_changes.columns),
        zeroifnull("matched_rows").alias("matched_rows"),
        action.alias("action"),
    )


def count_actions(
    target: DataFrame, latest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `count` of each `action` that `preview_merge` reports. Only the key columns are read."""
    changes = latest_changes.select(*columns(keys), CHANGE_TYPE)
    if can_broadcast(changes):
        target = lookup_join(target, changes, keys, "left_semi")
    return preview_merge(target, changes, keys).groupBy("action").count()


def filter_effective_changes(
    target: DataFrame, latest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the changes that would modify the target, each with its `action`: insert, update or delete."""
    shared_fields = _shared_fields(target, latest_changes)
    is_unchanged = rows_match(
        struct(*columns(field.name for field in shared_fields)),
        col("_new"),
        shared_fields,
    )
    matches = (
        lookup_join(
            target,
            _align_to_target_schema(latest_changes, keys, shared_fields),
            keys,
            "inner",
        )
        .groupBy(*columns(keys))
        .agg(bool_or(~is_unchanged).alias("_differs"))
    )
    differs = col("_differs")
    is_delete = has_change_type(DELETE)
    action = first_matching_condition(
        delete=is_delete & differs.isNotNull(),
        insert=~is_delete & differs.isNull(),
        update=~is_delete & differs,
    )
    return (
        latest_changes.join(matches, list(keys), "left")
        .select(*columns(latest_changes.columns), action.alias("action"))
        .filter(col("action").isNotNull())
    )


def _shared_fields(target: DataFrame, latest_changes: DataFrame) -> list[StructField]:
    source_names = {name.lower() for name in source_columns(latest_changes)}
    return [field for field in target.schema if field.name.lower() in source_names]


def _align_to_target_schema(
    latest_changes: DataFrame, keys: Sequence[str], shared_fields: Sequence[StructField]
) -> DataFrame:
    """Select each change's key, a `_deletes` flag, and a `_new` struct of values with the target's names and types."""
    source_types = {
        name.lower(): data_type for name, data_type in latest_changes.dtypes
    }
    casts = {
        field.name: column(field.name).cast(field.dataType)
        for field in shared_fields
        if source_types[field.name.lower()] != field.dataType.simpleString()
    }
    new_values = struct(*columns(field.name for field in shared_fields))
    return latest_changes.withColumns(casts).select(
        *columns(keys),
        has_change_type(DELETE).alias("_deletes"),
        new_values.alias("_new"),
    )


def _new_value_if(condition: Column, name: str) -> Column:
    return when(condition, col("_new")[name]).otherwise(column(name))
