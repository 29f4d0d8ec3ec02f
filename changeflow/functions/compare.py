"""Expressions for comparing rows represented as struct columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    concat_ws,
    lit,
    map_entries,
    nullif,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from changeflow.functions.columns import all_of, columns
from changeflow.functions.serialize import as_json


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays so Spark can compare and group by the value."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return array_sort(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct that supports comparison and grouping."""
    return to_comparable(struct(*columns(df.columns)), df.schema)


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit row hash. Serializes to JSON first because Spark's hash ignores which column a null is in."""
    return xxhash64(as_json(row_struct(df)))


def rows_match(
    left: Column,
    right: Column,
    fields: Iterable[StructField],
    *,
    null_safe: bool = True
) -> Column:
    """Return whether two rows are equal in all given fields. NaN equals NaN; nested values compare by content.

    With `null_safe`, the result is never null. Otherwise SQL null semantics apply: the result is null
    when no non-null values differ but some value is null. Negate either with `~` to test for a mismatch.
    """
    return all_of(_field_equals(left, right, field, null_safe) for field in fields)


def differing_fields(
    left: Column, right: Column, fields: Iterable[StructField]
) -> Column:
    """Return the sorted, comma-separated names of the fields that differ, or null if the rows match."""
    names = [
        when(~_field_equals(left, right, field, null_safe=True), field.name)
        for field in sorted(fields, key=lambda field: field.name)
    ]
    return nullif(concat_ws(",", *names), lit(""))


def _field_equals(
    left: Column, right: Column, field: StructField, null_safe: bool
) -> Column:
    left_value, right_value = (
        to_comparable(row[field.name], field.dataType) for row in (left, right)
    )
    return (
        left_value.eqNullSafe(right_value) if null_safe else left_value == right_value
    )


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)
