"""Flatten tables for delivery. Every function is schema-driven and runs as a single projection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from changeflow.changes import CHANGE_COLUMNS
from changeflow.functions.columns import column
from changeflow.functions.serialize import as_base64, as_json, as_text, is_finite

NESTED_TYPES = (ArrayType, MapType, StructType)
FLOATING_TYPES = (FloatType, DoubleType)


def drop_change_columns(rows: DataFrame) -> DataFrame:
    """Drop the change metadata columns, leaving only the source table's columns."""
    return rows.drop(*CHANGE_COLUMNS)


def nested_to_json(rows: DataFrame) -> DataFrame:
    """Serialize all array, map and struct columns to JSON, preserving nested nulls."""
    return _convert_columns_by_type(rows, NESTED_TYPES, as_json)


def binary_to_base64(rows: DataFrame) -> DataFrame:
    """Encode all binary columns as base64 strings."""
    return _convert_columns_by_type(rows, (BinaryType,), as_base64)


def non_finite_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since most databases cannot store them."""
    return _convert_columns_by_type(
        rows, FLOATING_TYPES, lambda value: when(is_finite(value), value)
    )


def flatten(rows: DataFrame, *, nested: bool = True, binary: bool = False) -> DataFrame:
    """Convert nested columns to JSON if `nested` and binary columns to base64 if `binary`. Others keep their types."""
    rows = nested_to_json(rows) if nested else rows
    return binary_to_base64(rows) if binary else rows


def flatten_to_text(
    rows: DataFrame, *, nested: bool = True, binary: bool = False
) -> DataFrame:
    """Like `flatten`, but also convert all other columns to strings, for untyped staging tables."""
    scalar_fields = [
        field
        for field in rows.schema
        if not isinstance(field.dataType, (*NESTED_TYPES, BinaryType))
    ]
    text_cols = {
        field.name: as_text(column(field.name), field.dataType)
        for field in scalar_fields
    }
    return flatten(rows.withColumns(text_cols), nested=nested, binary=binary)


def _convert_columns_by_type(
    rows: DataFrame, types: tuple[type, ...], converter: Callable[[Column], Column]
) -> DataFrame:
    names = [field.name for field in rows.schema if isinstance(field.dataType, types)]
    return rows.withColumns({name: converter(column(name)) for name in names})
