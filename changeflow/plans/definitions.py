"""Derive destination column definitions from the catalog descriptions of any number of tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    map_from_arrays,
    row_number,
    try_element_at,
    upper,
    when,
)

from changeflow.functions.text import standard_name, strip
from changeflow.operators.skew import first_per_key
from changeflow.sinks.dialects import SQL_SERVER_NESTED, SQL_SERVER_TYPES

DESCRIPTION_SCHEMA = "table_name string, row_no int, col_name string, data_type string"


def parse_described_columns(descriptions: DataFrame) -> DataFrame:
    """Deduplicate each table's columns by trimmed, lowercase `name`, keeping the first occurrence."""
    normalized = _filter_column_rows(descriptions).withColumn(
        "name", lower(strip(col("col_name")))
    )
    return first_per_key(normalized, ["table_name", "name"], [col("row_no")])


def standardize_column_names(descriptions: DataFrame) -> DataFrame:
    """Map each distinct column name to its `standard_name`; `collides` flags collisions within a table."""
    name_count = count("*").over(Window.partitionBy("table_name", "standard_name"))
    return (
        _filter_column_rows(descriptions)
        .select("table_name", "col_name")
        .distinct()
        .withColumn("standard_name", standard_name(col("col_name")))
        .withColumn("collides", name_count > 1)
    )


def build_column_definitions(descriptions: DataFrame) -> DataFrame:
    """Return each table's columns with their ordinal positions, quoted names and standard SQL Server types."""
    return parse_described_columns(descriptions).select(
        "table_name",
        row_number()
        .over(Window.partitionBy("table_name").orderBy("row_no"))
        .alias("column_no"),
        standard_name(col("col_name")).alias("column_name"),
        to_sql_server_type(col("data_type")).alias("target_type"),
    )


def to_sql_server_type(spark_type: Column) -> Column:
    """Map a declared Spark type to its standard SQL Server type, preserving char and varchar lengths."""
    type_map = map_from_arrays(
        lit(list(SQL_SERVER_TYPES)), lit(list(SQL_SERVER_TYPES.values()))
    )
    return (
        when(spark_type.rlike(r"\A(var)?char"), lower(spark_type))
        .when(spark_type.rlike(r"\Adecimal\([0-9]+,[0-9]+\)\z"), upper(spark_type))
        .when(spark_type.rlike(r"\A(array|map|struct)<"), SQL_SERVER_NESTED)
        .otherwise(
            coalesce(
                try_element_at(type_map, spark_type), lit(SQL_SERVER_TYPES["string"])
            )
        )
    )


def _filter_column_rows(descriptions: DataFrame) -> DataFrame:
    """Drop blank rows and `#` section headers from table descriptions."""
    name = strip(col("col_name"))
    return descriptions.filter((name != "") & ~name.startswith("#"))
