"""Align tables with schema drift to a common set of columns."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from changeflow.errors import ConfigError
from changeflow.functions.columns import column


def align_schemas(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with the left columns first, followed by the right-only columns with lowercase names.

    Names are matched case-insensitively. Missing columns are filled with nulls cast to the other side's type.
    """
    target_fields = {
        field.name.lower(): (field.name, field.dataType) for field in left.schema
    }
    for field in right.schema:
        target_fields.setdefault(
            field.name.lower(), (field.name.lower(), field.dataType)
        )

    def conform_to_schema(df: DataFrame) -> DataFrame:
        existing_cols = {name.lower(): column(name) for name in df.columns}
        return df.select(
            [
                existing_cols.get(key, lit(None).cast(data_type)).alias(name)
                for key, (name, data_type) in target_fields.items()
            ]
        )

    return conform_to_schema(left), conform_to_schema(right)


def union_aligned(left: DataFrame, right: DataFrame) -> DataFrame:
    """Align and union both DataFrames, adding a `side` column that identifies each row's source."""
    left, right = align_schemas(left, right)
    return left.withColumn("side", lit("left")).unionByName(
        right.withColumn("side", lit("right"))
    )


def destination_name(name: str) -> str:
    """Normalize a source column name for the destination."""
    return name.strip().lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names, raising `ConfigError` if any would collide."""
    names = [destination_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ConfigError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)
