"""Split a large multiline CSV file on record boundaries so that it can be parsed in parallel."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    when,
)

from changeflow.session import create_small_df, new_work_folder

# Lines `first` to `last` of a split form complete records. Earlier lines continue a record from split `continues`.
_BOUNDS_SCHEMA = "split bigint, first bigint, last bigint, continues bigint"


def split_on_record_boundaries(
    spark: SparkSession,
    path: str,
    line_sep: str,
    quote: str,
    escape: str,
    *,
    header: bool,
) -> str:
    """Copy each record once, intact, to part files in a new work folder and return its path. Drops any header.

    Records stay in their input split. Only the lines of records that span a split boundary are shuffled.
    """
    folder = new_work_folder(spark, "csv-pieces")
    line_id = col("line")
    # Persisting also pins the input splits, which Spark would otherwise recompute per job based on cluster size.
    lines_df = _read_lines(spark, path, line_sep, quote, escape).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        splits = _collect_splits(lines_df)
        joined_df = lines_df.join(
            broadcast(
                create_small_df(spark, _compute_split_bounds(splits), _BOUNDS_SCHEMA)
            ),
            "split",
        )
        if header:
            joined_df = joined_df.filter(line_id != splits[0].first)
        boundary_key = when(line_id < col("first"), col("continues")).when(
            line_id > col("last"), col("split")
        )
        joined_df = joined_df.withColumn("edge", boundary_key)
        boundary_df = (
            joined_df.filter(isnotnull("edge"))
            .repartition("edge")
            .sortWithinPartitions("split", "line")
        )
        records_df = (
            joined_df.filter(isnull("edge"))
            .select("value")
            .union(boundary_df.select("value"))
        )
        records_df.write.option("maxRecordsPerFile", 0).text(
            folder, "none", lineSep=line_sep
        )
    finally:
        lines_df.unpersist()
    return folder


def _read_lines(
    spark: SparkSession, path: str, line_sep: str, quote: str, escape: str
) -> DataFrame:
    """Read the file as lines. `turns` flags an odd number of unescaped quotes, which opens or closes a quoted field."""
    quote, escape = (rf"\x{{{ord(char):x}}}" for char in (quote, escape))
    without_escapes = regexp_replace("value", f"{escape}[{escape}{quote}]", "")
    return spark.read.text(path, lineSep=line_sep).select(
        "value",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        (regexp_count(without_escapes, lit(quote)) % 2 == 1).alias("turns"),
    )


def _collect_splits(lines_df: DataFrame) -> list[Row]:
    quote_toggle_line = when(col("turns"), col("line"))
    splits_df = lines_df.groupBy("split").agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        count(quote_toggle_line).alias("turns"),
        F.min(quote_toggle_line).alias("first_turn"),
        F.max(quote_toggle_line).alias("last_turn"),
    )
    return sorted(splits_df.collect(), key=lambda row: row.split)


def _compute_split_bounds(splits: Sequence[Row]) -> list[tuple]:
    bounds, open_record_split = [], None
    for split, first_line, last_line, toggle_count, first_toggle, last_toggle in splits:
        continued_split = open_record_split
        starts_in_quotes = open_record_split is not None
        if starts_in_quotes:
            first_line = (first_toggle if toggle_count else last_line) + 1
        if (starts_in_quotes + toggle_count) % 2 == 0:
            open_record_split = None
        elif toggle_count:
            last_line = last_toggle - 1
            open_record_split = split
        bounds.append((split, first_line, last_line, continued_split))
    return bounds
