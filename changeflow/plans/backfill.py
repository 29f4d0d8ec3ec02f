"""Split a large change feed into evenly sized version windows for backfills."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit

from changeflow.changes import COMMIT_VERSION, is_deliverable


def build_backfill_windows(feeds: DataFrame, num_splits: int) -> DataFrame:
    """Build consecutive version windows per `table_name`, capped at ceil(table rows / `num_splits`) rows.

    Commits are never split, so a commit that exceeds the cap gets its own window.

    Rows are counted per commit in parallel. Each window boundary depends on the previous one,
    so each table's commit counts are then streamed in a single ordered pass, in constant memory.
    """
    max_rows = call_function(
        "div",
        F.sum("rows").over(Window.partitionBy("table_name")) + num_splits - 1,
        lit(num_splits),
    )
    commits = (
        feeds.filter(is_deliverable())
        .groupBy("table_name", COMMIT_VERSION)
        .agg(count("*").alias("rows"))
        .repartition("table_name")
        .withColumn("budget", max_rows)
        .sortWithinPartitions("table_name", COMMIT_VERSION)
    )

    def assign_window_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table, window_no, window_rows = None, 0, 0
        for batch in batches:
            window_numbers = []
            for commit in batch.to_pylist():
                if commit["table_name"] != table:
                    table = commit["table_name"]
                    window_no = 1
                    window_rows = 0
                elif window_rows + commit["rows"] > commit["budget"]:
                    window_no, window_rows = window_no + 1, 0
                window_rows += commit["rows"]
                window_numbers.append(window_no)
            yield batch.append_column("window_no", pa.array(window_numbers, pa.int32()))

    return (
        commits.mapInArrow(
            assign_window_numbers, commits.withColumn("window_no", lit(0)).schema
        )
        .groupBy("table_name", "window_no")
        .agg(
            F.min(COMMIT_VERSION).alias("first_version"),
            F.max(COMMIT_VERSION).alias("last_version"),
            F.sum("rows").alias("row_count"),
        )
    )
