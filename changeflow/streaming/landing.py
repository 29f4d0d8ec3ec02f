"""Streaming job that ingests an at-least-once change feed into a validated, deduplicated log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from changeflow.changes import has_log_order
from changeflow.functions.columns import first_matching_condition
from changeflow.operators.quality import build_row_error_conditions
from changeflow.parallel import run_in_parallel
from changeflow.sinks.folders import BatchFolder, ChangeLog, get_version_range_starts
from changeflow.streaming.job import StreamJob


class LandChanges(StreamJob):
    """Writes deduplicated valid rows to the `log` subfolder and invalid rows, with their `reason`, to `quarantine`.

    A `ParquetSource` on the log scans only the partitions for the requested versions.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        super().__init__(spark, folder)
        self.keys = keys
        self.log = ChangeLog(spark, f"{folder}/log")
        self.quarantine = BatchFolder(spark, f"{folder}/quarantine")

    def read(self) -> DataFrame:
        return self.log.read()

    def select(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.withColumn(
            "reason", first_matching_condition(**build_row_error_conditions(self.keys))
        )

    def prepare(self, empty_df: DataFrame) -> None:
        self.log.declare(empty_df.drop("reason").schema)
        self.quarantine.declare(empty_df.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(isnull("reason")).drop("reason")
        invalid_df = batch_df.filter(isnotnull("reason"))
        run_in_parallel(
            self.spark,
            [
                lambda: self._land(valid_df, batch_id),
                lambda: self.quarantine.add(invalid_df, batch_id),
            ],
        )

    def _land(self, valid_df: DataFrame, batch_id: int) -> None:
        """Append valid rows to the log, deduplicating them if the source has change IDs.

        Sources without change IDs deliver each row exactly once, so all their rows are kept, even identical ones.
        """
        if has_log_order(valid_df):
            self.log.add_unseen(valid_df, get_version_range_starts(valid_df))
        else:
            self.log.add(valid_df, batch_id)
