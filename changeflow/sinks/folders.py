"""Append-only folders of plain Parquet files that any tool can read at any time.

Spark's append mode is avoided because a crash leaves committed task files behind, which the next
append would publish along with its own. Instead, each attempt writes to its own hidden staging folder.
"""

import json
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from changeflow.changes import (
    CHANGE_ID,
    VERSIONS_FROM,
    deduplicate_changes,
    version_partition,
)
from changeflow.functions.columns import columns
from changeflow.session import create_small_df
from changeflow.storage import Location, OwnedFolder

# Object stores implement moves as copies, so run them concurrently.
MAX_CONCURRENT_MOVES = 16


class AppendOnlyFolder:
    """A Parquet folder that stores its schema so that it can be read even when empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._schema_file = self.location / "_schema.json"

    def declare(self, schema: StructType) -> None:
        """Create the folder or evolve its schema. New columns are read as null from existing files."""
        self._schema_file.publish_text(schema.json(), replace=True)

    def declared_schema(self) -> StructType | None:
        return (
            StructType.fromJson(json.loads(self._schema_file.read_text()))
            if self._schema_file.exists()
            else None
        )

    def read(self) -> DataFrame:
        return self._scan([self.location])

    def _scan(self, folders: Collection[Location]) -> DataFrame:
        schema = self.declared_schema()
        if not folders:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*map(str, folders))
            .select(*columns(schema.names))
        )


class BatchFolder(AppendOnlyFolder):
    """Stores streaming output, partitioned by micro-batch."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once."""
        folder = self.location / f"stream_batch={batch_id}"
        _append_idempotently(df.write, folder, folder / "_RECEIPT")


class ChangeLog(AppendOnlyFolder):
    """Stores rows with a change ID and a commit version, partitioned by version range."""

    def read_ranges(self, range_starts: Collection[int]) -> DataFrame:
        """Read the partitions that start at the given versions, without listing any others."""
        folders = [self.location / f"{VERSIONS_FROM}={start}" for start in range_starts]
        return self._scan([folder for folder in folders if folder.exists()])

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once per `batch_id`, without deduplicating its rows."""
        _append_idempotently(
            _partition_by_version_range(df),
            self.location,
            self.location / "_receipts" / str(batch_id),
        )

    def add_unseen(self, df: DataFrame, range_starts: Collection[int]) -> None:
        """Idempotently append deduplicated changes missing from the log. All rows must be in the given ranges."""
        new_changes_df = deduplicate_changes(df).join(
            self.read_ranges(range_starts).select(CHANGE_ID), CHANGE_ID, "left_anti"
        )
        with OwnedFolder(self.location, "_attempt-") as attempt_folder:
            _partition_by_version_range(new_changes_df).parquet(str(attempt_folder))
            _move_part_files(attempt_folder, self.location)


def get_version_range_starts(df: DataFrame) -> list[int]:
    """Return the start version of each `ChangeLog` partition that the rows belong to."""
    return [start for (start,) in df.select(version_partition()).distinct().collect()]


def _partition_by_version_range(df: DataFrame) -> DataFrameWriter:
    return df.withColumn(VERSIONS_FROM, version_partition()).write.partitionBy(
        VERSIONS_FROM
    )


def _append_idempotently(
    writer: DataFrameWriter, folder: Location, commit_marker: Location
) -> None:
    """Append exactly once. The marker records the first complete attempt; a replay only moves its remaining files."""
    attempt_folder = OwnedFolder(folder, "_attempt-")
    if not commit_marker.exists():
        writer.parquet(str(attempt_folder.location))
        commit_marker.publish_text(attempt_folder.location.name)
    _move_part_files(folder / commit_marker.read_text(), folder)
    attempt_folder.remove()


def _move_part_files(source: Location, target: Location) -> None:
    with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
        futures = [
            pool.submit(part.move_to, dest, replace=True)
            for part, dest in _iter_part_moves(source, target)
        ]
    for future in futures:
        future.result()


def _iter_part_moves(
    source: Location, target: Location
) -> Iterator[tuple[Location, Location]]:
    target.make_folder()
    for name in source.names():
        if name.startswith("part-"):
            yield source / name, target / name
        elif "=" in name:
            yield from _iter_part_moves(source / name, target / name)
