"""Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and overwriting a folder breaks its readers. Spark therefore
writes every result to a new folder, and a small versioned manifest lists the folders that make up
each table. Changes to any number of tables become visible atomically when the next manifest is published.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, nullif
from pyspark.sql.types import StructType

from changeflow.errors import ConfigError, PublishConflictError
from changeflow.session import create_small_df
from changeflow.storage import Location, OwnedFolder

# Partition value for rows whose partition expression is null or an empty string.
NULL_PARTITION = "__no_value__"

_PUBLISH_LOCK = threading.Lock()


class Partitioning(NamedTuple):
    """A partition spec with one `name=value` folder per value of a SQL expression. `name` must not match a column."""

    name: str
    expression: str

    def label(self) -> Column:
        """Return a column with each row's partition value."""
        value = nullif(expr(self.expression).cast("string"), lit(""))
        return coalesce(value, lit(NULL_PARTITION)).alias(self.name)


@dataclass(frozen=True)
class Snapshot:
    """A version of a table: its schema and its data folders, each mapped to its partition value, if any."""

    schema: StructType
    folders: Mapping[str, str | None] = field(default_factory=dict)
    partitioning: Partitioning | None = None

    @property
    def partitions(self) -> set[str | None]:
        return set(self.folders.values())

    def only(self, partitions: Collection[str]) -> Snapshot:
        folders = {
            path: partition
            for path, partition in self.folders.items()
            if partition in partitions
        }
        return Snapshot(self.schema, folders, self.partitioning)

    def without(self, partitions: Collection[str]) -> Snapshot:
        return self.only(self.partitions - set(partitions))

    def over(self, base: Snapshot, replaced_partitions: Collection[str]) -> Self:
        """Return a copy of this snapshot that also includes the folders of `base`, except the replaced partitions."""
        return replace(
            self, folders={**base.without(replaced_partitions).folders, **self.folders}
        )

    def to_dict(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "partitioning": self.partitioning,
        }

    @staticmethod
    def from_dict(data: Mapping) -> Snapshot:
        partitioning = data["partitioning"] and Partitioning(*data["partitioning"])
        return Snapshot(
            StructType.fromJson(data["schema"]), data["folders"], partitioning
        )


@dataclass(frozen=True, kw_only=True)
class DraftSnapshot(Snapshot):
    """A snapshot that this run wrote and may therefore delete. As a context manager, it is discarded on exit."""

    own_folder: OwnedFolder

    def discard(self) -> None:
        self.own_folder.remove()

    def __enter__(self) -> DraftSnapshot:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


@dataclass(frozen=True)
class Manifest:
    """The snapshots of all tables in a store at one version, and the ID of the last streaming batch they include."""

    version: int = 0
    tables: Mapping[str, Snapshot] = field(default_factory=dict)
    batch_id: int = -1

    def __getitem__(self, name: str) -> Snapshot:
        if name not in self.tables:
            raise ConfigError(f"table {name} does not exist")
        return self.tables[name]

    def folders_of(self, name: str) -> Mapping[str, str | None] | None:
        return self.tables[name].folders if name in self.tables else None

    def to_json(self) -> str:
        tables = {name: table.to_dict() for name, table in self.tables.items()}
        return json.dumps(
            {"version": self.version, "batch_id": self.batch_id, "tables": tables}
        )

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        data = json.loads(text)
        tables = {
            name: Snapshot.from_dict(table) for name, table in data["tables"].items()
        }
        return cls(data["version"], tables, data["batch_id"])


class TableStore:
    """Named tables under one root path. Older snapshots remain readable until they are expired."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._data = self.root / "data"
        self._manifests = self.root / "_manifests"
        self._newest: Manifest | None = None
        self._written: dict[str, OwnedFolder] = {}
        self._last_used: dict[str, int] = {}

    def manifest(self) -> Manifest:
        """Return the latest manifest. Only the first call lists the folder; later calls probe for newer versions."""
        latest = self._newest or Manifest()
        version = latest.version if self._newest else self._listed_version()
        while self._manifest_file(version + 1).exists():
            version += 1
        if version != latest.version:
            latest = Manifest.from_json(self._manifest_file(version).read_text())
        self._newest = latest
        return latest

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. The DataFrame stays pinned to that snapshot after later publishes."""
        return self.scan(self.manifest()[name])

    def scan(self, snapshot: Snapshot) -> DataFrame:
        if not snapshot.folders:
            return create_small_df(self.spark, [], snapshot.schema)
        return self.spark.read.schema(snapshot.schema).parquet(*snapshot.folders)

    def write(self, df: DataFrame, split_by: str | None = None) -> DraftSnapshot:
        """Write a DataFrame as an unpublished snapshot.

        If `split_by` is given, the output is partitioned by that column, which must never be null or empty.
        The column itself is not stored.
        """
        output_folder = OwnedFolder(self._data)
        path = str(output_folder.location)
        try:
            (df.write.partitionBy(split_by) if split_by else df.write).parquet(path)
        except Exception:
            output_folder.remove()
            raise
        with _PUBLISH_LOCK:
            self._written[output_folder.location.name] = output_folder
        if not split_by:
            return DraftSnapshot(df.schema, {path: None}, own_folder=output_folder)
        folders = {
            f"{path}/{name}": parse_partition_value(name)
            for name in output_folder.location.names(f"{split_by}=")
        }
        return DraftSnapshot(
            df.drop(split_by).schema, folders, own_folder=output_folder
        )

    def publish(
        self,
        tables: Mapping[str, Snapshot | None],
        *,
        based_on: Manifest | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically publish the given snapshots. A value of None drops the table.

        If they were computed from the manifest `based_on` and another writer has since changed any of
        these tables, nothing is published and `PublishConflictError` is raised.
        """
        with _PUBLISH_LOCK:
            while True:
                current = self.manifest()
                if based_on and any(
                    current.folders_of(name) != based_on.folders_of(name)
                    for name in tables
                ):
                    raise PublishConflictError(
                        f"another writer changed {', '.join(tables)} in {self.root}"
                    )
                merged = {
                    name: table
                    for name, table in {**current.tables, **tables}.items()
                    if table
                }
                new_manifest = Manifest(
                    current.version + 1,
                    merged,
                    current.batch_id if batch_id is None else batch_id,
                )
                try:
                    self._manifest_file(new_manifest.version).publish_text(
                        new_manifest.to_json()
                    )
                except FileExistsError:
                    continue
                self._newest = new_manifest
                self._last_used |= dict.fromkeys(
                    self._data_folders(new_manifest), new_manifest.version
                )
                return

    def save(self, name: str, df: DataFrame) -> None:
        """Create or replace a table."""
        self.publish({name: self.write(df)})

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a table's snapshot. The files are never copied or modified."""
        self.publish({name: Snapshot(schema, {str(Location(self.spark, path)): None})})

    def expire(self, keep_manifests: int = 1) -> None:
        """Delete snapshots this instance wrote and published, except those in the last `keep_manifests` manifests.

        This invalidates DataFrames that were read from older manifests.
        """
        with _PUBLISH_LOCK:
            current = self.manifest()
            self._last_used |= dict.fromkeys(
                self._data_folders(current), current.version
            )
            for name in [
                name
                for name, version in self._last_used.items()
                if version <= current.version - keep_manifests
            ]:
                del self._last_used[name]
                if name in self._written:
                    self._written[name].remove()
            self._written = {
                name: folder
                for name, folder in self._written.items()
                if not folder.is_removed
            }

    def unused_folders(self) -> list[str]:
        """List data folders that no current table references, so a retention policy can expire earlier runs' data."""
        referenced = self._data_folders(self.manifest())
        return [
            str(self._data / name)
            for name in self._data.names()
            if name not in referenced
        ]

    def _data_folders(self, manifest: Manifest) -> set[str]:
        prefix = f"{self._data}/"
        paths = [path for table in manifest.tables.values() for path in table.folders]
        return {
            path.removeprefix(prefix).partition("/")[0]
            for path in paths
            if path.startswith(prefix)
        }

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"v{version:012d}.json"

    def _listed_version(self) -> int:
        return max(
            (int(name.strip("v.json")) for name in self._manifests.names("v")),
            default=0,
        )


def parse_partition_value(folder_name: str) -> str:
    """Parse the value from a Spark partition folder name of the form `column=value`."""
    return unquote(folder_name.partition("=")[2])
