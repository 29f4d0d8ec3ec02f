"""Destination interface that loads and syncs use to stage and write target tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame

# SQL Server limits identifiers to 128 characters; a staging table is named after its target.
MAX_NAME_LENGTH = 128
STAGING_SUFFIX = "_temp_load"
STAGING_STEM_LENGTH = MAX_NAME_LENGTH - len(STAGING_SUFFIX)


def staging_name(table: str, max_length: int = MAX_NAME_LENGTH) -> str:
    """Return the staging table name, truncating `table` by byte length so that no database drops the suffix."""
    return (
        table.encode()[: max_length - len(STAGING_SUFFIX)].decode(errors="ignore")
        + STAGING_SUFFIX
    )


@dataclass(frozen=True)
class MergeCounts:
    """Number of keys per merge action. `ignored` counts deletes of keys missing from the target."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    ignored: int = 0


class Transaction(ABC):
    """Applies staged rows to their target tables atomically."""

    @abstractmethod
    def merge(self, table: str, keys: Sequence[str]) -> MergeCounts:
        """Merge the staged changes, one per key, into the target, adding any columns it is missing."""

    @abstractmethod
    def recreate(self, table: str, keys: Sequence[str]) -> None:
        """Create or replace the target with the staged schema and rows. Later merges will use `keys`."""

    @abstractmethod
    def refill(self, table: str) -> None:
        """Overwrite the target with the staged rows, preserving its table definition."""


class Destination(ABC):
    """Stages rows in parallel without touching the targets, then applies them in a transaction."""

    @abstractmethod
    def columns(self, table: str) -> list[str]:
        """The target's column names; `ConfigError` if it does not exist."""

    @abstractmethod
    def stage(
        self, table: str, df: DataFrame, declared_types: Mapping[str, str]
    ) -> int:
        """Overwrite the target's staging table with `df` and return the row count. Idempotent."""

    @abstractmethod
    def drop_staging(self, table: str) -> None:
        """Drop the target's staging table if it exists."""

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the target's committed rows."""
