"""Fault-injection wrappers for destinations and status tables, used to test job recovery."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from changeflow.errors import WriteError
from changeflow.sinks.destination import Destination, MergeCounts, Transaction
from changeflow.sinks.status import StatusTable


class SimulatedCrash(BaseException):
    """Simulates the process being killed. Not an `Exception` subclass, so jobs do not catch or retry it."""


class CrashingStatusTable(StatusTable):
    """A status table wrapper that delegates reads and raises `SimulatedCrash` on writes."""

    def __init__(self, delegate: StatusTable):
        super().__init__(delegate.spark, delegate.layout)
        self._real = delegate

    def read(self) -> DataFrame:
        return self._real.read()

    def get(self, table: str, destination_type: str) -> Row | None:
        return self._real.get(table, destination_type)

    def upsert(self, df: DataFrame) -> None:
        raise SimulatedCrash


@dataclass(frozen=True)
class FaultyDestination(Destination):
    """A destination wrapper that injects failures.

    failing_write: the table whose write fails after its rows have been staged.
    failing_merge: the table whose merge fails.
    stops_after_staging: crash before the transaction starts, without cleaning up staged data.
    """

    real: Destination
    failing_write: str | None = None
    failing_merge: str | None = None
    stops_after_staging: bool = False

    def columns(self, table: str) -> list[str]:
        return self.real.columns(table)

    def stage(
        self, table: str, df: DataFrame, declared_types: Mapping[str, str]
    ) -> int:
        staged_count = self.real.stage(table, df, declared_types)
        if table == self.failing_write:
            raise WriteError(f"the write to {table} was made to fail")
        return staged_count

    def drop_staging(self, table: str) -> None:
        if not self.stops_after_staging:
            self.real.drop_staging(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        if self.stops_after_staging:
            raise SimulatedCrash
        with self.real.transaction() as transaction:
            yield _FaultyTransaction(transaction, self.failing_merge)

    def read(self, table: str) -> DataFrame:
        return self.real.read(table)


@dataclass(frozen=True)
class _FaultyTransaction(Transaction):
    real: Transaction
    failing_merge: str | None

    def merge(self, table: str, keys: Sequence[str]) -> MergeCounts:
        if table == self.failing_merge:
            raise WriteError(f"the merge into {table} was made to fail")
        return self.real.merge(table, keys)

    def recreate(self, table: str, keys: Sequence[str]) -> None:
        self.real.recreate(table, keys)

    def refill(self, table: str) -> None:
        self.real.refill(table)
