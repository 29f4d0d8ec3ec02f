"""Destination for Parquet target tables. Merges run in Spark, so targets can be of any size."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from changeflow.errors import PublishConflictError
from changeflow.operators.merge import count_actions
from changeflow.parallel import run_in_parallel
from changeflow.sinks.destination import (
    Destination,
    MergeCounts,
    Transaction,
    staging_name,
)
from changeflow.sinks.rewrite import write_merged, write_table
from changeflow.sinks.tables import DraftSnapshot, Partitioning, Snapshot, TableStore


@dataclass(frozen=True)
class _StagedTarget:
    """A target's staged snapshot and its row count."""

    draft: DraftSnapshot
    rows: int


class ParquetTransaction(Transaction):
    """Writes a draft snapshot for each target, then publishes them atomically in one manifest."""

    def __init__(
        self,
        store: TableStore,
        staged: Mapping[str, _StagedTarget],
        partitioning: Mapping[str, Partitioning],
    ):
        self._store = store
        self._staged = staged
        self._partitioning = partitioning
        self._base = store.manifest()
        self._drafts: list[DraftSnapshot] = []
        self._pending: dict[str, Snapshot | None] = {}

    def merge(self, table: str, keys: Sequence[str]) -> MergeCounts:
        store = self._store
        base_snapshot = self._base[table]
        staged = self._staged[table]
        if not staged.rows:
            return MergeCounts()
        changes_df = store.scan(staged.draft)

        def write_snapshot() -> None:
            self._replace(
                table,
                write_merged(store, base_snapshot, changes_df, keys, add_columns=True),
            )

        def count_merge_actions() -> MergeCounts:
            return MergeCounts(
                **dict(
                    count_actions(store.scan(base_snapshot), changes_df, keys).collect()
                )
            )

        _, counts = run_in_parallel(store.spark, [write_snapshot, count_merge_actions])
        return counts

    def recreate(self, table: str, keys: Sequence[str]) -> None:
        staged_draft = self._staged[table].draft
        if partitioning := self._partitioning.get(table):
            self._replace(
                table,
                write_table(self._store, self._store.scan(staged_draft), partitioning),
            )
        else:
            self._pending |= {table: staged_draft, staging_name(table): None}

    def refill(self, table: str) -> None:
        base_snapshot = self._base[table]
        staged_df = self._store.scan(self._staged[table].draft).to(
            base_snapshot.schema.toNullable()
        )
        self._replace(
            table, write_table(self._store, staged_df, base_snapshot.partitioning)
        )

    def commit(self) -> None:
        try:
            self._store.publish(self._pending, based_on=self._base)
        except PublishConflictError:
            self.roll_back()
            raise

    def roll_back(self) -> None:
        for draft in self._drafts:
            draft.discard()

    def _replace(self, table: str, draft: DraftSnapshot) -> None:
        self._drafts.append(draft)
        self._pending[table] = draft


class ParquetDestination(Destination):
    """A destination backed by a `TableStore`.

    partitioning: the partitioning that a full load applies, keyed by target table. Syncs then rewrite
        only the affected partitions; unpartitioned targets are rewritten in full.
    """

    def __init__(
        self, store: TableStore, partitioning: Mapping[str, Partitioning] | None = None
    ):
        self.store = store
        self._partitioning = dict(partitioning or {})
        self._staged: dict[str, _StagedTarget] = {}

    def columns(self, table: str) -> list[str]:
        return self.store.manifest()[table].schema.names

    def stage(
        self, table: str, df: DataFrame, declared_types: Mapping[str, str]
    ) -> int:
        self.drop_staging(table)
        observation = Observation()
        draft = self.store.write(df.observe(observation, count("*").alias("rows")))
        staged = self._staged[table] = _StagedTarget(draft, observation.get["rows"])
        self.store.publish({staging_name(table): draft})
        return staged.rows

    def drop_staging(self, table: str) -> None:
        staged = self._staged.pop(table, None)
        # A load may already have removed the staging table by promoting its files to the target.
        if staging_name(table) in self.store.manifest().tables:
            self.store.publish({staging_name(table): None})
            if staged and staged.draft.folders != self.store.manifest().folders_of(
                table
            ):
                staged.draft.discard()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        transaction = ParquetTransaction(self.store, self._staged, self._partitioning)
        try:
            yield transaction
        except Exception:
            transaction.roll_back()
            raise
        transaction.commit()

    def read(self, table: str) -> DataFrame:
        return self.store.read(table)
