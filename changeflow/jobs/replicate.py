"""Replicate source tables to their targets with an initial full load followed by incremental syncs."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from changeflow.changes import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    has_log_order,
    source_columns,
)
from changeflow.errors import ConfigError, FeedError, TransformError
from changeflow.functions.columns import columns, require_columns
from changeflow.jobs.outcomes import raise_if_any_failed
from changeflow.operators.align import destination_name, normalize_column_names
from changeflow.operators.latest import get_latest_changes, settle_unordered
from changeflow.operators.rekeys import add_rekey_deletes
from changeflow.operators.skew import distinct_keys
from changeflow.operators.staging import flatten
from changeflow.parallel import run_in_parallel
from changeflow.plans.progress import DATABASE_DESTINATION
from changeflow.plans.syncs import next_window_end
from changeflow.retry import RetryPolicy
from changeflow.sinks.destination import (
    Destination,
    MergeCounts,
    Transaction,
    staging_name,
)
from changeflow.sinks.status import StatusTable
from changeflow.sinks.tables import Snapshot, TableStore
from changeflow.sources.table import SourceTable, is_within_bounds

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkItem:
    """Replication settings for one table in a work list.

    target_table: target table name, if it differs from the source name.
    window: start and end commit times to sync, overriding those derived from the status and history.
    transform: applied to the rows before they are written. In a sync its input also includes each change's commit
        version and time, and it must preserve `_change_type` and one row per key.
    delete_old_keys: when an update changes a merge key, a sync also deletes the row with the old key.
    """

    source: SourceTable
    merge_keys: Sequence[str] = ()
    target_table: str | None = None
    window: tuple[datetime | None, datetime | None] | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None
    delete_old_keys: bool = False

    @property
    def target(self) -> str:
        return self.target_table or self.source.name

    @property
    def target_keys(self) -> list[str]:
        return [destination_name(key) for key in self.merge_keys]


@dataclass(frozen=True)
class TableOutcome:
    """Result of replicating one table: loaded, synced or failed. `rows` is the staged row count.

    `conflicts` counts the keys left unchanged because their changes could not be ordered.
    """

    table: str
    outcome: str
    rows: int = 0
    counts: MergeCounts | None = None
    synced_to: datetime | None = None
    error: Exception | None = None
    conflicts: int = 0


@dataclass(frozen=True)
class _PendingWrite:
    """Rows ready for staging, the operation that applies them to the target, and the resulting watermark."""

    item: WorkItem
    outcome: str
    rows: DataFrame
    apply: Callable[[Transaction], MergeCounts | None]
    reaches: datetime | None
    declared_types: Mapping[str, str] = field(default_factory=dict)
    conflicts: int = 0


@dataclass(frozen=True)
class _CommitGroup:
    """Tables committed in one transaction, and the function that prepares each table's write."""

    items: Sequence[WorkItem]
    prepare: Callable[[WorkItem], _PendingWrite]


@dataclass(frozen=True)
class Replicator:
    """Loads and syncs work lists into one destination and tracks their progress in `status`.

    Methods that take a work list process every item and return the outcomes in input
    order. If any table fails, they raise a `RunFailedError` containing all outcomes.

    nested_as_json, binary_as_base64: whether to serialize nested and binary columns as strings.
    add_columns: a sync adds new source columns to the target (schema evolution) instead of dropping them.
    tables_at_once: number of tables processed concurrently. Within a transaction, tables are
        always merged in work list order.
    quarantine: stores conflicting changes from feeds without `_change_id`, in a table named after the target;
        see `settle_unordered`. Without a quarantine, a conflict fails the sync.
    """

    destination: Destination
    status: StatusTable
    nested_as_json: bool = True
    binary_as_base64: bool = False
    add_columns: bool = False
    tables_at_once: int = 1
    retry: RetryPolicy = RetryPolicy()
    quarantine: TableStore | None = None

    def load(
        self, items: Sequence[WorkItem], *, recreate: bool = True
    ) -> list[TableOutcome]:
        """Overwrite each target with a snapshot of its source. A failed load leaves the target unchanged.

        With `recreate`, the target is recreated from the source schema. Otherwise it must already exist
        and keeps its definition.
        """
        return self._run(items, self._load_units(items, recreate))

    def sync(
        self, items: Sequence[WorkItem], *, rollback_on_error: bool = True
    ) -> list[TableOutcome]:
        """Merge each key's latest change since the last sync into the targets.

        With `rollback_on_error`, all tables are committed atomically; otherwise each is committed separately.
        """
        return self._run(items, self._sync_units(items, rollback_on_error))

    def load_or_sync(
        self,
        items: Sequence[WorkItem],
        *,
        recreate: bool = True,
        rollback_on_error: bool = True,
    ) -> list[TableOutcome]:
        """Load the tables that have no status yet and sync the others."""
        load_items, sync_items = [], []
        for item in items:
            start, end = self._window(item)
            if start is None:
                load_items.append(item)
            else:
                # A snapshot can be newer than the commit history; in that case the watermark must not change.
                sync_items.append(
                    replace(item, window=(start, end if end and end >= start else None))
                )
        return self._run(
            items,
            self._load_units(load_items, recreate)
            + self._sync_units(sync_items, rollback_on_error),
        )

    def catch_up(
        self, item: WorkItem, commits_per_window: int
    ) -> Iterator[TableOutcome]:
        """Sync a table's backlog in bounded windows, yielding after each is committed and recorded."""
        while True:
            start = self.synced_to(item)
            end = next_window_end(item.source.history(), start, commits_per_window)
            if end is None:
                return
            yield from self.sync([replace(item, window=(start, end))])

    def synced_to(self, item: WorkItem) -> datetime | None:
        """Return the table's watermark: the commit time up to which it has been replicated."""
        status_row = self.status.get(item.source.name, DATABASE_DESTINATION)
        return status_row.latest_updated_timestamp if status_row else None

    def _window(self, item: WorkItem) -> tuple[datetime | None, datetime | None]:
        return item.window or (self.synced_to(item), item.source.last_commit_time())

    def _load_units(
        self, items: Sequence[WorkItem], recreate: bool
    ) -> list[_CommitGroup]:
        return [
            _CommitGroup([item], partial(self._prepare_load, recreate=recreate))
            for item in items
        ]

    def _sync_units(
        self, items: Sequence[WorkItem], atomic: bool
    ) -> list[_CommitGroup]:
        groups = [items] if atomic and items else [[item] for item in items]
        return [_CommitGroup(group, self._prepare_sync) for group in groups]

    def _for_each(self, func: Callable, values: Sequence) -> list:
        return run_in_parallel(
            self.status.spark,
            [partial(func, value) for value in values],
            self.tables_at_once,
        )

    def _run(
        self, items: Sequence[WorkItem], groups: Sequence[_CommitGroup]
    ) -> list[TableOutcome]:
        """Write each commit group in its own transaction, continuing if a group fails."""
        _validate_unique_staging_names(items)
        outcomes = {
            result.table: result
            for results in self._for_each(self._run_unit, groups)
            for result in results
        }
        return raise_if_any_failed([outcomes[item.source.name] for item in items])

    def _run_unit(self, group: _CommitGroup) -> list[TableOutcome]:
        try:
            return self._deliver(self._for_each(group.prepare, group.items))
        except Exception as error:
            log.error(
                "delivery of %s failed: %s",
                ", ".join(item.target for item in group.items),
                error,
            )
            return [
                TableOutcome(item.source.name, "failed", error=error)
                for item in group.items
            ]

    def _deliver(self, writes: Sequence[_PendingWrite]) -> list[TableOutcome]:
        with ExitStack() as cleanup:
            for write in writes:
                cleanup.callback(self.destination.drop_staging, write.item.target)
            staged_counts = self._for_each(self._stage, writes)
            merge_counts = self.retry.run(self._commit, writes)
        outcomes = [
            TableOutcome(
                write.item.source.name,
                write.outcome,
                row_count,
                counts,
                write.reaches,
                conflicts=write.conflicts,
            )
            for write, row_count, counts in zip(
                writes, staged_counts, merge_counts, strict=True
            )
        ]
        self.status.record(
            *[
                (result.table, DATABASE_DESTINATION, result.synced_to)
                for result in outcomes
                if result.synced_to
            ]
        )
        for result in outcomes:
            log.info(
                "%s %s up to %s with %d rows",
                result.outcome,
                result.table,
                result.synced_to,
                result.rows,
            )
        return outcomes

    def _stage(self, write: _PendingWrite) -> int:
        return self.retry.run(
            self.destination.stage, write.item.target, write.rows, write.declared_types
        )

    def _commit(self, writes: Sequence[_PendingWrite]) -> list[MergeCounts | None]:
        with self.destination.transaction() as transaction:
            return [write.apply(transaction) for write in writes]

    def _prepare_load(self, item: WorkItem, recreate: bool) -> _PendingWrite:
        snapshot_df, snapshot_time = item.source.snapshot(item.merge_keys)
        output_df = self._as_delivered(item, snapshot_df)
        require_columns(
            output_df.columns, item.target_keys, f"table {item.source.name}"
        )
        if recreate:
            apply = methodcaller("recreate", item.target, item.target_keys)
            return _PendingWrite(
                item,
                "loaded",
                output_df,
                apply,
                snapshot_time,
                item.source.declared_types(),
            )
        require_columns(
            self.destination.columns(item.target),
            output_df.columns,
            f"target {item.target}",
        )
        return _PendingWrite(
            item,
            "loaded",
            output_df,
            methodcaller("refill", item.target),
            snapshot_time,
        )

    def _prepare_sync(self, item: WorkItem) -> _PendingWrite:
        start, end = self._window(item)
        changes_df = _changes_in_window(item, start, end)
        conflict_count = 0
        if has_log_order(changes_df):
            latest_df = get_latest_changes(changes_df, item.merge_keys)
        else:
            latest_df, conflicts_df = settle_unordered(changes_df, item.merge_keys)
            conflict_count = self._set_aside(item, conflicts_df, f"{start} to {end}")
        latest_df = latest_df.select(
            *columns(source_columns(latest_df)),
            CHANGE_TYPE,
            COMMIT_VERSION,
            COMMIT_TIME,
        )
        output_df = self._as_delivered(item, latest_df).drop(
            COMMIT_VERSION, COMMIT_TIME
        )
        require_columns(
            output_df.columns,
            [CHANGE_TYPE, *item.target_keys],
            f"the transformed feed of {item.source.name}",
        )
        allowed_columns = [
            CHANGE_TYPE,
            *map(destination_name, self.destination.columns(item.target)),
        ]
        require_columns(allowed_columns, item.target_keys, f"target {item.target}")
        new_columns = [
            name for name in output_df.columns if name not in allowed_columns
        ]
        if new_columns and not self.add_columns:
            log.warning(
                "target %s lacks the column(s) %s, which are left out",
                item.target,
                ", ".join(new_columns),
            )
            output_df = output_df.drop(*new_columns)
        merge = methodcaller("merge", item.target, item.target_keys)
        return _PendingWrite(
            item, "synced", output_df, merge, end, conflicts=conflict_count
        )

    def _set_aside(
        self, item: WorkItem, conflicts_df: DataFrame, window_label: str
    ) -> int:
        """Quarantine a window's conflicting changes, in place of any from an earlier try, and count their keys."""
        conflict_count = distinct_keys(conflicts_df, item.merge_keys).count()
        if conflict_count:
            if not self.quarantine:
                raise FeedError(
                    f"{conflict_count} keys of {item.source.name} have conflicting changes, and no quarantine is set"
                )
            manifest = self.quarantine.manifest()
            new_snapshot = self.quarantine.write(conflicts_df.drop(CHANGE_ID))
            new_snapshot = replace(
                new_snapshot, folders=dict.fromkeys(new_snapshot.folders, window_label)
            )
            old_snapshot = manifest.tables.get(
                item.target, Snapshot(new_snapshot.schema)
            )
            self.quarantine.publish(
                {item.target: new_snapshot.over(old_snapshot, [window_label])},
                based_on=manifest,
            )
            log.warning(
                "%d keys of %s have conflicting changes, which are in quarantine",
                conflict_count,
                item.source.name,
            )
        return conflict_count

    def _as_delivered(self, item: WorkItem, df: DataFrame) -> DataFrame:
        if item.transform:
            try:
                df = item.transform(df)
            except Exception as error:
                raise TransformError(
                    f"the transformation of table {item.source.name} failed: {error}"
                ) from error
        return normalize_column_names(
            flatten(df, nested=self.nested_as_json, binary=self.binary_as_base64)
        )


def _changes_in_window(
    item: WorkItem, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the changes in the window, or an empty DataFrame if `end` is None."""
    if not item.merge_keys:
        raise ConfigError(f"table {item.source.name} has no merge keys")
    changes_df = item.source.changes_by_time(start if end else None, end)
    require_columns(
        changes_df.columns, item.merge_keys, f"the change feed of {item.source.name}"
    )
    if item.delete_old_keys:
        with_pre_images_df = item.source.ordered_feed().filter(
            is_within_bounds(COMMIT_TIME, start, end)
        )
        changes_df = add_rekey_deletes(with_pre_images_df, item.merge_keys)
    return changes_df if end else changes_df.filter(lit(False))


def _validate_unique_staging_names(items: Sequence[WorkItem]) -> None:
    if len({item.source.name for item in items}) < len(items):
        raise ConfigError(
            "a source is listed twice, and its targets would share one progress record"
        )
    if len({staging_name(item.target).lower() for item in items}) < len(items):
        raise ConfigError("two tables of the work list would share a staging table")
