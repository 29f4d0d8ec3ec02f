"""Single entry point for running a full delivery configuration."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, when

from changeflow.errors import ConfigError
from changeflow.functions.columns import first_matching_condition
from changeflow.functions.text import S3_SCHEME, is_blank
from changeflow.functions.times import to_utc_datetime
from changeflow.jobs.export import (
    DEFAULT_WRITE_MODE,
    Exporter,
    ExportOutcome,
    ExportSpec,
)
from changeflow.jobs.naming import DEFAULT_NAME_FORM
from changeflow.jobs.outcomes import collect_outcomes
from changeflow.jobs.replicate import Replicator, TableOutcome, WorkItem
from changeflow.plans.exports import resolve_export_targets, build_export_windows
from changeflow.plans.progress import (
    DATABASE_DESTINATION,
    FILE_DESTINATION,
    SYNC_STATUS,
)
from changeflow.plans.syncs import build_sync_work_list
from changeflow.session import create_small_df

CONFIG_SCHEMA = (
    "entry_id bigint, group_name string, destination_type string, layer string, source_table string, "
    "target_table string, merge_keys array<string>, output_format string, auto_find string, "
    "bucket_keyword string, bucket_url string"
)
# Used when an entry looks up its bucket by keyword but does not specify one.
DEFAULT_KEYWORD = "data-lake"
SUCCESS_OUTCOMES = ("loaded", "synced", "exported", "up_to_date")
# `GroupRunner` settings that can be overridden per group.
GROUP_SETTINGS = {
    "buckets",
    "name_form",
    "environment",
    "write_mode",
    "rollback_on_error",
    "recreate",
}
ENTRY_COLUMNS = ("entry_id", "group_name", "destination_type", "source_table")

_RESULT_SCHEMA = "entry_id bigint, outcome string, detail string, rows_written bigint"


class _EntryResult(NamedTuple):
    """Result of processing one config entry."""

    entry_id: int
    outcome: str
    detail: str | None = None
    rows_written: int = 0


@dataclass(frozen=True)
class GroupRunner:
    """Validates a configuration, plans every entry, then loads, syncs or exports them group by group.

    replicator: optional if the configuration contains only exports.
    buckets: maps each bucket keyword to its location.
    s3_root: replaces `s3://` in configured URLs, such as `s3a://` or a local directory for testing.
    rollback_on_error, recreate: see `Replicator`. A rollback affects only the failing table's group. With
        rollback enabled, none of a group's tables is attempted if any of them is invalid or unavailable.
    overrides: overrides for any of `GROUP_SETTINGS`, keyed by group name.
    """

    exporter: Exporter
    replicator: Replicator | None = None
    buckets: Mapping[str, str] = field(default_factory=dict)
    s3_root: str = S3_SCHEME
    name_form: str = DEFAULT_NAME_FORM
    environment: str | None = None
    write_mode: str = DEFAULT_WRITE_MODE
    rollback_on_error: bool = False
    recreate: bool = True
    overrides: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    def __post_init__(self):
        if (
            unknown := {
                name for settings in self.overrides.values() for name in settings
            }
            - GROUP_SETTINGS
        ):
            raise ConfigError(f"a group has no setting {', '.join(sorted(unknown))}")

    def plan(
        self, config_df: DataFrame, history_df: DataFrame, groups: Sequence[str] = ()
    ) -> DataFrame:
        """Return each entry with its `action` (load, sync, export or skip) or its validation `problem`.

        `history_df` holds the commit history of all tables. If several valid entries have the same table and
        destination type, only the first runs, because they would share one progress record. The same
        applies to entries that write to the same target table.
        """
        load_kind = col("load_kind")
        syncs_df = build_sync_work_list(
            config_df, self._sync_status(), history_df
        ).withColumns(
            {
                "problem": first_matching_condition(
                    blank_table=is_blank(col("source_table")),
                    no_keys=load_kind == "invalid",
                ),
                "action": first_matching_condition(
                    load=load_kind == "historical",
                    sync=load_kind == "cdc",
                    skip=load_kind == "skip",
                ),
            }
        )
        export_actions_df = build_export_windows(
            config_df, self.exporter.status.read(), history_df
        ).select(
            col("table_name").alias("source_table"),
            when(col("needs_run"), "export").otherwise("skip").alias("action"),
        )
        exports_df = resolve_export_targets(config_df).join(
            export_actions_df, "source_table", "left"
        )
        unsupported_df = config_df.filter(
            ~col("destination_type")
            .isin(DATABASE_DESTINATION, FILE_DESTINATION)
            .eqNullSafe(True)
        )
        entries_df = syncs_df.unionByName(
            exports_df, allowMissingColumns=True
        ).unionByName(
            unsupported_df.withColumn("problem", lit("bad_destination")),
            allowMissingColumns=True,
        )
        return (
            entries_df.withColumn(
                "problem", _flag_duplicate_entry(col("source_table"), "listed_twice")
            )
            .withColumn(
                "problem",
                _flag_duplicate_entry(lower("staging_table"), "shared_target"),
            )
            .withColumn("action", when(isnull("problem"), col("action")))
            .filter(col("group_name").isin(*groups) if groups else lit(True))
        )

    def run(
        self,
        config_df: DataFrame,
        history_df: DataFrame,
        run_time: datetime,
        groups: Sequence[str] = (),
    ) -> DataFrame:
        """Run all groups, or the named ones, and return a report with one row per entry.

        The `outcome` is loaded, synced, exported, up_to_date, skipped (the output file already exists), invalid,
        unavailable (the source, destination or bucket cannot be found) or failed. A failing entry does not block
        other groups. Progress is read back from the status tables.
        """
        entries_by_group = defaultdict(list)
        for entry in sorted(
            self.plan(config_df, history_df, groups).collect(),
            key=lambda entry: entry.entry_id,
        ):
            entries_by_group[entry.group_name].append(entry)
        if unknown := set(groups) - set(entries_by_group):
            raise ConfigError(f"there is no group {', '.join(sorted(unknown))}")
        results = []
        for group, entries in entries_by_group.items():
            results += replace(self, **self.overrides.get(group, {}))._run_group(
                entries, run_time
            )

        status_df = self._sync_status().unionByName(
            self.exporter.status.read(), allowMissingColumns=True
        )
        destination = col("destination_type")
        watermarks_df = status_df.groupBy(
            col("table_name").alias("source_table"), destination
        ).agg(
            when(
                destination == DATABASE_DESTINATION, F.max("latest_updated_timestamp")
            ).alias("synced_to"),
            when(
                destination == FILE_DESTINATION, F.max("last_processed_version")
            ).alias("exported_version"),
        )
        return (
            config_df.join(
                create_small_df(config_df.sparkSession, results, _RESULT_SCHEMA),
                "entry_id",
            )
            .join(watermarks_df, ["source_table", "destination_type"], "left")
            .select(
                *ENTRY_COLUMNS,
                "outcome",
                "detail",
                "rows_written",
                "synced_to",
                "exported_version",
            )
        )

    def _run_group(
        self, entries: Sequence[Row], run_time: datetime
    ) -> list[_EntryResult]:
        database_entries = [
            entry for entry in entries if entry.destination_type == DATABASE_DESTINATION
        ]
        other_entries = [
            entry for entry in entries if entry.destination_type != DATABASE_DESTINATION
        ]
        return self._replicate(database_entries) + self._export(other_entries, run_time)

    def _replicate(self, entries: Sequence[Row]) -> list[_EntryResult]:
        runnable, skipped_results = self._sort_out(entries)
        if not runnable:
            return skipped_results
        if self.rollback_on_error and any(
            result.outcome not in SUCCESS_OUTCOMES for result in skipped_results
        ):
            return skipped_results + [
                _EntryResult(entry.entry_id, "failed", "incomplete_group")
                for entry in runnable
            ]
        items = [self._work_item(entry) for entry in runnable]
        options = {
            "recreate": self.recreate,
            "rollback_on_error": self.rollback_on_error,
        }
        outcomes = collect_outcomes(
            lambda: self.replicator.load_or_sync(items, **options)
        )
        return [*skipped_results, *map(_to_entry_result, runnable, outcomes)]

    def _export(self, entries: Sequence[Row], run_time: datetime) -> list[_EntryResult]:
        runnable, skipped_results = self._sort_out(entries)
        specs = [self._export_spec(entry) for entry in runnable]
        outcomes = collect_outcomes(lambda: self.exporter.export_group(specs, run_time))
        return [*skipped_results, *map(_to_entry_result, runnable, outcomes)]

    def _sort_out(self, entries: Sequence[Row]) -> tuple[list[Row], list[_EntryResult]]:
        """Return the runnable entries and a result for each entry that will not run."""
        runnable, skipped_results = [], []
        for entry in entries:
            if skip_reason := self._obstacle(entry):
                skipped_results.append(_EntryResult(entry.entry_id, *skip_reason))
            else:
                runnable.append(entry)
        return runnable, skipped_results

    def _obstacle(self, entry: Row) -> tuple[str, str | None] | None:
        """Return (outcome, detail) if the entry should not run, otherwise None."""
        if entry.problem:
            return "invalid", entry.problem
        if entry.source_table not in self.exporter.sources:
            return "unavailable", "no_source"
        if not self.exporter.sources.table(entry.source_table).has_readable_history():
            return "unavailable", "unreadable_history"
        if entry.destination_type == DATABASE_DESTINATION and not self.replicator:
            return "unavailable", "no_destination"
        if entry.action == "skip":
            return "up_to_date", None
        if (
            entry.by_keyword
            and (entry.bucket_keyword or DEFAULT_KEYWORD) not in self.buckets
        ):
            return "unavailable", "no_bucket"
        return None

    def _work_item(self, entry: Row) -> WorkItem:
        source = self.exporter.sources.table(entry.source_table)
        return WorkItem(
            source,
            entry.merge_keys,
            entry.target_table,
            (to_utc_datetime(entry.min_ts), to_utc_datetime(entry.max_ts)),
        )

    def _export_spec(self, entry: Row) -> ExportSpec:
        if entry.by_keyword:
            location = self.buckets[entry.bucket_keyword or DEFAULT_KEYWORD]
        else:
            location = self.s3_root + entry.folder.removeprefix(S3_SCHEME).removesuffix(
                entry.source_table
            )
        options = {
            "name_form": self.name_form,
            "environment": self.environment,
            "write_mode": self.write_mode,
        }
        return ExportSpec(
            entry.layer, entry.source_table, location, entry.output_format, **options
        )

    def _sync_status(self) -> DataFrame:
        if self.replicator:
            return self.replicator.status.read()
        return create_small_df(self.exporter.status.spark, [], SYNC_STATUS.schema)


def _flag_duplicate_entry(key: Column, problem: str) -> Column:
    """Set `problem` if an earlier valid entry has the same destination type and key, keeping any existing problem."""
    first_entry_id = F.min("entry_id").over(
        Window.partitionBy("destination_type", "problem", key)
    )
    return coalesce(
        "problem", when(key.isNotNull() & (col("entry_id") > first_entry_id), problem)
    )


def _to_entry_result(entry: Row, done: TableOutcome | ExportOutcome) -> _EntryResult:
    detail = done.error and f"{type(done.error).__name__}: {done.error}".splitlines()[0]
    if isinstance(done, TableOutcome) and done.conflicts:
        detail = f"{done.conflicts} keys in conflict"
    return _EntryResult(entry.entry_id, done.outcome, detail, done.rows)
