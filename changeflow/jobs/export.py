"""Incrementally export a table's commits to files and track the last exported version."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from changeflow.changes import COMMIT_VERSION, is_change, deduplicate_changes
from changeflow.errors import ConfigError, OutputExistsError
from changeflow.functions.times import to_utc_datetime
from changeflow.jobs.naming import DEFAULT_NAME_FORM, build_file_stem
from changeflow.jobs.outcomes import raise_if_any_failed
from changeflow.operators.reconcile import compare_checksums
from changeflow.operators.skew import HotKeys
from changeflow.operators.staging import drop_change_columns
from changeflow.parallel import MAX_CONCURRENT_STEPS, run_in_parallel
from changeflow.plans.exports import VersionWindow, next_version_window
from changeflow.plans.progress import FILE_DESTINATION
from changeflow.retry import RetryPolicy
from changeflow.session import create_small_df
from changeflow.sinks import files
from changeflow.sinks.files import DEFAULT_FORMAT, FORMATS, Options
from changeflow.sinks.status import StatusTable
from changeflow.sources.table import LAYERS, SourceRegistry, is_within_bounds
from changeflow.storage import Location

log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append", "ignore", "error")
DEFAULT_WRITE_MODE = "overwrite"

_VALIDATION_SCHEMA = (
    "source_rows bigint, target_rows bigint, agrees boolean, reason string"
)


@dataclass
class ExportSpec:
    """Export configuration for one table. Output is written to `location/table/<name>.<format>`.

    name_form, environment: see `build_file_stem`.
    single_file: write one file regardless of size; otherwise all tasks write to a directory in parallel.
    write_mode: behavior when the output exists: overwrite, append, ignore (skip the write) or error. Appends are
        not idempotent, so a failed append is not retried.
    split_by: partition columns for directory output, as a list or comma-separated string.
    gather: repartition by those columns before writing, to reduce the number of files per partition.
    keep_change_columns: keep the CDC metadata columns and deduplicate the changes. Without
        these columns, consumers cannot distinguish a delete from an upsert.
    options: writer options that override the format's defaults, such as CSV `sep` or `compression`.
    """

    layer: str
    table: str
    location: str
    output_format: str = DEFAULT_FORMAT
    name_form: str = DEFAULT_NAME_FORM
    environment: str | None = None
    single_file: bool = True
    write_mode: str = DEFAULT_WRITE_MODE
    split_by: Sequence[str] | str = ()
    gather: bool = False
    keep_change_columns: bool = False
    options: Options = field(default_factory=dict)

    def __post_init__(self):
        self.output_format = self.output_format.lower()
        if isinstance(self.split_by, str):
            self.split_by = [
                name.strip() for name in self.split_by.split(",") if name.strip()
            ]
        for name in ("table", "location"):
            if not (getattr(self, name) or "").strip():
                raise ConfigError(f"an export needs a {name}")
        if self.layer not in LAYERS:
            raise ConfigError(
                f"the layer must be one of {', '.join(LAYERS)}, not {self.layer!r}"
            )
        if self.output_format not in FORMATS:
            raise ConfigError(
                f"the format must be one of {', '.join(FORMATS)}, not {self.output_format!r}"
            )
        if self.write_mode not in WRITE_MODES:
            raise ConfigError(
                f"the write mode must be one of {', '.join(WRITE_MODES)}, not {self.write_mode!r}"
            )
        if self.split_by and self.single_file:
            raise ConfigError("a single file cannot be split by columns")
        if self.gather and not self.split_by:
            raise ConfigError(
                "rows can be gathered only by the columns that split them"
            )


@dataclass(frozen=True)
class ExportOutcome:
    """Result of an export. `window` is None if there were no new commits; `path` is None if nothing was written."""

    table: str
    window: VersionWindow | None = None
    path: str | None = None
    rows: int = 0
    last_version: int | None = None
    error: Exception | None = None

    @property
    def outcome(self) -> str:
        if self.error:
            return "failed"
        if not self.window:
            return "up_to_date"
        return "exported" if self.path else "skipped"


@dataclass(frozen=True)
class Exporter:
    """Exports source tables and records each table's last exported version in `status`.

    `status` is either one shared table or one per layer. The latter is required if layers share a table name.
    """

    sources: SourceRegistry
    status: StatusTable | Mapping[str, StatusTable]
    retry: RetryPolicy = RetryPolicy(attempts=2)
    tables_at_once: int = MAX_CONCURRENT_STEPS

    def status_of(self, table: str, layer: str) -> StatusTable:
        """Return the status table that tracks this table's progress."""
        if isinstance(self.status, StatusTable):
            if len(self.sources.layers_of(table)) > 1:
                raise ConfigError(
                    f"several layers have a table {table}, so each needs a status table of its own"
                )
            return self.status
        if layer not in self.status:
            raise ConfigError(f"layer {layer} has no status table")
        return self.status[layer]

    def export_new(
        self,
        spec: ExportSpec,
        run_time: datetime,
        *,
        until_version: int | None = None,
        until_time: datetime | None = None,
    ) -> ExportOutcome:
        """Export the commits after the last exported version, optionally up to a version or commit timestamp."""
        in_bounds = is_within_bounds(
            "commit_version", None, until_version
        ) & is_within_bounds("commit_timestamp", None, until_time)
        history_df = (
            self.sources.table(spec.table, spec.layer).history().filter(in_bounds)
        )
        window = next_version_window(
            history_df,
            self.status_of(spec.table, spec.layer).get(spec.table, FILE_DESTINATION),
        )
        if window is None:
            log.info("table %s has no new commits", spec.table)
            return ExportOutcome(spec.table)
        return self._export(spec, window, run_time)

    def export_versions(
        self,
        spec: ExportSpec,
        first_version: int | None,
        last_version: int | None,
        run_time: datetime,
    ) -> ExportOutcome:
        """Export a version range (None is unbounded). Progress is set to the last version written, even if older."""
        return self._export(
            spec,
            VersionWindow(
                first_version, last_version, to_utc_datetime(run_time).date()
            ),
            run_time,
        )

    def export_group(
        self,
        specs: Sequence[ExportSpec],
        run_time: datetime,
        *,
        until_time: datetime | None = None,
    ) -> list[ExportOutcome]:
        """Run `export_new` for every table, then raise `RunFailedError` if any failed after retries."""

        def export_with_retry(spec: ExportSpec) -> ExportOutcome:
            retry_policy = (
                RetryPolicy(attempts=1) if spec.write_mode == "append" else self.retry
            )
            try:
                return retry_policy.run(
                    partial(self.export_new, until_time=until_time), spec, run_time
                )
            except Exception as error:
                log.error("export of %s failed: %s", spec.table, error)
                return ExportOutcome(spec.table, error=error)

        if len({(spec.layer, spec.table) for spec in specs}) < len(specs):
            raise ConfigError(
                "a table is listed twice, and its exports would share one progress record"
            )
        if len({(spec.location.rstrip("/"), spec.table) for spec in specs}) < len(
            specs
        ):
            raise ConfigError(
                "tables of the same name need different locations, or they would share a file"
            )
        steps = [partial(export_with_retry, spec) for spec in specs]
        return raise_if_any_failed(
            run_in_parallel(self._spark, steps, self.tables_at_once)
        )

    def read_back(self, spec: ExportSpec, *paths: str | None) -> DataFrame:
        """Read the given exports using the table's schema. Paths that are None are skipped."""
        spark = self._spark
        schema = _select_export_columns(
            spec, self.sources.table(spec.table, spec.layer).feed()
        ).schema
        read_args = (spec.output_format, schema, spec.options)
        folders = [path for path in paths if path and Location(spark, path).is_folder()]
        dfs = [files.read_folder(spark, folder, *read_args) for folder in folders]
        if single_files := [path for path in paths if path and path not in folders]:
            dfs.append(files.read_files(spark, single_files, *read_args))
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_small_df(spark, [], schema)
        )

    def verify(self, spec: ExportSpec, outcome: ExportOutcome) -> DataFrame:
        """Reconcile an export with its version window by row count and checksum, returning a one-row report.

        On a mismatch, `reason` is missing, cut_short, broken_array, unreadable or rows_differ. Corrupt output never
        raises. An export that was appended to contains rows beyond its window, so it is reported as a mismatch.
        """
        if not outcome.path:
            return create_small_df(
                self._spark, [(0, 0, True, None)], _VALIDATION_SCHEMA
            )
        expected_df = _select_export_columns(spec, self._changes(spec, outcome.window))
        location = Location(self._spark, outcome.path)
        failure_reason = None if location.exists() else "missing"
        if not failure_reason and not location.is_folder():
            failure_reason = files.find_framing_error(
                self._spark, outcome.path, spec.output_format, spec.options
            )
        if not failure_reason:
            try:
                *counts, is_match = compare_checksums(
                    expected_df, self.read_back(spec, outcome.path)
                ).first()
                return create_small_df(
                    self._spark,
                    [(*counts, is_match, None if is_match else "rows_differ")],
                    _VALIDATION_SCHEMA,
                )
            except (PySparkException, Py4JJavaError) as error:
                # If the feed itself is unreadable, the count below raises.
                log.error(
                    "%s cannot be compared with its feed: %s", outcome.path, error
                )
        return create_small_df(
            self._spark,
            [(expected_df.count(), None, False, failure_reason or "unreadable")],
            _VALIDATION_SCHEMA,
        )

    @property
    def _spark(self) -> SparkSession:
        return (
            self.status
            if isinstance(self.status, StatusTable)
            else next(iter(self.status.values()))
        ).spark

    def _changes(self, spec: ExportSpec, window: VersionWindow) -> DataFrame:
        changes_df = self.sources.table(spec.table, spec.layer).changes_by_version(
            window.first, window.last
        )
        return (
            deduplicate_changes(changes_df.filter(is_change()))
            if spec.keep_change_columns
            else changes_df
        )

    def _export(
        self, spec: ExportSpec, window: VersionWindow, run_time: datetime
    ) -> ExportOutcome:
        """Export a version window, observing the row count and last version during the write to avoid a rescan."""
        changes_df = self._changes(spec, window)
        path = _path(spec, window, to_utc_datetime(run_time))
        status = self.status_of(spec.table, spec.layer)
        mode = (
            spec.write_mode
            if Location(self._spark, path).exists()
            else DEFAULT_WRITE_MODE
        )
        if mode == "error":
            raise OutputExistsError(f"{path} exists already")
        if mode == "ignore":
            log.warning(
                "%s exists already; versions %s to %s stay due",
                path,
                window.first,
                window.last,
            )
            return ExportOutcome(spec.table, window)
        if spec.gather:
            changes_df = HotKeys.of(changes_df, spec.split_by).gather(changes_df)
        # Observe after the last shuffle so the metrics stay exact if tasks are rerun or a stage is empty.
        write_metrics = Observation()
        changes_df = changes_df.observe(
            write_metrics,
            count("*").alias("rows"),
            F.max(COMMIT_VERSION).alias("last_version"),
        )
        output_df = _select_export_columns(spec, changes_df)
        if mode == "append":
            output_df = self.read_back(spec, path).unionByName(output_df)
        if spec.single_file:
            files.write_file(output_df, path, spec.output_format, spec.options)
        elif backup_path := files.write_folder(
            output_df, path, spec.output_format, spec.split_by, spec.options
        ):
            log.info(
                "the export that %s replaces was set aside as %s", path, backup_path
            )

        outcome = ExportOutcome(spec.table, window, path, **write_metrics.get)
        if outcome.rows:
            status.record(
                (
                    spec.table,
                    FILE_DESTINATION,
                    to_utc_datetime(run_time),
                    outcome.last_version,
                )
            )
        log.info(
            "wrote %d rows of versions %s to %s to %s",
            outcome.rows,
            window.first,
            window.last,
            path,
        )
        return outcome


def _select_export_columns(spec: ExportSpec, changes_df: DataFrame) -> DataFrame:
    return changes_df if spec.keep_change_columns else drop_change_columns(changes_df)


def _path(spec: ExportSpec, window: VersionWindow, run_time: datetime) -> str:
    stem = build_file_stem(
        spec.name_form,
        table=spec.table,
        run_time=run_time,
        start_date=window.start_date,
        first_version=window.first,
        environment=spec.environment,
    )
    extension = files.get_file_extension(
        spec.output_format, spec.options if spec.single_file else None
    )
    return f"{spec.location.rstrip('/')}/{spec.table}/{stem}{extension}"
