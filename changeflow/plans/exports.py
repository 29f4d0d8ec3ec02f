"""Plan file exports: validate config entries, resolve output paths and find pending versions."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, when

from changeflow.functions.columns import first_matching_condition
from changeflow.functions.text import is_blank, build_s3_folder_uri, strip
from changeflow.functions.times import to_utc_datetime, utc_date
from changeflow.operators.commits import history_bounds
from changeflow.plans.progress import EXPORT_STATUS, FILE_DESTINATION
from changeflow.sinks.files import DEFAULT_FORMAT, FORMATS
from changeflow.sources.table import LAYERS

log = logging.getLogger(__name__)

# Values treated as true in manually edited config flags.
TRUTHY_VALUES = ("true", "1", "yes")


@dataclass(frozen=True)
class VersionWindow:
    """The inclusive version range of an export and the start date of its reporting period."""

    first: int | None
    last: int | None
    start_date: date


def resolve_export_targets(config: DataFrame) -> DataFrame:
    """Validate the config's file export entries, adding `by_keyword`, `problem` and the output `folder`.

    `problem` is null for valid entries. `folder` is null if the entry is invalid or its bucket
    must be looked up by keyword.
    """
    table = col("source_table")
    keyword = col("bucket_keyword")
    url = col("bucket_url")
    by_keyword = coalesce(
        lower(strip(col("auto_find"))).isin(*TRUTHY_VALUES), lit(True)
    )
    output_format = coalesce(lower("output_format"), lit(DEFAULT_FORMAT))
    validation_error = first_matching_condition(
        blank_table=is_blank(table),
        blank_keyword=by_keyword & keyword.isNotNull() & is_blank(keyword),
        blank_url=~by_keyword & is_blank(url),
        bad_layer=~col("layer").isin(*LAYERS).eqNullSafe(True),
        bad_format=~output_format.isin(*FORMATS),
    )
    return (
        config.filter(col("destination_type") == FILE_DESTINATION)
        .withColumns(
            {
                "output_format": output_format,
                "by_keyword": by_keyword,
                "problem": validation_error,
            }
        )
        .withColumn(
            "folder",
            when(
                col("problem").isNull() & ~col("by_keyword"),
                build_s3_folder_uri(url, table),
            ),
        )
    )


def build_export_windows(
    config: DataFrame, status: DataFrame, history: DataFrame
) -> DataFrame:
    """Return a `needs_run` flag and the pending version and time ranges for each table configured for export."""
    tables = (
        config.filter(
            (col("destination_type") == FILE_DESTINATION)
            & col("source_table").isNotNull()
        )
        .select(col("source_table").alias("table_name"))
        .distinct()
    )
    stored_version = col("last_processed_version")
    last_run = col("last_run_time")
    pending_windows = (
        history.join(
            EXPORT_STATUS.newest_for(status, FILE_DESTINATION), "table_name", "left"
        )
        .filter(stored_version.isNull() | (col("commit_version") > stored_version))
        .groupBy("table_name", stored_version, last_run)
        .agg(
            coalesce(stored_version + 1, F.min("commit_version")).alias("min_version"),
            F.max("commit_version").alias("max_version"),
            F.min("commit_timestamp").alias("min_ts"),
            F.max("commit_timestamp").alias("max_ts"),
        )
    )
    return tables.join(pending_windows, "table_name", "left").select(
        "table_name",
        col("max_version").isNotNull().alias("needs_run"),
        "min_version",
        "max_version",
        "min_ts",
        "max_ts",
        utc_date(
            coalesce(last_run, when(stored_version.isNull(), col("min_ts")))
        ).alias("start_date"),
    )


def next_version_window(
    history: DataFrame, status_row: Row | None
) -> VersionWindow | None:
    """Return a table's next export window from its history and status row, or None if there are no new commits."""
    stored_version, last_run = (
        (status_row.last_processed_version, status_row.last_run_time)
        if status_row
        else (None, None)
    )
    bounds = history_bounds(history).first()
    first_version = bounds.min_version if stored_version is None else stored_version + 1
    if bounds.max_version is None or first_version > bounds.max_version:
        return None
    if first_version < bounds.min_version:
        log_args = (first_version, bounds.min_version - 1, status_row.table_name)
        log.warning(
            "versions %d to %d of %s have left its history unexported; their rows may be gone",
            *log_args
        )
    return VersionWindow(
        first_version,
        bounds.max_version,
        to_utc_datetime(last_run or bounds.min_ts).date(),
    )
