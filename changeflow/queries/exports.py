"""File export queries. Each result is built by reading back the exported output."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    map_keys,
    when,
)

from changeflow.changes import deduplicate_changes
from changeflow.errors import OutputExistsError
from changeflow.functions.columns import all_not_null
from changeflow.jobs.export import WRITE_MODES, Exporter, ExportOutcome, ExportSpec
from changeflow.parallel import run_in_parallel
from changeflow.plans.progress import EXPORT_STATUS, FILE_DESTINATION
from changeflow.queries.lake import (
    TABLE_KEYS,
    RUN_TIME,
    Lake,
    union_table_reports,
    stored_value,
    build_total_aggregates,
    union_all,
)
from changeflow.session import create_small_df, new_work_folder
from changeflow.sinks.status import CatalogStatusTable
from changeflow.sources.table import SourceRegistry

FIRST_SUNDAY = datetime(2025, 1, 5, 7, tzinfo=UTC)
GROUP_FORMATS = {"accounts": "json", "coverages": "csv", "payments": "parquet"}


def export_incremental_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new account commits as a weekly report: a single file containing a JSON array."""
    spec = _build_export_spec(
        spark, "accounts", "json", name_form="weekly_report", environment="prod"
    )
    return _export_and_read(_build_exporter(Lake(spark, data_dir)), spec)


def export_incremental_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new coverage commits as a single CSV file that round-trips losslessly."""
    return _export_and_read(
        _build_exporter(Lake(spark, data_dir)),
        _build_export_spec(spark, "coverages", "csv"),
    )


def export_first_run_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial payments export, writing the full retained history to a single Parquet file."""
    exported_df = _export_and_read(
        _build_exporter(Lake(spark, data_dir), seeded=False),
        _build_export_spec(spark, "payments", "parquet"),
    )
    return exported_df.withColumn("extras_count", array_size(map_keys("extras"))).drop(
        "extras"
    )


def export_version_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export account versions 100 to 299 and report the file totals and the status saved by the run."""
    exporter = _build_exporter(Lake(spark, data_dir))
    spec = _build_export_spec(spark, "accounts", "parquet")
    exported_df = exporter.read_back(
        spec, exporter.export_versions(spec, 100, 299, RUN_TIME).path
    )
    status_columns = {
        alias: when(
            col("rows_written") > 0,
            stored_value(exporter.status, spec.table, FILE_DESTINATION, name),
        )
        for alias, name in (
            ("stored_version", "last_processed_version"),
            ("stored_run_time", "last_run_time"),
        )
    }
    totals_df = exported_df.agg(
        lit(spec.table).alias("table_name"),
        *build_total_aggregates(
            exported_df, "balance", "rows_written", "balance_total"
        ),
    )
    return totals_df.withColumns(status_columns)


def export_table_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three tables in one run, each with its own watermark and output format."""
    exporter = _build_exporter(Lake(spark, data_dir))
    specs = _build_group_specs(spark)
    results = {
        result.table: result
        for result in exporter.export_group(list(specs.values()), RUN_TIME)
    }

    def build_report(table: str) -> DataFrame:
        window = results[table].window
        count_df = exporter.read_back(specs[table], results[table].path).agg(
            count("*").alias("rows_written")
        )
        return count_df.select(
            lit(GROUP_FORMATS[table]).alias("output_format"),
            lit(window and window.first).cast("bigint").alias("first_version"),
            lit(window and window.last).cast("bigint").alias("last_version"),
            "rows_written",
            stored_value(
                exporter.status, table, FILE_DESTINATION, "last_processed_version"
            ).alias("stored_version"),
        )

    return union_table_reports(build_report, specs)


def verify_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three-table group and verify each file against its version window by row count and checksum."""
    exporter = _build_exporter(Lake(spark, data_dir))
    specs = _build_group_specs(spark)
    results = {
        result.table: result
        for result in exporter.export_group(list(specs.values()), RUN_TIME)
    }
    return union_table_reports(
        lambda table: exporter.verify(specs[table], results[table]), specs
    )


def export_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly coverage export for each Sunday in a quarter and list the output files."""
    exporter = _build_exporter(Lake(spark, data_dir), seeded=False)
    spec = _build_export_spec(
        spark, "coverages", "json", name_form="weekly_report", environment="prod"
    )
    schema = "run_date date, first_version bigint, last_version bigint, rows_written bigint, file_name string"
    summaries = [create_small_df(spark, [], schema)]
    for days in range(0, (RUN_TIME - FIRST_SUNDAY).days + 1, 7):
        run_time = FIRST_SUNDAY + timedelta(days)
        result = exporter.export_new(spec, run_time, until_time=run_time)
        if result.path:
            run_columns = map(
                lit, (run_time.date(), result.window.first, result.window.last)
            )
            summary_df = exporter.read_back(spec, result.path).agg(
                *run_columns, count("*"), lit(result.path.rpartition("/")[2])
            )
            summaries.append(summary_df.toDF(*summaries[0].columns))
    return union_all(summaries)


def export_partitioned_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full account feed as Parquet partitioned by account status and report totals per partition."""
    spec = _build_export_spec(
        spark,
        "accounts",
        "parquet",
        name_form="{table}",
        single_file=False,
        split_by="account_status",
    )
    exported_df = _export_whole_feed(Lake(spark, data_dir), spec)
    row_count, balance_total = build_total_aggregates(
        exported_df, "balance", "row_count", "balance_total"
    )
    account_count = count_distinct("account_id").alias("account_count")
    return exported_df.groupBy("account_status").agg(
        row_count, account_count, balance_total
    )


def export_with_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated coverage changes with their change type and commit metadata to a JSON Lines directory."""
    spec = _build_export_spec(
        spark,
        "coverages",
        "json",
        name_form="{table}",
        single_file=False,
        keep_change_columns=True,
    )
    return _export_whole_feed(Lake(spark, data_dir), spec)


def export_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export coverages twice to the same path in each write mode and report the resulting file totals and status."""
    lake = Lake(spark, data_dir)

    def export_twice(mode: str) -> DataFrame:
        exporter = _build_exporter(lake, seeded=False)
        spec = _build_export_spec(
            spark, "coverages", "json", name_form="{table}", write_mode=mode
        )
        path = exporter.export_versions(spec, None, 179, RUN_TIME).path
        try:
            second_result = exporter.export_versions(spec, 180, None, RUN_TIME)
            outcome = (
                ("appended" if mode == "append" else "replaced")
                if second_result.path
                else second_result.outcome
            )
        except OutputExistsError:
            outcome = "refused"
        exported_df = exporter.read_back(spec, path)
        return exported_df.agg(
            lit(mode).alias("write_mode"),
            lit(outcome).alias("outcome"),
            *build_total_aggregates(
                exported_df, "premium", "file_rows", "premium_total"
            ),
            stored_value(
                exporter.status, spec.table, FILE_DESTINATION, "last_processed_version"
            ).alias("stored_version"),
        )

    return union_all(
        run_in_parallel(spark, [partial(export_twice, mode) for mode in WRITE_MODES])
    )


def export_across_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze and silver accounts over two runs, tracking each layer's progress in its own catalog table."""
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "layers")
    deduplicate_changes(
        lake.feed("accounts").filter(all_not_null(TABLE_KEYS["accounts"]))
    ).write.parquet(f"{folder}/silver/accounts")
    bronze = replace(lake.source("accounts"), layer="bronze")
    silver = replace(bronze, layer="silver", feed_path=f"{folder}/silver/accounts")
    status_by_layer = {}
    run_name = f"run_{uuid4().hex}"
    for layer, initial_status in (
        ("bronze", None),
        ("silver", lake.read(EXPORT_STATUS.name)),
    ):
        spark.sql(
            f"CREATE SCHEMA {run_name}_{layer} LOCATION {{home}}",
            home=f"{folder}/{layer}/catalog",
        )
        status_by_layer[layer] = CatalogStatusTable(
            spark, f"{run_name}_{layer}", EXPORT_STATUS, initial_status
        )
    exporter = Exporter(SourceRegistry([bronze, silver]), status_by_layer)
    specs = [
        ExportSpec(layer, "accounts", f"{folder}/{layer}/exports")
        for layer in status_by_layer
    ]

    def build_report(
        run_time: datetime, spec: ExportSpec, result: ExportOutcome
    ) -> DataFrame:
        get_status_value = partial(
            stored_value, status_by_layer[spec.layer], spec.table, FILE_DESTINATION
        )
        return exporter.read_back(spec, result.path).agg(
            lit(run_time.date()).alias("run_date"),
            lit(spec.layer).alias("layer"),
            count("*").alias("rows_written"),
            get_status_value("last_processed_version").alias("stored_version"),
            get_status_value("last_run_time").alias("stored_run_time"),
        )

    return union_all(
        build_report(run_time, spec, result)
        for run_time in (RUN_TIME - timedelta(weeks=5), RUN_TIME)
        for spec, result in zip(
            specs,
            exporter.export_group(specs, run_time, until_time=run_time),
            strict=True,
        )
    )


def _build_exporter(lake: Lake, *, seeded: bool = True) -> Exporter:
    return Exporter(lake.sources(), lake.new_status(EXPORT_STATUS, seeded=seeded))


def _build_export_spec(
    spark: SparkSession, table: str, output_format: str, **details
) -> ExportSpec:
    return ExportSpec(
        "silver", table, new_work_folder(spark, "exports"), output_format, **details
    )


def _build_group_specs(spark: SparkSession) -> dict[str, ExportSpec]:
    location = new_work_folder(spark, "exports")
    return {
        table: ExportSpec("silver", table, location, GROUP_FORMATS[table])
        for table in GROUP_FORMATS
    }


def _export_and_read(exporter: Exporter, spec: ExportSpec) -> DataFrame:
    return exporter.read_back(spec, exporter.export_new(spec, RUN_TIME).path)


def _export_whole_feed(lake: Lake, spec: ExportSpec) -> DataFrame:
    exporter = _build_exporter(lake, seeded=False)
    return exporter.read_back(
        spec, exporter.export_versions(spec, None, None, RUN_TIME).path
    )
