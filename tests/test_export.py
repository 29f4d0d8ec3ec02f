import bz2
import gzip
import json
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from changeflow.errors import ConfigError, FeedError, OutputExistsError, RunFailedError
from changeflow.jobs.export import Exporter, ExportSpec
from changeflow.jobs.faults import SimulatedCrash, CrashingStatusTable
from changeflow.jobs.naming import build_file_stem
from changeflow.plans.progress import EXPORT_STATUS
from changeflow.retry import RetryPolicy
from changeflow.session import create_small_df
from changeflow.sinks.files import FORMATS, write_file
from changeflow.sinks.status import FileStatusTable
from changeflow.sources.parquet import HISTORY_SCHEMA, ParquetSource
from changeflow.sources.table import SourceRegistry
from tests.building import TABLE_SCHEMA, commit_time_at, row_multiset, make_source

SUNDAY = datetime(2025, 4, 6, 7, tzinfo=UTC)


@pytest.fixture
def exporter(spark, tmp_path):
    changes = [
        (1, "insert", 1, "a"),
        (2, "update_preimage", 1, "a"),
        (3, "delete", 1, None),
    ]
    source = make_source(spark, tmp_path, "things", *changes)
    sources = SourceRegistry(
        [source, ParquetSource(spark, "broken", str(tmp_path / "absent"))]
    )
    return Exporter(
        sources,
        FileStatusTable(spark, str(tmp_path), EXPORT_STATUS),
        RetryPolicy(attempts=2, pause=0),
    )


@pytest.fixture
def spec(tmp_path):
    return ExportSpec("silver", "things", f"{tmp_path}/out/", "JSON")


def read_published_files(tmp_path) -> dict:
    """Return each file's JSON records, sorted by descending field count since row order is not guaranteed."""
    files = (tmp_path / "out" / "things").iterdir()
    return {
        path.name: sorted(json.loads(path.read_text()), key=len, reverse=True)
        for path in files
    }


@pytest.mark.parametrize(
    "mistake",
    [
        {"table": " "},
        {"location": None},
        {"layer": "Gold"},
        {"output_format": "avro"},
        {"split_by": "id"},
        {"write_mode": "merge"},
        {"single_file": False, "gather": True},
    ],
)
def test_rejects_invalid_export_spec(spec, mistake):
    with pytest.raises(ConfigError):
        replace(spec, **mistake)


@pytest.mark.parametrize(
    ("form", "environment", "expected"),
    [
        ("Weekly_Report", "prod", "weekly_report_2025-03-30_to_2025-04-06_prod"),
        ("{environment}-{table}-{start_date:%Y%m}", "dev", "dev-things-202503"),
        ("weekly_report", None, "things_20250406T070000Z"),
        ("unheard_of", "prod", "things_20250406T070000Z"),
    ],
)
def test_file_name_templates_and_fallback(form, environment, expected):
    fields = {
        "table": "things",
        "run_time": SUNDAY,
        "start_date": date(2025, 3, 30),
        "first_version": 5,
    }
    assert build_file_stem(form, environment=environment, **fields) == expected


def test_incremental_export_is_idempotent(exporter, spec, tmp_path):
    assert exporter.export_new(spec, SUNDAY).rows == 2
    assert exporter.export_new(spec, SUNDAY.replace(hour=8)).path is None
    assert read_published_files(tmp_path) == {
        "things_20250406T070000Z.json": [{"id": 1, "value": "a"}, {"id": 1}]
    }
    assert row_multiset(exporter.status.read()) == row_multiset(
        [("things", "s3", SUNDAY, 3)]
    )


def test_empty_version_range_writes_file_without_updating_status(
    exporter, spec, tmp_path
):
    exporter.export_versions(spec, 2, 2, SUNDAY)
    assert read_published_files(tmp_path) == {"things_20250406T070000Z.json": []}
    assert exporter.status.read().isEmpty()


def test_restart_overwrites_file_from_crashed_run(exporter, spec, tmp_path):
    spec = replace(spec, name_form="from_version")
    with pytest.raises(SimulatedCrash):
        replace(exporter, status=CrashingStatusTable(exporter.status)).export_new(
            spec, SUNDAY, until_version=2
        )
    assert list(read_published_files(tmp_path).values()) == [[{"id": 1, "value": "a"}]]
    exporter.export_new(spec, SUNDAY.replace(hour=8))
    assert list(read_published_files(tmp_path).values()) == [
        [{"id": 1, "value": "a"}, {"id": 1}]
    ]


def test_failed_write_does_not_update_status(exporter, spec, tmp_path):
    (tmp_path / "out").write_text("a file where the folder should be")
    with pytest.raises(RunFailedError):
        exporter.export_group([spec], SUNDAY)
    assert exporter.status.read().isEmpty()


def test_failing_table_is_retried_once_without_blocking_others(exporter, spec, caplog):
    with pytest.raises(RunFailedError, match="1 of 2 tables") as exc_info:
        exporter.export_group([replace(spec, table="broken"), spec], SUNDAY)
    failed, succeeded = exc_info.value.outcomes
    assert isinstance(failed.error, FeedError) and succeeded.rows == 2
    assert caplog.text.count("attempt 1 of 2 failed") == 1
    assert [row.table_name for row in exporter.status.read().collect()] == ["things"]


def test_directory_export_can_keep_change_columns(exporter, spec):
    spec = replace(
        spec, single_file=False, split_by=" _change_type,id, ", keep_change_columns=True
    )
    assert spec.split_by == ["_change_type", "id"]
    exported_df = exporter.read_back(spec, exporter.export_new(spec, SUNDAY).path)
    assert row_multiset(
        exported_df.select("_change_type", "_commit_version")
    ) == row_multiset([("insert", 1), ("delete", 3)])
    assert exporter.status.get("things", "s3").last_processed_version == 3
    assert exporter.export_versions(spec, 2, 2, SUNDAY).rows == 0


def test_gather_writes_one_file_per_partition(exporter, spec, tmp_path):
    spec = replace(spec, single_file=False, split_by=["id"], gather=True)
    result = exporter.export_new(spec, SUNDAY)
    assert len(list((tmp_path / "out").rglob("part-*"))) == 1
    assert (result.rows, row_multiset(exporter.read_back(spec, result.path))) == (
        2,
        row_multiset([(1, "a"), (1, None)]),
    )


@pytest.mark.parametrize("single_file", [True, False], ids=["file", "folder"])
@pytest.mark.parametrize("output_format", FORMATS)
def test_respects_write_mode_when_output_exists(
    exporter, spec, output_format, single_file
):
    spec = replace(spec, output_format=output_format, single_file=single_file)
    initial_rows = row_multiset([(1, "a")])
    all_rows = row_multiset([(1, "a"), (1, None)])
    path = exporter.export_versions(
        replace(spec, write_mode="error"), 1, 1, SUNDAY
    ).path

    def read_state() -> tuple:
        return (
            row_multiset(exporter.read_back(spec, path)),
            exporter.status.get("things", "s3").last_processed_version,
        )

    with pytest.raises(OutputExistsError):
        exporter.export_new(replace(spec, write_mode="error"), SUNDAY)
    assert (
        exporter.export_new(replace(spec, write_mode="ignore"), SUNDAY).outcome
        == "skipped"
    )
    assert read_state() == (initial_rows, 1)
    assert exporter.export_new(replace(spec, write_mode="append"), SUNDAY).rows == 1
    assert read_state() == (all_rows, 3)
    exporter.export_versions(spec, 1, 1, SUNDAY)
    assert read_state() == (initial_rows, 1)


def test_same_named_tables_track_progress_per_layer(spark, tmp_path):
    changes = [(1, "insert", 1, "a"), (2, "insert", 2, "b")]
    bronze_source = make_source(
        spark, tmp_path / "bronze", "things", *changes, layer="bronze"
    )
    sources = SourceRegistry(
        [bronze_source, make_source(spark, tmp_path / "silver", "things", changes[0])]
    )
    status_by_layer = {
        table.layer: FileStatusTable(spark, f"{tmp_path}/{table.layer}", EXPORT_STATUS)
        for table in sources
    }
    specs = [
        ExportSpec(layer, "things", f"{tmp_path}/out/{layer}")
        for layer in status_by_layer
    ]
    assert [
        result.rows
        for result in Exporter(sources, status_by_layer).export_group(specs, SUNDAY)
    ] == [2, 1]
    assert [
        table.get("things", "s3").last_processed_version
        for table in status_by_layer.values()
    ] == [2, 1]
    with pytest.raises(ConfigError, match="status table of its own"):
        Exporter(sources, status_by_layer["silver"]).export_new(specs[0], SUNDAY)
    with pytest.raises(ConfigError, match="share a file"):
        Exporter(sources, status_by_layer).export_group(
            [replace(spec, location="same") for spec in specs], SUNDAY
        )


def test_rejects_duplicate_table_in_export_group(exporter, spec):
    with pytest.raises(ConfigError, match="listed twice"):
        exporter.export_group([spec, replace(spec, output_format="csv")], SUNDAY)


@pytest.mark.parametrize("output_format", FORMATS)
def test_verify_detects_modified_truncated_and_missing_files(
    spark, exporter, spec, output_format
):
    spec = replace(spec, output_format=output_format)
    result = exporter.export_new(spec, SUNDAY)
    assert exporter.verify(spec, result).collect() == [(2, 2, True, None)]
    original_bytes = Path(result.path).read_bytes()

    added = [(1, "a"), (1, None), (1, "a")]
    removed = [(1, "a")]
    altered = [(1, "b"), (1, None)]
    for rows in (added, removed, altered):
        write_file(
            create_small_df(spark, rows, TABLE_SCHEMA), result.path, output_format
        )
        assert exporter.verify(spec, result).collect() == [
            (2, len(rows), False, "rows_differ")
        ]
    for length in (len(original_bytes) - 2, len(original_bytes) // 3, 0):
        Path(result.path).write_bytes(original_bytes[:length])
        assert exporter.verify(spec, result).first()[2:] == (False, "cut_short")
    Path(result.path).unlink()
    assert exporter.verify(spec, result).collect() == [(2, None, False, "missing")]


def test_large_csv_file_is_verified_in_parallel(
    spark, tmp_path, monkeypatch, configure, exporter, spec
):
    monkeypatch.setattr("changeflow.sinks.files._ONE_TASK_BYTES", 0)
    changes = [(1, "insert", key, f"line\nafter {key}") for key in range(300)]
    exporter = replace(
        exporter,
        sources=SourceRegistry(
            [make_source(spark, tmp_path / "large", "things", *changes)]
        ),
    )
    spec = replace(spec, output_format="csv")
    result = exporter.export_new(spec, SUNDAY)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert exporter.read_back(spec, result.path).rdd.getNumPartitions() > 5
    assert exporter.verify(spec, result).first() == (300, 300, True, None)

    # Intentionally corrupt the exported file.
    original_text = Path(result.path).read_text()
    record = '150,"line\nafter 150"\n'
    for replacement, row_count in ((record * 2, 301), ("", 299), (record.upper(), 300)):
        Path(result.path).write_text(original_text.replace(record, replacement))
        assert exporter.verify(spec, result).first() == (
            300,
            row_count,
            False,
            "rows_differ",
        )
    Path(result.path).write_text(
        original_text.replace(record, record.replace('"', "", 1))
    )
    assert exporter.verify(spec, result).first() == (300, None, False, "unreadable")


# Intentionally corrupted JSON arrays that still contain both expected records.
@pytest.mark.parametrize(
    "damaged",
    [
        '[\n{"id":9},\n  {"id":1,"value":"a"},\n  {"id":1}\n]\n',
        '[\n  {"id":1,"value":"a"}\n  {"id":1}\n]\n',
        '[\n  {"id":1,"value":"a"},\n  {"id":1},\n]\n',
        '[\n  {"id":1,"value":"a"},\n]\n[\n  {"id":1}\n]\n',
        '[\n  {"id":1,"value":"a"},{"id":9},\n  {"id":1}\n]\n',
        '[\n  {"id":1,"value":"a"} x},\n  {"id":1}\n]\n',
    ],
)
def test_verify_checks_every_line_of_json_array(exporter, spec, damaged):
    result = exporter.export_new(spec, SUNDAY)
    Path(result.path).write_text(damaged)
    verification = exporter.verify(spec, result).first()
    assert verification.reason and not verification.agrees


def test_export_of_expired_commits_fails_fast_without_writing(
    spark, exporter, spec, tmp_path, caplog
):
    create_small_df(
        spark, [("things", 3, commit_time_at(3), "DELETE")], HISTORY_SCHEMA
    ).write.parquet(str(tmp_path / "history"))
    source = replace(
        exporter.sources.table("things"), history_path=str(tmp_path / "history")
    )
    exporter = replace(exporter, sources=SourceRegistry([source]))
    exporter.status.record(("things", "s3", SUNDAY, 1))
    with pytest.raises(RunFailedError, match="table things .* expired"):
        exporter.export_group([spec], SUNDAY)
    assert not (tmp_path / "out").exists() and "attempt" not in caplog.text
    assert exporter.status.get("things", "s3").last_processed_version == 1
    exporter.status.record(("things", "s3", SUNDAY, 2))
    assert exporter.export_new(spec, SUNDAY).rows == 1


def test_export_logs_versions_missing_from_history(exporter, spec, caplog):
    exporter.status.record(("things", "s3", SUNDAY, -1))
    assert exporter.export_new(spec, SUNDAY).rows == 2
    assert "versions 0 to 0 of things have left its history" in caplog.text


@pytest.mark.parametrize(
    ("codec", "ending", "unpack"),
    [("gzip", "gz", gzip.decompress), ("bzip2", "bz2", bz2.decompress)],
)
def test_compression_is_supported_for_csv_but_not_json_array(
    exporter, spec, codec, ending, unpack
):
    compressed_spec = replace(
        spec, output_format="csv", options={"compression": codec, "sep": ";"}
    )
    result = exporter.export_new(compressed_spec, SUNDAY)
    assert result.path.endswith(f".csv.{ending}")
    header, *records = unpack(Path(result.path).read_bytes()).decode().splitlines()
    assert (header, sorted(records)) == ("id;value", ["1;", "1;a"])
    assert exporter.verify(compressed_spec, result).first().agrees
    with pytest.raises(ConfigError, match="a folder can"):
        exporter.export_versions(
            replace(spec, options={"compression": codec}), 1, 3, SUNDAY
        )
