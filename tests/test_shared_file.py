"""Tests for writing a single CSV or JSON file from multiple tasks in parallel."""

import json
from pathlib import Path

import pytest
from pyspark import RDD, TaskContext

from changeflow.session import create_small_df
from changeflow.sinks import files
from changeflow.sinks.files import find_framing_error, read_files, write_file
from changeflow.storage import Location
from tests.building import TABLE_SCHEMA, row_multiset
from tests.test_files import EDGE_CASE_STRINGS

ROWS = [*enumerate(EDGE_CASE_STRINGS), (None, None), (None, None)]


@pytest.fixture(autouse=True)
def every_file_counts_as_large(monkeypatch):
    monkeypatch.setattr(files, "_ONE_TASK_BYTES", 0, raising=False)


@pytest.fixture
def funnels(spark, monkeypatch) -> list[int]:
    """Record the partition count passed to each DataFrame.coalesce call."""
    df_class = type(spark.range(0))
    partition_counts = []
    original_coalesce = df_class.coalesce
    monkeypatch.setattr(
        df_class,
        "coalesce",
        lambda df, num_partitions: partition_counts.append(num_partitions)
        or original_coalesce(df, num_partitions),
    )
    return partition_counts


def assert_round_trip(spark, path: Path, output_format: str) -> None:
    write_file(
        create_small_df(spark, ROWS, TABLE_SCHEMA).repartition(5),
        str(path),
        output_format,
    )
    assert list(path.parent.iterdir()) == [path]
    assert find_framing_error(spark, str(path), output_format) is None
    assert row_multiset(
        read_files(spark, [str(path)], output_format, TABLE_SCHEMA)
    ) == row_multiset(ROWS)


@pytest.mark.parametrize("output_format", ["json", "csv"])
def test_large_file_is_written_without_coalesce(
    spark, tmp_path, funnels, output_format
):
    assert_round_trip(
        spark, tmp_path / "50% more" / f"out.{output_format}", output_format
    )
    assert not funnels


def test_large_and_empty_partitions_are_concatenated_correctly(
    spark, tmp_path, monkeypatch, funnels
):
    monkeypatch.setattr("changeflow.sinks.shared_file._BYTES_PER_CHECK", 1000)
    df = spark.range(0, 50_000, 1, 5).filter("id div 10000 in (1, 3)")
    expected_ids = [*range(10_000, 20_000), *range(30_000, 40_000)]
    write_file(df, str(tmp_path / "json"), "json")
    write_file(df.toDF("é"), str(tmp_path / "csv"), "csv", {"lineSep": "\r\n"})
    assert not funnels
    assert (tmp_path / "json").read_text() == "[\n" + ",\n".join(
        f'  {{"id":{key}}}' for key in expected_ids
    ) + "\n]\n"
    assert (tmp_path / "csv").read_bytes() == "".join(
        f"{line}\r\n" for line in ["é", *expected_ids]
    ).encode()


def test_retried_tasks_write_rows_exactly_once(spark, tmp_path, monkeypatch, funnels):
    retry_count = spark.sparkContext.accumulator(0)
    original_collect = RDD.collect

    def fail_once(result):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        retry_count.add(1)
        return result

    monkeypatch.setattr(
        RDD, "collect", lambda rdd: original_collect(rdd.map(fail_once))
    )
    write_file(spark.range(0, 30, 1, 3), str(tmp_path / "out"), "json")
    assert json.loads((tmp_path / "out").read_text()) == [
        {"id": key} for key in range(30)
    ]
    assert retry_count.value > 0 and not funnels


def test_falls_back_to_single_task_when_mount_loses_writes(
    spark, tmp_path, monkeypatch, funnels
):
    original_collect = RDD.collect

    def collect_and_corrupt_file(rdd):
        results = original_collect(rdd)
        for file in tmp_path.glob("*/shared"):
            # Simulate lost writes by zeroing the last 100 bytes.
            file.write_bytes(file.read_bytes()[:-100] + bytes(100))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_corrupt_file)
    assert_round_trip(spark, tmp_path / "out.json", "json")
    assert funnels == [1]


def test_falls_back_to_single_task_when_mount_is_inaccessible(
    spark, tmp_path, monkeypatch, funnels
):
    monkeypatch.setattr(Location, "mounted_path", lambda _: str(tmp_path / "absent"))
    assert_round_trip(spark, tmp_path / "out.csv", "csv")
    assert funnels == [1]
