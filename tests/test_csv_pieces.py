"""Tests for reading a single CSV file in parallel across multiple tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from changeflow.session import create_small_df
from changeflow.sinks import files
from changeflow.sinks.files import read_files, write_file
from tests.building import TABLE_SCHEMA, row_multiset
from tests.test_files import EDGE_CASE_STRINGS

TEXT_SCHEMA = "first string, last string"


@pytest.fixture(autouse=True)
def small_splits(monkeypatch, configure):
    monkeypatch.setattr(files, "_ONE_TASK_BYTES", 500)
    configure({"spark.sql.files.maxPartitionBytes": "500"})


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"lineSep": "\r\n", "header": False},
        {"escape": '"', "sep": ";"},
        {"quote": "'", "quoteAll": True},
    ],
    ids=["default", "bare", "doubled", "all_quoted"],
)
def test_parallel_read_matches_single_task_read(
    spark, tmp_path, monkeypatch, configure, options
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    path = str(tmp_path / "out.csv")
    rows = [
        *zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS), strict=True),
        *[(None, None)] * 2,
    ]
    write_file(create_small_df(spark, rows, TEXT_SCHEMA), path, "csv", options)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.maxRecordsPerFile": "1",
        }
    )
    parallel_df = read_files(spark, [path], "csv", TEXT_SCHEMA, options)
    assert (
        max(
            count
            for _, count in parallel_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(rows) / 5
    )
    monkeypatch.setattr(files, "_ONE_TASK_BYTES", 1 << 20)
    assert row_multiset(parallel_df) == row_multiset(
        read_files(spark, [path], "csv", TEXT_SCHEMA, options)
    )


def test_reads_values_spanning_splits_and_mixed_file_sizes(spark, tmp_path):
    large_rows = [
        (1, "2,looks like a record\n" * 100),
        (3, "x" * 2000 + "\n"),
        (4, "\n" * 1500),
        (5, "end"),
    ]
    paths = [str(tmp_path / "large.csv"), str(tmp_path / "small.csv")]
    for path, rows in zip(paths, (large_rows, large_rows[-1:]), strict=True):
        write_file(create_small_df(spark, rows, TABLE_SCHEMA), path, "csv")
    assert row_multiset(read_files(spark, paths, "csv", TABLE_SCHEMA)) == row_multiset(
        [*large_rows, large_rows[-1]]
    )


@pytest.mark.parametrize(
    ("header", "record"),
    [("id,other", "2,b"), ("id,value", "two,b"), ("id,value", "2,b,c")],
)
def test_read_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, header, record
):
    # The file is intentionally malformed.
    (tmp_path / "out.csv").write_text("\n".join([header, *["1,a"] * 300, record, ""]))
    with pytest.raises(Exception, match="header does not conform|MALFORMED"):
        read_files(spark, [str(tmp_path / "out.csv")], "csv", TABLE_SCHEMA).collect()


def test_read_succeeds_on_cluster_without_scratch_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("changeflow.session.is_local", lambda _: False)
    monkeypatch.setattr("changeflow.session._configured_root", lambda _: None)
    (tmp_path / "out.csv").write_text("id,value\n" + "1,a\n" * 300)
    assert row_multiset(
        read_files(spark, [str(tmp_path / "out.csv")], "csv", TABLE_SCHEMA)
    ) == row_multiset([(1, "a")] * 300)
