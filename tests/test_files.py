import itertools
import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error, when

from changeflow.session import create_small_df
from changeflow.sinks.files import (
    FORMATS,
    read_files,
    read_folder,
    write_file,
    write_folder,
)
from changeflow.storage import Location
from tests.building import TABLE_SCHEMA, row_multiset

# Synthetic data: every string of up to three characters drawn from those that can break escaping or parsing.
EDGE_CASE_STRINGS = [
    None,
    *(
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('a\\",\n\r #😀', repeat=length)
    ),
]
SCHEMA = "first string, rate double, amount decimal(10,2), day date, seen timestamp, last string"
OTHER_VALUES = [
    (
        math.nan,
        Decimal("-0.50"),
        date(1900, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 1, UTC),
    ),
    (-math.inf, None, None, None),
    (
        1e-300,
        Decimal("99999999.99"),
        date(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999, UTC),
    ),
]


@pytest.fixture(params=["streamed", "linked"])
def either_store(request, monkeypatch):
    """Run the test with and without simulated block-linking support on the local filesystem."""
    monkeypatch.setattr(
        Location, "can_link_blocks", lambda _: request.param == "linked"
    )


@pytest.mark.parametrize("output_format", FORMATS)
@pytest.mark.parametrize("texts", [EDGE_CASE_STRINGS, []], ids=["awkward", "empty"])
def test_single_file_from_multiple_partitions_round_trips(
    spark, tmp_path, either_store, output_format, texts
):
    rows = [
        (text, *other_values, text)
        for text, other_values in zip(texts, itertools.cycle(OTHER_VALUES))
    ]
    rows += [(None,) * 6] if rows else []
    path = tmp_path / f"out.{output_format}"
    write_file(
        create_small_df(spark, rows, SCHEMA).repartition(5), str(path), output_format
    )
    assert list(tmp_path.iterdir()) == [path]
    assert row_multiset(
        read_files(spark, [str(path)], output_format, SCHEMA)
    ) == row_multiset(rows)


def test_output_files_are_compatible_with_external_readers(
    spark, tmp_path, either_store, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    df = create_small_df(
        spark, [(1, None), (2, ""), (3, 'a "b"')], TABLE_SCHEMA
    ).repartitionByRange(3, "id")
    for output_format in FORMATS:
        write_file(df, str(tmp_path / output_format), output_format)
    write_file(df.limit(0), str(tmp_path / "empty"), "json")

    header, *records, trailing_line = (tmp_path / "csv").read_text().split("\n")
    assert (header, sorted(records), trailing_line) == (
        "id,value",
        ["1,", '2,""', '3,"a \\"b\\""'],
        "",
    )
    first_line, *records, last_line = (tmp_path / "json").read_text().splitlines()
    assert (first_line, last_line) == ("[", "]")
    assert sorted(line.rstrip(",") for line in records)[:2] == [
        '  {"id":1}',
        '  {"id":2,"value":""}',
    ]
    assert {"id": 3, "value": 'a "b"'} in json.loads((tmp_path / "json").read_text())
    assert (tmp_path / "empty").read_text() == "[]"
    assert sorted(pq.read_table(tmp_path / "parquet")["id"].to_pylist()) == [1, 2, 3]
    assert (
        pq.read_metadata(tmp_path / "parquet").row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_file_is_overwritten_only_on_success(spark, tmp_path):
    path = tmp_path / "out.json"
    df = spark.range(0, 4, 1, 4)
    write_file(df.limit(1), str(path), "json")
    with pytest.raises(Exception, match="made to fail"):
        write_file(
            df.select(when(df.id == 3, raise_error("made to fail")).otherwise(1)),
            str(path),
            "json",
        )
    assert json.loads(path.read_text()) == [{"id": 0}]
    write_file(df, str(path), "json")
    assert len(json.loads(path.read_text())) == 4


@pytest.mark.parametrize("output_format", FORMATS)
def test_folder_export_overwrites_previous_export(spark, tmp_path, output_format):
    schema = "region string, id bigint, code string"
    first_rows = [("gone", 0, "x")]
    second_rows = [("n/a", 1, "007"), ("N/A ", 2, "7"), (None, 3, "a=b")]
    for rows in ([], first_rows, second_rows):
        write_folder(
            create_small_df(spark, rows, schema),
            f"{tmp_path}/out",
            output_format,
            split_by=["region", "code"],
        )
        assert row_multiset(
            read_folder(spark, f"{tmp_path}/out", output_format, schema)
        ) == row_multiset(rows)


@pytest.mark.parametrize("output_format", ["parquet", "json"])
def test_readers_see_only_last_successful_folder_export(spark, tmp_path, output_format):
    path = str(tmp_path / "out")
    df = spark.range(0, 4, 1, 4).withColumn("shelf", lit("a"))
    assert write_folder(df, path, output_format, ["shelf"]) is None
    previous_export_path = write_folder(
        df.filter("id > 1"), path, output_format, ["shelf"]
    )
    failing_df = df.withColumn(
        "id", when(df.id == 3, raise_error("made to fail")).otherwise(9)
    )
    with pytest.raises(Exception, match="made to fail"):
        write_folder(failing_df, path, output_format, ["shelf"])

    assert row_multiset(spark.read.format(output_format).load(path)) == row_multiset(
        [(2, "a"), (3, "a")]
    )
    assert sorted(
        ds.dataset(path, format=output_format, partitioning="hive")
        .to_table()["id"]
        .to_pylist()
    ) == [2, 3]
    assert (tmp_path / "out" / "shelf=a").is_dir()
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "out",
        previous_export_path.rpartition("/")[2],
    }


def test_csv_supports_custom_encoding_and_line_separator(spark, tmp_path):
    df = create_small_df(spark, [(1, "é"), (1, "é")], TABLE_SCHEMA)
    write_file(df, str(tmp_path / "latin"), "csv", {"encoding": "ISO-8859-1"})
    write_file(df, str(tmp_path / "bare"), "csv", {"lineSep": "\r\n", "header": False})
    assert (tmp_path / "latin").read_bytes() == "id,value\n1,é\n1,é\n".encode("latin-1")
    assert (tmp_path / "bare").read_bytes() == "1,é\r\n1,é\r\n".encode()
