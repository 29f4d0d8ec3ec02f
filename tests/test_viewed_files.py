"""Test single-file output written through a Hadoop ViewFs mount."""

from uuid import uuid4

import pytest

from changeflow.session import create_small_df
from changeflow.sinks.files import FORMATS, find_framing_error, read_files, write_file
from changeflow.storage import Location
from tests.building import TABLE_SCHEMA, row_multiset
from tests.test_shared_file import ROWS


@pytest.fixture(autouse=True)
def every_file_counts_as_large(monkeypatch):
    monkeypatch.setattr("changeflow.sinks.files._ONE_TASK_BYTES", 0)


@pytest.fixture
def file(spark, configure, tmp_path) -> Location:
    mount_table = f"view{uuid4().hex}"
    configure({f"fs.viewfs.mounttable.{mount_table}.link./lake": tmp_path.as_uri()})
    return Location(spark, f"viewfs://{mount_table}/lake/50% more/out")


def assert_round_trip(
    spark, file: Location, output_format: str, rows: list[tuple]
) -> None:
    write_file(
        create_small_df(spark, rows, TABLE_SCHEMA).repartition(3),
        str(file),
        output_format,
    )
    assert file.parent.names() == [file.name]
    assert find_framing_error(spark, str(file), output_format) is None
    assert row_multiset(
        read_files(spark, [str(file)], output_format, TABLE_SCHEMA)
    ) == row_multiset(rows)


@pytest.mark.parametrize("output_format", FORMATS)
def test_writes_and_overwrites_large_file_in_parallel_on_viewfs(
    spark, file, monkeypatch, output_format
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "coalesce",
        lambda *_: pytest.fail("one task got all rows"),
    )
    assert_round_trip(spark, file, output_format, ROWS * 2)
    assert_round_trip(spark, file, output_format, ROWS)


def test_overwrite_discards_stale_checksum(spark, file):
    assert_round_trip(spark, file.write_text("[]"), "json", ROWS)
