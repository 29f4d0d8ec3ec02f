"""Tests for writing a single Parquet file from multiple tasks in parallel."""

import duckdb
import pyarrow.parquet as pq
import pytest

from changeflow.sinks import files
from changeflow.sinks.files import find_framing_error, read_files, write_file
from changeflow.storage import Location

OPTIONS = {"parquet.block.size": 20_000, "parquet.page.row.count.limit": 200}
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": True,
    "parquet.bloom.filter.expected.ndv#id": 1000,
}


@pytest.fixture(autouse=True)
def every_file_counts_as_large(monkeypatch):
    monkeypatch.setattr(files, "_ONE_TASK_BYTES", 0)


@pytest.fixture
def rows(spark):
    """Return a DataFrame with five partitions, of which the first and third are empty."""
    ids_df = spark.range(0, 10_000, 1, 5).filter("id div 2000 in (1, 3, 4)")
    return ids_df.selectExpr(
        "id",
        "nullif(string(id % 3), '0') kind",
        "array(named_struct('code', md5(string(id)))) tags",
    )


def test_large_file_is_written_in_parallel_and_readable_across_engines(
    spark, tmp_path, monkeypatch, configure, rows
):
    path = tmp_path / "50% more" / "out.parquet"
    monkeypatch.setattr(
        type(rows), "coalesce", lambda *_: pytest.fail("the rows went through one task")
    )
    write_file(rows, str(path), "parquet", OPTIONS | BLOOM_FILTER_OPTIONS)
    assert list(path.parent.iterdir()) == [path]
    assert find_framing_error(spark, str(path), "parquet") is None

    expected = [row.asDict(recursive=True) for row in rows.collect()]
    assert pq.read_table(path).to_pylist() == expected
    assert duckdb.read_parquet(str(path)).fetchall() == [
        tuple(row.values()) for row in expected
    ]
    footer = pq.read_metadata(path)
    last_id_chunk = footer.row_group(footer.num_row_groups - 1).column(0)
    assert footer.num_rows == 6000 and footer.num_row_groups > 3
    assert (
        last_id_chunk.has_offset_index
        and last_id_chunk.has_column_index
        and last_id_chunk.statistics.max == 9999
    )

    # Input splits and predicate pushdown rely on correct row group, page index and Bloom filter offsets.
    configure({"spark.sql.files.maxPartitionBytes": "30k"})
    actual_df = read_files(spark, [str(path)], "parquet", rows.schema)
    for predicate in ("true", "id = 9321", "id between 6450 and 6700", "kind = '2'"):
        assert (
            sorted(actual_df.filter(predicate).collect())
            == rows.filter(predicate).collect()
        )


def test_empty_partitions_produce_readable_file(tmp_path, rows):
    write_file(rows.filter("id < 0"), str(tmp_path / "out"), "parquet")
    assert pq.read_table(tmp_path / "out").shape == (0, 3)


def test_writes_complete_file_when_tasks_cannot_access_mount(
    tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(Location, "mounted_path", lambda _: str(tmp_path / "absent"))
    write_file(rows, str(tmp_path / "out"), "parquet")
    assert sorted(pq.read_table(tmp_path / "out")["id"].to_pylist()) == [
        row.id for row in rows.collect()
    ]
