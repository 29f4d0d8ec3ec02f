"""Tests that exported data and row counts stay correct when each task fails once near completion and is retried."""

from dataclasses import dataclass

import pytest
from pyspark import TaskContext
from pyspark.accumulators import Accumulator

from changeflow.jobs.export import Exporter, ExportSpec
from changeflow.plans.progress import EXPORT_STATUS
from changeflow.sinks.files import FORMATS
from changeflow.sinks.status import FileStatusTable
from changeflow.sources.parquet import ParquetSource
from changeflow.sources.table import SourceRegistry
from tests.building import commit_time_at, row_multiset, make_source

ROWS = [(key, str(key)) for key in range(200)]


@dataclass(eq=False)
class FlakySource(ParquetSource):
    """A source whose read tasks fail on their first attempt, after yielding all their rows."""

    reruns: Accumulator | None = None

    def feed(self):
        feed_df, retry_count = super().feed(), self.reruns

        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made to fail")
            retry_count.add(1)

        return feed_df.mapInArrow(fail_once, feed_df.schema)

    def changes_by_version(self, start_version, end_version):
        return self.feed()


@pytest.fixture
def source(spark, tmp_path):
    base_source = make_source(
        spark, tmp_path, "things", *[(1, "insert", *row) for row in ROWS]
    )
    flaky_source = FlakySource(
        spark,
        base_source.name,
        base_source.feed_path,
        reruns=spark.sparkContext.accumulator(0),
    )
    yield flaky_source
    assert flaky_source.reruns.value > 0


@pytest.mark.parametrize("output_format", FORMATS)
def test_export_writes_and_counts_rows_exactly_once(
    spark, tmp_path, source, output_format
):
    exporter = Exporter(
        SourceRegistry([source]), FileStatusTable(spark, str(tmp_path), EXPORT_STATUS)
    )
    spec = ExportSpec("silver", "things", f"{tmp_path}/out", output_format)
    result = exporter.export_versions(spec, 1, 1, commit_time_at(2))
    assert (result.rows, row_multiset(exporter.read_back(spec, result.path))) == (
        len(ROWS),
        row_multiset(ROWS),
    )
