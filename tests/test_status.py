from concurrent.futures import ThreadPoolExecutor

import pytest

from changeflow.plans.progress import EXPORT_STATUS
from changeflow.sinks.status import FileStatusTable
from tests.building import commit_time_at, row_multiset


def test_concurrent_status_writes_do_not_lose_updates(spark, tmp_path):
    rows = [(f"table_{i}", "s3", commit_time_at(i), i) for i in range(3)]
    with ThreadPoolExecutor(len(rows)) as pool:
        list(
            pool.map(
                lambda row: FileStatusTable(spark, str(tmp_path), EXPORT_STATUS).record(
                    row
                ),
                rows,
            )
        )
    assert row_multiset(
        FileStatusTable(spark, str(tmp_path), EXPORT_STATUS).read()
    ) == row_multiset(rows)
