"""Tests that a change log derived from full snapshots behaves like a regular change feed."""

import pytest

from changeflow.errors import ConfigError
from changeflow.jobs.replicate import Replicator, WorkItem
from changeflow.jobs.snapshots import SnapshotLog
from changeflow.operators.updates import pair_images
from changeflow.plans.progress import SYNC_STATUS
from changeflow.session import create_small_df
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.status import FileStatusTable
from changeflow.sinks.tables import TableStore
from tests.building import TABLE_SCHEMA, commit_time_at, row_multiset

SNAPSHOTS = [
    [(1, "a"), (2, "b"), (3, "c")],
    [(1, "a"), (2, None), (4, "d")],
    [(2, "x"), (3, "back"), (4, "d")],
]


@pytest.fixture
def derived(spark, tmp_path):
    return SnapshotLog(spark, str(tmp_path / "derived"), "things", ["id"])


def test_replaying_log_on_first_snapshot_produces_last_snapshot(
    spark, tmp_path, derived
):
    first_df, second_df, third_df = (
        create_small_df(spark, rows, TABLE_SCHEMA) for rows in SNAPSHOTS
    )
    for old_df, new_df, version in [
        (first_df, second_df, 1),
        (second_df, third_df, 2),
        (first_df, second_df, 1),
    ]:
        derived.take_differences(old_df, new_df, version, commit_time_at(version))
    source = derived.source()
    assert row_multiset(
        source.feed().groupBy("_commit_version").count()
    ) == row_multiset([(1, 4), (2, 4)])
    assert source.feed().select("_change_id").distinct().count() == 8
    assert row_multiset(
        pair_images(source.ordered_feed()).selectExpr(
            "before.value AS old", "after.value"
        )
    ) == row_multiset([("b", None), (None, "x")])

    store = TableStore(spark, str(tmp_path / "targets"))
    status_table = FileStatusTable(spark, str(tmp_path), SYNC_STATUS)
    store.save("things", first_df)
    Replicator(ParquetDestination(store), status_table).sync([WorkItem(source, ["id"])])
    assert row_multiset(store.read("things")) == row_multiset(third_df)


def test_quarantined_key_keeps_previous_state_and_unchanged_snapshot_creates_empty_commit(
    spark, derived
):
    dirty_df = create_small_df(
        spark, [(1, "a"), (2, "x"), (2, "y"), (3, "c"), (None, "z")], TABLE_SCHEMA
    )
    derived.take_copy(
        create_small_df(spark, SNAPSHOTS[0], TABLE_SCHEMA), 1, commit_time_at(1)
    )
    derived.take_copy(dirty_df, 5, commit_time_at(5))
    assert row_multiset(derived.source().feed().select("id", "value")) == row_multiset(
        SNAPSHOTS[0]
    )
    assert row_multiset(
        derived.quarantine.read().select("value", "_commit_version")
    ) == row_multiset([("x", 5), ("y", 5), ("z", 5)])
    assert derived.source().last_commit_time() == commit_time_at(5)
    with pytest.raises(ConfigError, match="older"):
        derived.take_copy(dirty_df, 3, commit_time_at(3))


def test_retrying_interrupted_commit_does_not_duplicate_rows(
    spark, derived, monkeypatch
):
    snapshot_df = create_small_df(spark, SNAPSHOTS[0], TABLE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(derived.history, "add", lambda *_: 1 / 0)
        derived.take_copy(snapshot_df, 1, commit_time_at(1))
    assert derived.source().last_commit_time() is None
    derived.take_copy(snapshot_df, 1, commit_time_at(1))
    assert row_multiset(derived.source().feed().select("id", "value")) == row_multiset(
        snapshot_df
    )
