"""Test that streaming jobs match their batch operators regardless of batching or arrival order."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_trunc

from changeflow.changes import (
    CHANGE_KINDS,
    has_known_type,
    is_change,
    is_deliverable,
    deduplicate_changes,
    has_change_type,
)
from changeflow.errors import ConfigError
from changeflow.operators.history import build_row_history
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.updates import pair_images
from changeflow.plans.progress import EXPORT_STATUS
from changeflow.session import create_small_df
from changeflow.sinks.status import FileStatusTable
from changeflow.sinks.tables import Partitioning
from changeflow.sources.parquet import ParquetSource, read_parquet_stream
from changeflow.storage import Location
from changeflow.streaming.deliver import ApplyChanges, ExportChanges, VersionProgress
from changeflow.streaming.history import KeepHistory
from changeflow.streaming.landing import LandChanges
from changeflow.streaming.monitor import CountChanges, PublishMovements
from tests.building import (
    FEED_SCHEMA,
    row_multiset,
    make_feed,
    feed_rows,
    random_feed_rows,
)

KEY = ["id"]
ROWS = random_feed_rows(11, 150)


def hourly(feed):
    counts = [count_if(has_change_type(*types)) for types in CHANGE_KINDS.values()]
    hour = date_trunc("hour", "_commit_timestamp")
    return (
        feed.filter(is_change())
        .distinct()
        .groupBy(hour)
        .agg(*counts, F.max("_commit_version"))
    )


def movements(feed):
    transitions_df = pair_images(feed).filter("NOT before.value <=> after.value")
    commit_columns = ["_commit_version", "_commit_timestamp"]
    return transitions_df.selectExpr(
        "_change_id",
        "after.id",
        *commit_columns,
        "before.value AS old",
        "after.value AS new",
    )


JOBS = {
    "apply": (
        partial(ApplyChanges, keys=KEY),
        lambda feed: get_latest_changes(feed, KEY).filter(~has_change_type("delete")),
    ),
    "export": (
        ExportChanges,
        lambda feed: feed.filter(is_deliverable()).select("id", "value"),
    ),
    "land": (
        partial(LandChanges, keys=KEY),
        lambda feed: feed.filter(has_known_type()).dropna(subset=KEY).distinct(),
    ),
    "history": (
        partial(KeepHistory, keys=KEY),
        lambda feed: build_row_history(feed, KEY),
    ),
    "rates": (CountChanges, hourly),
    "movements": (partial(PublishMovements, keys=KEY, watched="value"), movements),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes one input file per batch and runs a job on new files, one per micro-batch."""

    def run_job(job, *batches, schema=FEED_SCHEMA):
        for rows in batches:
            create_small_df(spark, rows, schema).coalesce(1).write.parquet(
                str(tmp_path / "inbox"), mode="append"
            )
        feed = read_parquet_stream(
            spark, str(tmp_path / "inbox"), schema, maxFilesPerTrigger=1
        )
        job.start(feed, availableNow=True).awaitTermination()
        return job

    return run_job


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


def make_failing_step(step=None):
    """Return a stub that calls `step`, if given, and then raises OSError."""

    def crash(*args, **kwargs):
        if step:
            step(*args, **kwargs)
        raise OSError("made to crash")

    return crash


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_crashes_and_replays(
    spark, run, folder, monkeypatch, name
):
    monkeypatch.setattr("changeflow.streaming.history.DAYS_PER_ERA", 1)
    make_job, batch_operator = JOBS[name]
    batches = [ROWS[start::5] for start in range(5)]
    run(make_job(spark, folder), batches.pop())

    # Jobs publish all output by moving files, so inject failures around those moves.
    for crash_point in (
        "before the first move",
        "after the first move",
        "after the whole batch",
    ):
        job = make_job(spark, folder)
        job.prepare = lambda empty_df: None
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to crash"
        ):
            if crash_point == "after the whole batch":
                job.process = make_failing_step(job.process)
            else:
                patch.setattr(
                    Location,
                    "move_to",
                    make_failing_step(
                        Location.move_to if crash_point.startswith("after") else None
                    ),
                )
            run(job, batches.pop())

    job = run(make_job(spark, folder), batches.pop())
    assert (
        row_multiset(job.read())
        == row_multiset(batch_operator(create_small_df(spark, ROWS, FEED_SCHEMA)))
        != {}
    )


@pytest.mark.parametrize("name", ["apply", "export", "land", "history"])
def test_schema_evolution_adds_column_between_runs(spark, run, folder, name):
    make_job, _ = JOBS[name]
    old_row, new_row = feed_rows((1, "insert", 1, "a"), (2, "insert", 2, "b"))
    run(make_job(spark, folder), [old_row])
    job = run(
        make_job(spark, folder),
        [(*new_row, "added")],
        schema=f"{FEED_SCHEMA}, note string",
    )
    assert row_multiset(job.read().select("id", "note")) == row_multiset(
        [(1, None), (2, "added")]
    )


def corrupt_files(folders) -> dict:
    """Overwrite part files with invalid bytes so any read fails, and return their original contents by path."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in Path(folder.removeprefix("file:")).glob("part-*")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"this is not Parquet")
    return original_contents


def test_apply_keeps_one_row_per_active_key_and_skips_unaffected_partitions(
    spark, run, folder
):
    *upsert_rows, delete_row = feed_rows(
        *[(1, "insert", key, "a") for key in (1, 2, 11)],
        (2, "merge", 1, "b"),
        (3, "delete", 2, "a"),
    )
    job = run(
        ApplyChanges(
            spark, folder, KEY, partitioning=Partitioning("tens", "id div 10")
        ),
        upsert_rows[:3],
        upsert_rows[3:],
    )
    original_contents = corrupt_files(
        job.store.manifest()[job.TARGET].only(["target-1"]).folders
    )
    run(job, [delete_row])
    for path, content in original_contents.items():
        path.write_bytes(content)
    raw_target_df = spark.read.parquet(*job.store.manifest()[job.TARGET].folders)
    assert row_multiset(raw_target_df.select("id", "value")) == row_multiset(
        [(1, "b"), (11, "a")]
    )
    assert row_multiset(job.store.read(job.DELETED).select("id")) == row_multiset(
        [(2,)]
    )


def test_rejects_partitioning_on_non_key_columns(spark, run, folder):
    with pytest.raises(ConfigError, match="keys alone"):
        run(
            ApplyChanges(
                spark, folder, KEY, partitioning=Partitioning("shelf", "value")
            ),
            ROWS,
        )


def test_stream_expires_old_snapshots(spark, run, folder, monkeypatch):
    monkeypatch.setattr("changeflow.streaming.job.SNAPSHOTS_KEPT", 2)
    job = run(
        ApplyChanges(spark, folder, KEY),
        *([row] for row in feed_rows(*[(n, "merge", 1, str(n)) for n in range(4)])),
    )
    assert len(job.store.unused_folders()) == 1
    assert row_multiset(job.read().select("value")) == row_multiset([("3",)])


def test_history_skips_partitions_of_old_closed_periods(spark, run, folder):
    rows = feed_rows(*[(version, "merge", 1, "a") for version in (1, 2, 9000, 9001)])
    job = run(KeepHistory(spark, folder, KEY), rows[:3])
    periods_table = job.store.manifest()[job.PERIODS]
    original_contents = corrupt_files(
        periods_table.only([min(periods_table.partitions)]).folders
    )
    run(job, rows[3:])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert row_multiset(job.read()) == row_multiset(
        build_row_history(create_small_df(spark, rows, FEED_SCHEMA), KEY)
    )


def test_ingest_keeps_identical_rows_without_change_ids(spark, tmp_path, folder):
    identical_rows_df = make_feed(
        spark, (1, "insert", 1, "a"), (1, "insert", 1, "a")
    ).drop("_change_id")
    job = LandChanges(spark, folder, KEY)
    for _ in range(2):
        identical_rows_df.write.parquet(str(tmp_path / "inbox"), mode="append")
        job.start(
            ParquetSource(spark, "things", str(tmp_path / "inbox")).stream(),
            availableNow=True,
        ).awaitTermination()
    assert (
        deduplicate_changes(
            ParquetSource(spark, "things", f"{folder}/log").feed()
        ).count()
        == 4
    )


def test_late_change_does_not_restore_deleted_row_or_rewind_status(
    spark, tmp_path, run, folder
):
    insert_row, delete_row, null_key_row = feed_rows(
        (1, "insert", 1, "a"), (2, "delete", 1, "a"), (3, "insert", None, "b")
    )
    status = FileStatusTable(spark, str(tmp_path), EXPORT_STATUS)
    job = run(
        ApplyChanges(spark, folder, KEY, VersionProgress(status, "things")),
        [delete_row],
        [null_key_row],
        [insert_row],
    )
    assert job.read().isEmpty()
    assert status.get("things", "s3").last_processed_version == 3


def test_export_folder_is_readable_without_spark(spark, run, folder):
    job = run(ExportChanges(spark, folder), ROWS[::2], ROWS[1::2])
    arrow_table = pq.read_table(f"{folder}/export", columns=["id", "value"])
    assert (
        row_multiset(tuple(row.values()) for row in arrow_table.to_pylist())
        == row_multiset(job.read())
        != {}
    )


def test_ingest_quarantines_invalid_rows_and_supports_version_pruning(
    spark, tmp_path, run, folder
):
    job = run(LandChanges(spark, folder, KEY), ROWS[::2], ROWS[1::2])
    source = ParquetSource(spark, "things", f"{folder}/log")
    assert row_multiset(source.feed()) == row_multiset(job.read())
    rejected_rows = [row for row in ROWS if row[1] is None or row[3] in (None, "other")]
    assert row_multiset(job.quarantine.read().drop("reason")) == row_multiset(
        rejected_rows
    )

    expected_rows = row_multiset(
        job.read().filter(is_deliverable() & col("_commit_version").between(150, 250))
    )
    # Corrupt the partitions outside the version range to verify that they are never read.
    for path in tmp_path.glob("output/log/versions_from=[03]*/part-*"):
        path.write_bytes(b"this is not Parquet")
    assert row_multiset(source.changes_by_version(150, 250)) == expected_rows != {}


def test_buffers_only_unpaired_update_images(spark, run, folder):
    update = [(1, "update_preimage", 1, "a"), (1, "update_postimage", 1, "b")]
    *paired_images, preimage, postimage = feed_rows(*update, *update)
    job = run(
        PublishMovements(spark, folder, KEY, "value"), [*paired_images, postimage]
    )
    assert row_multiset(job.read().select("_change_id")) == row_multiset([(1,)])
    assert row_multiset(
        job.store.read(job.WAITING).select("_change_id")
    ) == row_multiset([(3,)])
    assert row_multiset(
        run(job, [preimage, *paired_images]).read().select("_change_id")
    ) == row_multiset([(1,), (3,)])
    assert run(job, [postimage]).store.read(job.WAITING).isEmpty()
