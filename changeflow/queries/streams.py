"""Streaming jobs run on a replayed change feed: process two batches, stop, then restart and process the rest."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from changeflow.changes import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    has_change_type,
)
from changeflow.parallel import run_in_parallel
from changeflow.plans.progress import DATABASE_DESTINATION, EXPORT_STATUS
from changeflow.queries.lake import (
    TABLE_KEYS,
    Lake,
    partition_by_id_range,
    union_table_reports,
    stored_value,
)
from changeflow.session import new_work_folder
from changeflow.streaming.deliver import ApplyChanges, ExportChanges, VersionProgress
from changeflow.streaming.history import KeepHistory
from changeflow.streaming.job import StreamJob
from changeflow.streaming.landing import LandChanges
from changeflow.streaming.monitor import CountChanges, PublishMovements
from changeflow.streaming.replay import FeedReplay

DELIVERIES = 3

Job = TypeVar("Job", bound=StreamJob)


def stream_incremental_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account change stream to a target and return its non-deleted rows."""
    job = _replay(
        Lake(spark, data_dir),
        "accounts",
        ApplyChanges,
        keys=TABLE_KEYS["accounts"],
        partitioning=partition_by_id_range("accounts"),
    )
    return job.read().drop(CHANGE_TYPE, COMMIT_VERSION)


def stream_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the coverage change stream, tracking progress in the status table, and return all exported rows."""
    lake = Lake(spark, data_dir)
    progress = VersionProgress(
        lake.new_status(EXPORT_STATUS, seeded=False), "coverages"
    )
    return _replay(lake, "coverages", ExportChanges, progress=progress).read()


def stream_land_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the at-least-once payment stream and return the validated, deduplicated change log."""
    job = _replay(
        Lake(spark, data_dir), "payments", LandChanges, keys=TABLE_KEYS["payments"]
    )
    return job.read().drop("line_items", "extras")


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account inserts, updates and deletes per hour of commit time."""
    return _replay(Lake(spark, data_dir), "accounts", CountChanges).read()


def stream_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each coverage's tier and premium, correcting for late-arriving changes."""
    job = _replay(
        Lake(spark, data_dir),
        "coverages",
        KeepHistory,
        keys=TABLE_KEYS["coverages"],
        partitioning=partition_by_id_range("coverages"),
    )
    return job.read().select(
        CHANGE_ID, *TABLE_KEYS["coverages"], "tier", "premium", "valid_from", "valid_to"
    )


def stream_pair_update_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair update preimages and postimages to emit one event per account balance change."""
    job = _replay(
        Lake(spark, data_dir),
        "accounts",
        PublishMovements,
        keys=TABLE_KEYS["accounts"],
        watched="balance",
    )
    return job.read().drop(COMMIT_VERSION)


def stream_sync_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync three targets concurrently, stopping and restarting the coverages stream while the others keep running."""
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "streams")
    status = lake.new_status(EXPORT_STATUS, seeded=False)
    replay_factories = [
        partial(FeedReplay, lake.feed(table), f"{folder}/{table}/feed", DELIVERIES)
        for table in TABLE_KEYS
    ]
    replays = dict(
        zip(TABLE_KEYS, run_in_parallel(spark, replay_factories), strict=True)
    )

    def build_job(table: str) -> ApplyChanges:
        progress = VersionProgress(status, table, DATABASE_DESTINATION)
        return ApplyChanges(
            spark,
            f"{folder}/{table}/target",
            TABLE_KEYS[table],
            progress,
            partition_by_id_range(table),
        )

    def run_stream(table: str) -> AbstractContextManager[StreamingQuery]:
        return _running(build_job(table), replays[table])

    def process_next_batch(*streams: StreamingQuery) -> None:
        for replay in replays.values():
            replay.deliver_next()
        for stream in streams:
            stream.processAllAvailable()

    with run_stream("accounts") as accounts, run_stream("payments") as payments:
        with run_stream("coverages") as coverages:
            process_next_batch(accounts, coverages, payments)
        for _ in range(DELIVERIES - 2):
            process_next_batch(accounts, payments)
        with run_stream("coverages") as coverages:
            process_next_batch(accounts, coverages, payments)

    def build_report(table: str) -> DataFrame:
        return (
            build_job(table)
            .latest()
            .agg(
                count_if(~has_change_type(DELETE)).alias("live_rows"),
                count_if(has_change_type(DELETE)).alias("deleted_keys"),
                stored_value(
                    status, table, DATABASE_DESTINATION, "last_processed_version"
                ).alias("stored_version"),
            )
        )

    return union_table_reports(build_report)


def _replay(lake: Lake, table: str, job_class: type[Job], **job_kwargs) -> Job:
    """Run a job on a table's replayed feed. The restart uses a new instance, so it relies only on persisted state."""
    folder = new_work_folder(lake.spark, "streams")
    replay = FeedReplay(lake.feed(table), f"{folder}/feed", DELIVERIES)
    for num_batches in (DELIVERIES - 1, 1):
        job = job_class(lake.spark, f"{folder}/output", **job_kwargs)
        with _running(job, replay) as stream:
            for _ in range(num_batches):
                replay.deliver_next()
                stream.processAllAvailable()
    return job


@contextmanager
def _running(job: StreamJob, replay: FeedReplay) -> Iterator[StreamingQuery]:
    stream = job.start(replay.stream())
    try:
        yield stream
    finally:
        stream.stop()
