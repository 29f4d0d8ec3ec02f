"""Maintenance jobs for Parquet tables and change logs: merge, compaction, purge and validation."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from changeflow.operators.latest import compact_feed, get_latest_changes
from changeflow.operators.quality import validate_feed
from changeflow.parallel import run_in_parallel
from changeflow.plans.progress import DeliveryProgress
from changeflow.sinks.rewrite import write_merged
from changeflow.sinks.tables import Snapshot, TableStore

VALID_TABLE = "sound"
QUARANTINE_TABLE = "quarantine"


def merge_into(
    store: TableStore,
    table: str,
    feed_df: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    **options
) -> None:
    """Merge a feed into a stored table and publish the result as its next snapshot. See `merge` for options.

    The latest changes are staged first, so the feed is read once and their actual size determines the join strategy.
    """
    manifest = store.manifest()
    with store.write(
        get_latest_changes(feed_df, keys, keep_null_keys=null_safe)
    ) as staged:
        merged = write_merged(
            store,
            manifest[table],
            store.scan(staged),
            keys,
            null_safe=null_safe,
            **options
        )
    store.publish({table: merged}, based_on=manifest)


def compact_log(
    store: TableStore, log_table: str, keys: Sequence[str], cutoff: datetime
) -> None:
    """Compact a stored change log to one change per key up to `cutoff`. A full replay still yields the same table."""
    _rewrite_table(
        store, log_table, lambda feed_df: compact_feed(feed_df, keys, cutoff)
    )


def purge_logs(
    store: TableStore, progress_by_log: Mapping[str, DeliveryProgress]
) -> None:
    """Delete rows that are no longer needed by any destination from the given change logs."""

    def purge_log(log_table: str) -> None:
        _rewrite_table(
            store,
            log_table,
            lambda feed_df: feed_df.filter(progress_by_log[log_table].still_needed()),
        )

    run_in_parallel(
        store.spark, [partial(purge_log, log_table) for log_table in progress_by_log]
    )


def validate_and_publish_feed(
    store: TableStore, feed_df: DataFrame, keys: Sequence[str], history_df: DataFrame
) -> None:
    """Publish valid rows to the `sound` table and invalid rows, with their `reason`, to `quarantine` in one pass."""
    target_table = when(col("reason").isNull(), VALID_TABLE).otherwise(QUARANTINE_TABLE)
    written = store.write(
        validate_feed(feed_df, keys, history_df).withColumn("verdict", target_table),
        split_by="verdict",
    )
    store.publish(
        {
            VALID_TABLE: Snapshot(feed_df.schema, written.only([VALID_TABLE]).folders),
            QUARANTINE_TABLE: written.only([QUARANTINE_TABLE]),
        }
    )


def _rewrite_table(
    store: TableStore, table: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    manifest = store.manifest()
    store.publish(
        {table: store.write(transform(store.scan(manifest[table])))}, based_on=manifest
    )
