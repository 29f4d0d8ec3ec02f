"""Streaming jobs that monitor change rates and column value transitions."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, zeroifnull

from changeflow.changes import (
    CHANGE_COLUMNS,
    CHANGE_ID,
    CHANGE_KINDS,
    COMMIT_TIME,
    COMMIT_VERSION,
    POST_IMAGE,
    PRE_IMAGE,
    has_log_order,
    is_change,
    deduplicate_changes,
    has_change_type,
    version_partition,
)
from changeflow.errors import ConfigError
from changeflow.functions.columns import columns
from changeflow.functions.times import utc_hour
from changeflow.operators.bitmaps import (
    ID_BLOCK,
    change_bitmap_columns,
    id_bit,
    id_block,
    bitmap_union_aggs,
)
from changeflow.operators.updates import find_unpaired_images, pair_images, update_id
from changeflow.parallel import run_in_parallel
from changeflow.sinks.folders import ChangeLog, get_version_range_starts
from changeflow.sinks.rewrite import get_partition_values
from changeflow.sinks.tables import Manifest, Partitioning, Snapshot
from changeflow.streaming.job import TableJob

HOUR = "hour_start"

_WEEKLY_PARTITIONING = Partitioning("week", f"unix_seconds({HOUR}) div (7 * 86400)")
_BITMAP_KEY = [COMMIT_VERSION, ID_BLOCK]


class CountChanges(TableJob):
    """Counts distinct inserts, updates and deletes per UTC hour of commit time.

    Deduplication state is stored as bitmaps with one bit per change, partitioned by week. Each batch reads and
    rewrites only the affected weeks.
    """

    SEEN = "seen"
    RATES = "rates"

    def read(self) -> DataFrame:
        return self.store.read(self.RATES)

    def select(self, feed_df: DataFrame) -> DataFrame:
        hour = utc_hour(col(COMMIT_TIME))
        version = col(COMMIT_VERSION)
        return feed_df.filter(is_change()).select(
            hour.alias(HOUR), *change_bitmap_columns(), version.alias("last_version")
        )

    def empty_tables(self, empty_df: DataFrame) -> Mapping[str, DataFrame]:
        return {self.SEEN: empty_df, self.RATES: empty_df.drop(ID_BLOCK)}

    def next_tables(
        self, batch_df: DataFrame, manifest: Manifest
    ) -> Mapping[str, Snapshot]:
        weeks = get_partition_values(batch_df, _WEEKLY_PARTITIONING)
        existing_df = self.store.scan(manifest[self.SEEN].only(weeks))
        seen = self.write_partitions(
            _merge_bitmaps(batch_df.unionByName(existing_df)),
            _WEEKLY_PARTITIONING.label(),
        )
        count_aggs = [F.sum(bit_count(kind)).alias(kind) for kind in CHANGE_KINDS]
        rates = self.write_partitions(
            self.store.scan(seen).groupBy(HOUR).agg(*count_aggs, _max_last_version()),
            _WEEKLY_PARTITIONING.label(),
        )
        return {
            name: snapshot.over(manifest[name], weeks)
            for name, snapshot in ((self.SEEN, seen), (self.RATES, rates))
        }


class PublishMovements(TableJob):
    """Appends a row to the `events` subfolder for each update that changes the `watched` column.

    The `waiting` table buffers unpaired pre- and post-images. The `paired` table stores one bit per completed update
    to filter out late duplicates. Each batch reads and rewrites only the affected version ranges of both tables.
    """

    WAITING = "waiting"
    PAIRED = "paired"

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], watched: str
    ):
        super().__init__(spark, folder)
        self.keys = keys
        self.watched = watched
        self.events = ChangeLog(spark, f"{folder}/events")

    def read(self) -> DataFrame:
        return self.events.read()

    def select(self, feed_df: DataFrame) -> DataFrame:
        if not has_log_order(feed_df):
            raise ConfigError(
                "update images cannot be paired in a feed whose commits have no order"
            )
        required_columns = dict.fromkeys([*self.keys, self.watched])
        return feed_df.filter(has_change_type(PRE_IMAGE, POST_IMAGE)).select(
            *CHANGE_COLUMNS, *columns(required_columns)
        )

    def prepare(self, empty_df: DataFrame) -> None:
        self.events.declare(self._movements(empty_df).schema)
        super().prepare(empty_df)

    def empty_tables(self, empty_df: DataFrame) -> Mapping[str, DataFrame]:
        return {self.WAITING: empty_df, self.PAIRED: _build_update_bitmaps(empty_df)}

    def next_tables(
        self, batch_df: DataFrame, manifest: Manifest
    ) -> Mapping[str, Snapshot]:
        version_ranges = list(map(str, get_version_range_starts(batch_df)))
        waiting_df, paired_df = (
            self.store.scan(manifest[name].only(version_ranges))
            for name in (self.WAITING, self.PAIRED)
        )
        incoming_df = (
            deduplicate_changes(batch_df)
            .withColumn(ID_BLOCK, id_block(update_id()))
            .join(paired_df, _BITMAP_KEY, "left")
        )
        unpaired_df = incoming_df.filter(
            zeroifnull("bits").bitwiseAND(id_bit(update_id())) == 0
        ).select(*columns(batch_df.columns))
        with self.store.write(unpaired_df.unionByName(waiting_df)) as staged:
            images_df = self.store.scan(staged)
            bitmaps_df = (
                paired_df.union(_build_update_bitmaps(pair_images(images_df)))
                .groupBy(_BITMAP_KEY)
                .agg(bit_or("bits").alias("bits"))
            )
            write_tasks = [
                partial(self.write_partitions, df, version_partition())
                for df in (find_unpaired_images(images_df), bitmaps_df)
            ]
            # A replayed batch sees the same manifest, so the manifest version is a stable batch ID.
            write_tasks.append(
                partial(self.events.add, self._movements(images_df), manifest.version)
            )
            snapshots = zip(
                (self.WAITING, self.PAIRED),
                run_in_parallel(self.spark, write_tasks),
                strict=False,
            )
        return {
            name: snapshot.over(manifest[name], version_ranges)
            for name, snapshot in snapshots
        }

    def _movements(self, images_df: DataFrame) -> DataFrame:
        old_value = col("before")[self.watched]
        new_value = col("after")[self.watched]
        key_columns = [col("after")[key].alias(key) for key in self.keys]
        value_columns = [
            old_value.alias(f"old_{self.watched}"),
            new_value.alias(f"new_{self.watched}"),
        ]
        transitions_df = pair_images(images_df).filter(~old_value.eqNullSafe(new_value))
        return transitions_df.select(
            CHANGE_ID, *key_columns, COMMIT_VERSION, COMMIT_TIME, *value_columns
        )


def _max_last_version() -> Column:
    return F.max("last_version").alias("last_version")


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy(HOUR, ID_BLOCK).agg(
        *bitmap_union_aggs(), _max_last_version()
    )


def _build_update_bitmaps(updates_df: DataFrame) -> DataFrame:
    return updates_df.select(
        COMMIT_VERSION, id_block(col(CHANGE_ID)), id_bit(col(CHANGE_ID)).alias("bits")
    )
