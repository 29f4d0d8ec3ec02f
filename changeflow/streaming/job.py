"""Base classes for streaming jobs that apply each micro-batch exactly once and rewrite only affected partitions."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.errors import ConfigError
from changeflow.functions.columns import columns
from changeflow.session import create_small_df, temporary_work
from changeflow.sinks.tables import Manifest, Partitioning, Snapshot, TableStore

# Readers must finish within this many batches, after which their snapshot may be expired.
SNAPSHOTS_KEPT = 10

_PARTITION_COLUMN = "stream_part"


def bucket_by_keys(keys: Sequence[str], num_buckets: int = 16) -> Partitioning:
    """Return a hash partitioning that works for any key.

    Prefer range partitioning for monotonically increasing IDs, since each batch then affects few partitions.
    """
    return Partitioning(
        "key_bucket", f"pmod(xxhash64({', '.join(columns(keys))}), {num_buckets})"
    )


def validate_key_partitioning(
    df: DataFrame, keys: Sequence[str], partitioning: Partitioning
) -> None:
    """Raise `ConfigError` if the partitioning uses non-key columns, which could split a key across partitions."""
    try:
        df.select(*columns(keys)).select(partitioning.label())
    except AnalysisException as error:
        raise ConfigError(
            f"the partitioning {partitioning.expression} must follow from the keys alone"
        ) from error


class StreamJob(ABC):
    """Base class for streaming jobs. The output and checkpoint share one folder so that they are reset together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, feed_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the streaming query. `trigger` takes Spark trigger options, such as `availableNow=True`."""
        stream_df = self.select(feed_df)
        self.prepare(create_small_df(self.spark, [], stream_df.schema))
        writer = stream_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/_stream"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def select(self, feed_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Only here can filters and projections be pushed down."""

    @abstractmethod
    def prepare(self, empty_df: DataFrame) -> None:
        """Initialize the output from an empty batch so that it is readable before the first batch runs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the last batch after a crash."""


class TableJob(StreamJob):
    """A streaming job that updates its earlier output and therefore stores it in a `TableStore`.

    The batch ID is committed in the same manifest as the batch's tables and is used to detect replays.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = TableStore(spark, folder)

    def prepare(self, empty_df: DataFrame) -> None:
        if not self.store.manifest().tables:
            self.store.publish(
                {
                    name: Snapshot(df.schema)
                    for name, df in self.empty_tables(empty_df).items()
                }
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        manifest = self.store.manifest()
        if batch_id > manifest.batch_id:
            with temporary_work(batch_df.sparkSession):
                self.store.publish(
                    self.next_tables(batch_df, manifest),
                    based_on=manifest,
                    batch_id=batch_id,
                )
            self.store.expire(SNAPSHOTS_KEPT)

    @abstractmethod
    def empty_tables(self, empty_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the job's initial empty tables, keyed by name."""

    @abstractmethod
    def next_tables(
        self, batch_df: DataFrame, manifest: Manifest
    ) -> Mapping[str, Snapshot]:
        """Write the batch's data and return the table snapshots to publish."""

    def write_partitions(
        self, df: DataFrame, partition_col: Column, *, gather: bool = True
    ) -> Snapshot:
        """Write new data for a subset of a table's partitions.

        With `gather`, rebalance first to avoid small files and spread large partitions across several write tasks.
        """
        labelled_df = df.withColumn(_PARTITION_COLUMN, partition_col)
        return self.store.write(
            labelled_df.hint("rebalance", _PARTITION_COLUMN) if gather else labelled_df,
            split_by=_PARTITION_COLUMN,
        )
