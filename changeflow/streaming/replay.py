"""Replay a stored change feed as a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from changeflow.sources.parquet import read_parquet_stream
from changeflow.storage import Location


class FeedReplay:
    """Replays a stored feed in several batches, to test a streaming job on real data before deployment.

    Rows are assigned to batches at random without modification, so changes arrive out of order and duplicates
    are spread across batches.
    """

    def __init__(self, feed_df: DataFrame, folder: str, deliveries: int):
        self._feed = feed_df
        root = Location(feed_df.sparkSession, folder)
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        batched_df = feed_df.withColumn("delivery", floor(rand(seed=0) * deliveries))
        batched_df.write.partitionBy("delivery").parquet(str(self._waiting))
        self._inbox.make_folder()

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self._feed.sparkSession, str(self._inbox), self._feed.schema
        )

    def deliver_next(self) -> bool:
        """Move the next batch into the stream's input folder. Return False if there was none left."""
        pending_batches = self._waiting.names("delivery=")
        if pending_batches:
            (self._waiting / pending_batches[0]).move_to(
                self._inbox / pending_batches[0].replace("=", "-")
            )
        return bool(pending_batches)
