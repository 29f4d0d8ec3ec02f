"""The common interface for source tables, independent of storage format."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, when

from changeflow.changes import (
    CHANGE_ID,
    COMMIT_TIME,
    COMMIT_VERSION,
    SYNTHETIC_ID_METADATA,
    UPSERTS,
    has_log_order,
    is_deliverable,
    has_change_type,
)
from changeflow.errors import ConfigError, HistoryExpiredError, FeedError
from changeflow.functions.columns import all_of
from changeflow.functions.compare import row_hash
from changeflow.functions.times import to_utc_datetime
from changeflow.operators.commits import infer_commit_history, history_bounds
from changeflow.operators.latest import get_current_rows

log = logging.getLogger(__name__)

# Medallion architecture layers, from raw to refined.
LAYERS = ("bronze", "silver", "gold")


class SourceTable(ABC):
    """A table whose changes are delivered to destinations. Progress is tracked by `name`."""

    name: str
    layer: str

    @abstractmethod
    def feed(self) -> DataFrame:
        """Return the full change feed, including pre-images."""

    @abstractmethod
    def stream(self, **options) -> DataFrame:
        """Return the change feed as a stream. Reader options such as `maxBytesPerTrigger` limit micro-batch size."""

    def ordered_feed(self) -> DataFrame:
        """Return the feed, requiring that rows are ordered within each commit, e.g. for pairing update images."""
        feed_df = self.feed()
        if not has_log_order(feed_df):
            raise ConfigError(
                f"the rows of a commit to table {self.name} have no order"
            )
        return feed_df

    @property
    def expires(self) -> bool:
        """Whether a commit's rows become unavailable once it expires from the history."""
        return False

    def history(self) -> DataFrame:
        """Return one row per commit, with `commit_version`, `commit_timestamp` and, if known, `operation_name`."""
        return infer_commit_history(self.feed()).withColumn(
            "operation_name", lit(None).cast("string")
        )

    def snapshot(self, keys: Sequence[str]) -> tuple[DataFrame, datetime | None]:
        """Return all rows and the timestamp of the last commit they include. By default, this replays the feed."""
        as_of = self.last_commit_time()
        return get_current_rows(self.changes_by_time(None, as_of), keys), as_of

    def declared_types(self) -> dict[str, str]:
        """Return the types declared in the catalog, such as varchar(20), keyed by lowercase column name."""
        return {}

    def changes_by_version(self, start: int | None, end: int | None) -> DataFrame:
        """Return the changes in an inclusive version range, excluding pre-images. None means unbounded."""
        self._require_retained("commit_version", start)
        return self.feed().filter(
            is_deliverable() & is_within_bounds(COMMIT_VERSION, start, end)
        )

    def changes_by_time(
        self, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Like `changes_by_version`, but for a range of commit timestamps."""
        self._require_retained("commit_timestamp", start)
        return self.feed().filter(
            is_deliverable() & is_within_bounds(COMMIT_TIME, start, end)
        )

    def last_commit_time(self) -> datetime | None:
        return to_utc_datetime(history_bounds(self.history()).first().max_ts)

    def has_readable_history(self) -> bool:
        try:
            self.history()
        except FeedError as error:
            log.warning("%s", error)
            return False
        return True

    def _require_retained(self, col_name: str, start: int | datetime | None) -> None:
        """Raise rather than truncate a window starting before the oldest retained commit, unless that is version 0."""
        if start is None or not self.expires:
            return
        min_version, starts_earlier = (
            self.history().agg(F.min("commit_version"), F.min(col_name) > start).first()
        )
        if starts_earlier and min_version != 0:
            raise HistoryExpiredError(
                f"table {self.name} is due from {start}, but its commits before {min_version} have expired"
            )

    @contextmanager
    def _reading(self, resource: str) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError, ConfigError) as error:
            raise FeedError(
                f"cannot read the {resource} of table {self.name}: {error}"
            ) from error


class SourceRegistry:
    """A registry of source tables that jobs can look up by name and layer."""

    def __init__(self, tables: Iterable[SourceTable]):
        self._tables: dict[str, dict[str, SourceTable]] = {}
        for table in tables:
            if (
                self._tables.setdefault(table.name, {}).setdefault(table.layer, table)
                is not table
            ):
                raise ConfigError(
                    f"two sources in layer {table.layer} are named {table.name}"
                )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[SourceTable]:
        return (
            table for by_layer in self._tables.values() for table in by_layer.values()
        )

    def layers_of(self, name: str) -> list[str]:
        """Return the layers that contain a table with the given name."""
        return list(self._tables.get(name, ()))

    def table(self, name: str, layer: str | None = None) -> SourceTable:
        """Look up a table by name. `layer` is required only if the name exists in multiple layers."""
        layers = self.layers_of(name)
        if layer is None and len(layers) > 1:
            raise ConfigError(
                f"say which table {name} is meant: that of layer {' or '.join(layers)}"
            )
        if not layers or layer not in (None, *layers):
            raise ConfigError(
                f"there is no source table {name}"
                + (f" in layer {layer}" if layer else "")
            )
        return self._tables[name][layer or layers[0]]


def with_synthetic_change_ids(feed_df: DataFrame) -> DataFrame:
    """Add a synthetic `_change_id` if missing. Upserts rank above deletes, so an overwritten row is retained."""
    if CHANGE_ID in feed_df.columns:
        return feed_df
    content_hash = shiftrightunsigned(row_hash(feed_df), 2)
    priority = when(has_change_type(*UPSERTS), 1 << 62).otherwise(0)
    return feed_df.select(
        (priority + content_hash).alias(CHANGE_ID, metadata=SYNTHETIC_ID_METADATA), "*"
    )


def is_within_bounds(name: str, lower: object, upper: object) -> Column:
    """Return a predicate that checks whether the column is within the inclusive bounds. None means unbounded."""
    conditions = [] if lower is None else [col(name) >= lower]
    return all_of(conditions if upper is None else [*conditions, col(name) <= upper])
