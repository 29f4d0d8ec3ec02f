"""Find the previous or next non-null value per key without sorting a hot key in a single task.

Each regular key is one window partition. Hot key rows are range-partitioned into segments of roughly
equal size, each its own window partition. To propagate values across segment boundaries, each segment
gets one extra row: the nearest row outside it with a non-null value, found from a per-segment summary.
The segment count scales with the number of shuffle tasks, so the summary does not grow with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from changeflow.functions.columns import column, columns
from changeflow.operators.skew import HotKeys, first_per_key
from changeflow.session import materialize


def look_back(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add a column `name` with the nearest preceding non-null `value` for the same key.

    Rows with the same key and `order` values are treated as duplicates, and only one is kept.
    """
    return _OrderedScan(keys, order, value, ascending=True).with_nearest(rows, name)


def look_ahead(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Like `look_back`, but use the nearest following non-null `value`."""
    return _OrderedScan(keys, order, value, ascending=False).with_nearest(rows, name)


@dataclass(frozen=True)
class _OrderedScan:
    """An ascending or descending scan over each key's rows that tracks the last non-null `value`."""

    keys: Sequence[str]
    order: Sequence[str]
    value: str
    ascending: bool

    def with_nearest(self, rows: DataFrame, name: str) -> DataFrame:
        hot_keys = HotKeys.of(rows, self.keys)
        if not hot_keys:
            return self._within(rows, self.keys, name)
        regular_rows, hot_rows = hot_keys.split(rows)
        segmented = self._in_stretches(hot_rows, hot_keys.pieces)
        combined = regular_rows.unionByName(
            segmented, allowMissingColumns=True
        ).unionByName(self._carried_in(segmented), allowMissingColumns=True)
        scanned = self._within(combined, [*self.keys, "_stretch"], name)
        return scanned.filter("_carried IS NULL").drop("_stretch", "_carried")

    def _in_stretches(self, rows: DataFrame, num_segments: int) -> DataFrame:
        """Deduplicate and range-partition the rows, storing each row's segment ID in `_stretch`."""
        sort_cols = [*self.keys, *self.order]
        # Deduplicate first, because range partitioning cannot split duplicates across partitions.
        deduplicated = first_per_key(rows, sort_cols, columns(self.order))
        partitioned = deduplicated.repartitionByRange(num_segments, *columns(sort_cols))
        # Range boundaries can change between evaluations, so materialize the segment IDs before reusing them.
        return materialize(
            partitioned.withColumn("_stretch", spark_partition_id()), "stretches"
        )

    def _within(
        self, rows: DataFrame, partition_cols: Sequence[str], name: str
    ) -> DataFrame:
        window = self._window(partition_cols, self.order)
        sort_key = struct(*columns(self.order))
        is_duplicate = sort_key.eqNullSafe(lag(sort_key).over(window))
        previous_value = _previous_non_null(column(self.value), window)
        return (
            rows.withColumns({name: previous_value, "_copy": is_duplicate})
            .filter("NOT _copy")
            .drop("_copy")
        )

    def _carried_in(self, segmented: DataFrame) -> DataFrame:
        """Return the last row with a non-null value before each segment in scan order, flagged as `_carried`."""
        row = struct(*columns(dict.fromkeys([*self.order, self.value])))
        sort_key = when(column(self.value).isNotNull(), struct(*columns(self.order)))
        last_by = max_by if self.ascending else min_by
        return (
            segmented.groupBy(*columns(self.keys), "_stretch")
            .agg(last_by(row, sort_key).alias("_row"))
            .withColumn(
                "_row",
                _previous_non_null(col("_row"), self._window(self.keys, ["_stretch"])),
            )
            .filter("_row IS NOT NULL")
            .select(
                *columns(self.keys), "_stretch", "_row.*", lit(True).alias("_carried")
            )
        )

    def _window(
        self, partition_cols: Sequence[str], order: Sequence[str]
    ) -> WindowSpec:
        direction = asc if self.ascending else desc
        return Window.partitionBy(*columns(partition_cols)).orderBy(
            *map(direction, columns(order))
        )


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
