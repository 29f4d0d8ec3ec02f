"""Skew-aware joins on merge keys.

A side is broadcast only if its size has been checked against `spark.sql.autoBroadcastJoinThreshold`,
or if it holds one row per hot key. Everything else is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from changeflow.functions.columns import all_of, all_not_null, column, columns
from changeflow.operators.skew import HotKeys
from changeflow.session import can_broadcast, materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key. The result keeps the key columns of `df`.

    If `lookup_df` is small enough to broadcast, `df` is not shuffled. Otherwise, rows with hot keys
    still avoid the shuffle because their few matching lookup rows are broadcast.

    how: inner, left, left_semi, left_anti or full.
    null_safe: if true, null key values match each other; otherwise they match nothing.
    drawn_from: the table to scan for hot keys when `df` is a subset of it that is expensive to compute.
    """
    join = _EquiJoin(keys, null_safe)
    if can_broadcast(lookup_df):
        return join.in_place(df, lookup_df, how)
    hot_keys = HotKeys.of(df if drawn_from is None else drawn_from, keys)
    if not hot_keys:
        return join.plain(df, lookup_df, how)
    # Hot and cold keys both need the lookup. Materializing computes it once and may show that it can be broadcast.
    lookup_df = materialize(lookup_df, "partners")
    if can_broadcast(lookup_df):
        return join.in_place(df, lookup_df, how)
    (cold_df, hot_df), (cold_lookup_df, hot_lookup_df) = hot_keys.split(
        df
    ), hot_keys.split(lookup_df)
    return join.plain(cold_df, cold_lookup_df, how).unionByName(
        join.in_place(hot_df, hot_lookup_df, how)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `df` with a null-safe semi join on `keys_df`, whose keys must be distinct and are expected to be few.

    Spark cannot reliably estimate their size, so they are materialized unless already known to be
    small. If the written files are small enough to broadcast, `df` is filtered without a shuffle.
    """
    keys_df = keys_df.select(*columns(keys))
    lookup_df = keys_df if can_broadcast(keys_df) else materialize(keys_df, "keys")
    return lookup_join(df, lookup_df, keys, "left_semi", null_safe=True)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both contain duplicate keys.

    A key that is hot on one side is salted there, and its rows on the other side are replicated for
    every salt value. Each matching pair is therefore produced by exactly one task.
    """
    left = left.filter(all_not_null(keys))
    right = right.filter(all_not_null(keys))
    if can_broadcast(left) or can_broadcast(right):
        return left.join(right, list(keys))
    left_hot_keys = HotKeys.of(left, keys)
    right_hot_keys = HotKeys.of(right, keys)
    left = right_hot_keys.under_every_salt(
        left_hot_keys.salted(left, "_left_salt"), "_right_salt"
    )
    right = left_hot_keys.under_every_salt(
        right_hot_keys.salted(right, "_right_salt"), "_left_salt"
    )
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


@dataclass(frozen=True)
class _EquiJoin:
    """Equi-join strategies that keep only the left side's key columns in the result."""

    keys: Sequence[str]
    null_safe: bool

    def plain(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        aliases = {key: f"_key_{position}" for position, key in enumerate(self.keys)}
        key_pairs = [(column(key), col(alias)) for key, alias in aliases.items()]
        condition = all_of(
            left_key.eqNullSafe(right_key) if self.null_safe else left_key == right_key
            for left_key, right_key in key_pairs
        )
        return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )

    def in_place(self, df: DataFrame, small_df: DataFrame, how: str) -> DataFrame:
        """Join by broadcasting `small_df` to avoid shuffling `df`."""
        if how != "full":
            return self.plain(df, broadcast(small_df), how)
        # No single task knows which broadcast rows are unmatched overall, so find them in a second pass over the keys.
        left_keys_df = df.select(*columns(self.keys))
        if not can_broadcast(left_keys_df):
            left_keys_df = self.plain(
                left_keys_df, broadcast(small_df), "left_semi"
            ).distinct()
        unmatched_df = self.plain(small_df, broadcast(left_keys_df), "left_anti").drop(
            *self.keys
        )
        return self.plain(df, broadcast(small_df), "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )
