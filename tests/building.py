"""Builders for small synthetic tables and change feeds, keyed by `id` with a single `value` column."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from changeflow.session import create_small_df
from changeflow.sources.parquet import ParquetSource
from tests.comparing import hashable

TABLE_SCHEMA = "id bigint, value string"
FEED_SCHEMA = f"_change_id bigint, {TABLE_SCHEMA}, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def commit_time_at(version: int) -> datetime:
    """Return the commit timestamp for a version. Commits are 15 minutes apart."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=15 * version)


def feed_rows(*changes: tuple) -> list[tuple]:
    """Build feed rows from (version, change type, id, value) tuples, assigning sequential change IDs."""
    return [
        (change_id, key, value, change_type, version, commit_time_at(version))
        for change_id, (version, change_type, key, value) in enumerate(changes)
    ]


def make_feed(spark, *changes: tuple) -> DataFrame:
    return create_small_df(spark, feed_rows(*changes), FEED_SCHEMA)


def random_feed_rows(seed: int, size: int) -> list[tuple]:
    """Generate shuffled feed rows with a hot key (0), null keys, unknown change types and duplicates."""
    rng = random.Random(seed)
    operations = [
        ["insert"],
        ["delete"],
        ["merge"],
        ["other"],
        [None],
        ["update_preimage", "update_postimage"],
    ]
    changes = []
    for version in sorted(rng.randrange(350) for _ in range(size)):
        key = 0 if rng.random() < 0.4 else rng.choice([None, *range(1, 12)])
        changes += [
            (version, change_type, key, rng.choice([None, "", "a", "b"]))
            for change_type in rng.choice(operations)
        ]
    rows = feed_rows(*changes)
    rows += rng.choices(rows, k=size // 5)
    rng.shuffle(rows)
    return rows


def make_source(
    spark, folder: Path, name: str, *changes: tuple, **options
) -> ParquetSource:
    """Write the changes to a Parquet feed and return a source for it. Repeated calls append to the feed."""
    make_feed(spark, *changes).coalesce(2).write.parquet(
        str(folder / name), mode="append"
    )
    return ParquetSource(spark, name, str(folder / name), **options)


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = [tuple(row.values()) for row in rows.toArrow().to_pylist()]
    return Counter(map(hashable, rows))
