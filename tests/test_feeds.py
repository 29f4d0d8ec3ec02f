"""Tests for change feed deduplication, compaction and key updates."""

import random

import pytest

from changeflow.jobs.replicate import Replicator, WorkItem
from changeflow.jobs.upkeep import merge_into
from changeflow.operators.latest import (
    compact_feed,
    get_current_rows,
    get_latest_changes_with_ties,
)
from changeflow.operators.rekeys import resolve_rekey_chains, add_rekey_deletes
from changeflow.plans.progress import SYNC_STATUS
from changeflow.session import create_small_df
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.status import FileStatusTable
from changeflow.sinks.tables import TableStore
from tests.building import (
    FEED_SCHEMA,
    TABLE_SCHEMA,
    commit_time_at,
    row_multiset,
    make_feed,
    random_feed_rows,
    make_source,
)

KEY = ["id"]


def test_latest_changes_exclude_key_with_unknown_change_type_in_last_commit(spark):
    feed = make_feed(
        spark,
        (1, "insert", 1, "a"),
        (2, "other", 1, "b"),
        (2, "delete", 2, "c"),
        (2, "insert", 2, "d"),
    )
    assert row_multiset(
        get_latest_changes_with_ties(feed, KEY).select("value")
    ) == row_multiset([("c",), ("d",)])


def test_compaction_preserves_current_rows_and_is_idempotent(spark):
    feed = create_small_df(spark, random_feed_rows(6, 120), FEED_SCHEMA)
    compacted_df = compact_feed(feed, KEY, commit_time_at(320))
    assert row_multiset(get_current_rows(compacted_df, KEY)) == row_multiset(
        get_current_rows(feed, KEY)
    )
    assert row_multiset(
        compact_feed(compacted_df, KEY, commit_time_at(320))
    ) == row_multiset(compacted_df)


def test_resolves_long_rekey_chains_with_reused_keys(spark):
    rng = random.Random(7)
    rekeys = [(step % 5, (step + 1) % 5) for step in range(40)] + [
        tuple(rng.sample(range(4, 9), 2)) for _ in range(30)
    ]
    image_pairs = [
        (("update_preimage", old_key), ("update_postimage", new_key))
        for old_key, new_key in rekeys
    ]
    feed = make_feed(
        spark,
        *[
            (version, *image, None)
            for version, pair in enumerate(image_pairs)
            for image in pair
        ]
    )

    def resolve_chain(start):
        key, hops = rekeys[start][0], 0
        for old_key, new_key in rekeys[start:]:
            key, hops = (new_key, hops + 1) if old_key == key else (key, hops)
        return 2 * start + 1, key, hops

    actual_df = resolve_rekey_chains(feed.union(feed), KEY).select(
        "_change_id", "final.id", "hops"
    )
    assert row_multiset(actual_df) == row_multiset(
        map(resolve_chain, range(len(rekeys)))
    )


def make_key_update(version, old_key, new_key, value):
    return (version, "update_preimage", old_key, value), (
        version,
        "update_postimage",
        new_key,
        value,
    )


def test_rekey_deletes_old_key_unless_reused(spark):
    inserts = [(1, "insert", key, value) for key, value in enumerate("abc")]
    orphan_preimage = (4, "update_preimage", 2, "c")
    feed = make_feed(
        spark,
        *inserts,
        *make_key_update(2, 0, 10, "a"),
        *make_key_update(2, 1, 0, "b"),
        *make_key_update(3, 10, 20, "a"),
        orphan_preimage
    )
    assert row_multiset(
        get_current_rows(add_rekey_deletes(feed, KEY), KEY)
    ) == row_multiset([(20, "a"), (0, "b"), (2, "c")])


# Each case is (initial rows, changes in one commit, expected rows) and uses its own range of ten keys.
SINGLE_COMMIT_CASES = {
    "swap": (
        [(1, "a"), (2, "b")],
        [*make_key_update(2, 1, 2, "a"), *make_key_update(2, 2, 1, "b")],
        [(2, "a"), (1, "b")],
    ),
    "shift, low first": (
        [(11, "a"), (12, "b")],
        [*make_key_update(2, 11, 12, "a"), *make_key_update(2, 12, 13, "b")],
        [(12, "a"), (13, "b")],
    ),
    "shift, high first": (
        [(21, "a"), (22, "b")],
        [*make_key_update(2, 22, 23, "b"), *make_key_update(2, 21, 22, "a")],
        [(22, "a"), (23, "b")],
    ),
    "chain of one row": (
        [(31, "a")],
        [*make_key_update(2, 31, 32, "a"), *make_key_update(2, 32, 33, "a")],
        [(33, "a")],
    ),
    "there and back": (
        [(41, None)],
        [*make_key_update(2, 41, 42, None), *make_key_update(2, 42, 41, None)],
        [(41, None)],
    ),
    "insert, then leave": (
        [(51, "a")],
        [(2, "insert", 51, "b"), *make_key_update(2, 51, 52, "a")],
        [(51, "b"), (52, "a")],
    ),
    "new row that moves": (
        [],
        [(2, "insert", 61, "a"), *make_key_update(2, 61, 62, "a")],
        [(62, "a")],
    ),
}


@pytest.mark.parametrize("through", ["merge_into", "replicator"])
def test_rekeys_in_single_commit_keep_live_rows_and_remove_stale_rows(
    spark, tmp_path, through
):
    initial_rows, changes, expected_rows = (
        sum(parts, []) for parts in zip(*SINGLE_COMMIT_CASES.values())
    )
    store = TableStore(spark, str(tmp_path / "targets"))
    source = make_source(spark, tmp_path, "things", *changes)
    store.save("things", create_small_df(spark, initial_rows, TABLE_SCHEMA))
    if through == "merge_into":
        merge_into(
            store,
            "things",
            add_rekey_deletes(source.feed().union(source.feed()), KEY),
            KEY,
        )
    else:
        status = FileStatusTable(spark, str(tmp_path), SYNC_STATUS)
        Replicator(ParquetDestination(store), status).sync(
            [WorkItem(source, KEY, delete_old_keys=True)]
        )
    assert row_multiset(store.read("things")) == row_multiset(expected_rows)
