"""Tests that skew handling returns correct results and distributes hot key rows across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from changeflow.jobs.upkeep import merge_into
from changeflow.operators import skew, timeline
from changeflow.operators.health import summarize_feed_issues
from changeflow.operators.history import build_row_history, join_parent_as_of
from changeflow.operators.joins import lookup_join, salted_join, filter_by_keys
from changeflow.operators.latest import get_latest_changes, get_latest_changes_with_ties
from changeflow.operators.merge import merge
from changeflow.operators.quality import validate_feed
from changeflow.operators.skew import HotKeys
from changeflow.session import can_broadcast, create_small_df
from changeflow.sinks.rewrite import write_table
from changeflow.sinks.tables import Partitioning, TableStore
from tests.building import (
    FEED_SCHEMA,
    commit_time_at,
    row_multiset,
    make_feed,
    random_feed_rows,
)
from tests.by_hand import CHANGES

KEY = ["id"]
LARGE_ROW_COUNT = 30_000


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot key threshold so that small datasets trigger skew handling."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 40)


@pytest.fixture
def at_scale(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def max_partition_fraction(df) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def make_skewed_feed(spark, *, copies: bool = False):
    """Build a synthetic single-commit feed where every third row has key 0, as exact duplicates if `copies` is set."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id)
    columns = [
        key if copies else row_id,
        key,
        key.cast("string"),
        lit("merge"),
        lit(1).cast("bigint"),
        lit(commit_time_at(1)),
    ]
    return (
        spark.range(0, LARGE_ROW_COUNT, 1, 8)
        .select(*columns)
        .toDF(*make_feed(spark).columns)
    )


@pytest.mark.parametrize("look", [timeline.look_back, timeline.look_ahead])
def test_finds_nearest_non_null_value_across_hot_key_partitions(
    spark, small_hot_keys, look
):
    rng = random.Random(1)
    keys = [0] * 6 + [None] * 4 + list(range(1, 9))
    rows = [
        (
            rng.choice(keys),
            rng.randrange(4),
            position,
            rng.choice([position, None, None]),
        )
        for position in range(-50, 300)
    ]
    df = create_small_df(
        spark,
        rows + rows[:60] + rows[:1] * 90,
        "key int, day int, place bigint, value int",
    )
    _, hot_df = HotKeys.of(df, ["key"]).split(df)
    assert {0, None} <= {row.key for row in hot_df.collect()} < set(keys)

    expected, nearest_by_key = [], {}
    for row in sorted(
        rows, key=lambda row: row[1:3], reverse=look is timeline.look_ahead
    ):
        expected.append((*row, nearest_by_key.get(row[0])))
        if row[3] is not None:
            nearest_by_key[row[0]] = row[3]
    assert row_multiset(
        look(df, ["key"], ["day", "place"], "value", "nearest")
    ) == row_multiset(expected)


def test_row_history_and_as_of_join_match_brute_force_for_hot_keys(
    spark, small_hot_keys
):
    parent_rows = random_feed_rows(1, 300)
    child_rows = random_feed_rows(2, 100)
    changes = sorted(
        {row for row in parent_rows if row[3] in CHANGES and row[1] is not None}
    )

    def get_next_change_time(change):
        return next(
            (row[5] for row in changes if row[1] == change[1] and row[0] > change[0]),
            None,
        )

    def get_parent_change_id(child):
        return max(
            (row[0] for row in changes if row[1] == child[1] and row[5] <= child[5]),
            default=None,
        )

    parent_df = create_small_df(spark, parent_rows, FEED_SCHEMA)
    child_df = create_small_df(spark, child_rows, FEED_SCHEMA)
    history_df = build_row_history(parent_df, KEY).select("_change_id", "valid_to")
    assert row_multiset(history_df) == row_multiset(
        (row[0], get_next_change_time(row)) for row in changes if row[3] != "delete"
    )
    joined_df = join_parent_as_of(child_df, parent_df, KEY, "parent").select(
        "_change_id", col("parent")["_change_id"]
    )
    assert row_multiset(joined_df) == row_multiset(
        (row[0], get_parent_change_id(row))
        for row in set(child_rows)
        if row[3] in CHANGES
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_lookup_join_matches_brute_force_for_each_join_type(
    spark, configure, small_hot_keys, limit, null_safe
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    # Hashing skips nulls, so (None, 1) collides with (1, None) and is treated as hot even though no left row has it.
    left_keys = (
        [(0, 0)] * 60
        + [(1, None)] * 60
        + [(9, 9)] * 60
        + [(2, 2), (2, 2), (3, None), (4, 4)]
    )
    left_rows = [(*key, position) for position, key in enumerate(left_keys)]
    right_keys = [(0, 0), (1, None), (None, 1), (2, 2), (5, 5)]
    matched_keys = {
        key for key in right_keys if key in left_keys and (null_safe or None not in key)
    }
    matched_rows, unmatched_rows = (
        [row for row in left_rows if (row[:2] in matched_keys) == is_match]
        for is_match in (True, False)
    )
    expected = {
        "left_semi": matched_rows,
        "left_anti": unmatched_rows,
        "inner": [(*row, str(row[:2])) for row in matched_rows],
    }
    expected["left"] = expected["inner"] + [(*row, None) for row in unmatched_rows]
    expected["full"] = expected["left"] + [
        (None, None, None, str(key)) for key in right_keys if key not in matched_keys
    ]

    left_df = create_small_df(spark, left_rows, "a int, b int, place int")
    right_df = create_small_df(
        spark,
        [(*key, str(key)) for key in right_keys],
        "a bigint, b bigint, label string",
    )
    for how, expected_rows in expected.items():
        assert row_multiset(
            lookup_join(left_df, right_df, ["a", "b"], how, null_safe=null_safe)
        ) == row_multiset(expected_rows), how


def test_salted_join_returns_each_matching_pair_once(spark, at_scale, small_hot_keys):
    left_rows = list(enumerate([0] * 90 + [1] * 90 + [2, 3, 3, 4] + [None] * 50))
    right_rows = list(enumerate([0] * 90 + [2] * 90 + [1, 1, 3, 5] + [None] * 50))
    joined_df = salted_join(
        create_small_df(spark, left_rows, "l int, id int"),
        create_small_df(spark, right_rows, "r int, id bigint"),
        KEY,
    )
    assert row_multiset(joined_df) == row_multiset(
        (left_key, i, j)
        for i, left_key in left_rows
        for j, right_key in right_rows
        if left_key == right_key is not None
    )


@pytest.mark.parametrize("copies", [False, True], ids=["hot key", "pile of copies"])
@pytest.mark.parametrize(
    "operation",
    ["merge", "pair_left", "pair_right", "ties", "check", "gather", "history"],
)
def test_hot_key_is_not_concentrated_in_one_partition(
    spark, at_scale, operation, copies
):
    feed_df = make_skewed_feed(spark, copies=copies)
    table_df = feed_df.select("id", "value")
    latest_df = get_latest_changes(feed_df, KEY)
    keys_df = spark.range(LARGE_ROW_COUNT)
    history_df = create_small_df(
        spark,
        [(1, commit_time_at(1))],
        "commit_version bigint, commit_timestamp timestamp",
    )
    operations = {
        "merge": lambda: merge(table_df, latest_df, KEY),
        "pair_left": lambda: salted_join(table_df, keys_df, KEY),
        "pair_right": lambda: salted_join(keys_df, table_df, KEY),
        "ties": lambda: get_latest_changes_with_ties(feed_df, KEY),
        "check": lambda: validate_feed(feed_df, KEY, history_df),
        "gather": lambda: HotKeys.of(table_df, KEY).gather(table_df),
        "history": lambda: build_row_history(feed_df, KEY).filter(
            "valid_to IS NULL OR valid_to = valid_from"
        ),
    }
    assert max_partition_fraction(operations[operation]()) < 1 / 3


def test_salting_spreads_duplicates_from_one_partition_regardless_of_row_order(
    spark, small_hot_keys
):
    rows = (
        [(0, "a", None)] * 500
        + [(0, None, "a")] * 7
        + [(key % 50, str(key), None) for key in range(200)]
    )
    dfs = [
        create_small_df(spark, ordered_rows, "id int, x string, y string").coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    ]
    hot_keys = HotKeys.of(dfs[0], KEY)
    forward_df, reversed_df = (hot_keys.salted(df, "salt") for df in dfs)
    assert row_multiset(forward_df.repartition("salt")) == row_multiset(
        reversed_df.repartition("salt")
    )
    assert (
        forward_df.filter("x = 'a'").select("salt").distinct().count()
        == hot_keys.pieces
    )


def test_hot_key_moved_to_new_partition_is_written_by_multiple_tasks(
    spark, at_scale, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    partitioning = Partitioning("width", "length(value)")
    store.publish(
        {
            "things": write_table(
                store, make_skewed_feed(spark).select("id", "value"), partitioning
            )
        }
    )
    merge_into(store, "things", make_feed(spark, (2, "merge", 0, "far longer")), KEY)
    rows_per_file = (
        store.read("things")
        .filter("id = 0")
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in rows_per_file) == LARGE_ROW_COUNT // 3
    assert len(rows_per_file) > 1


def test_replicate_rows_produces_exact_counts_without_skew(spark):
    counts = [(count,) for count in (0, 1, 2, 3, 4, 5, 10, 10_001)]
    replicated_df = skew.replicate_rows(
        create_small_df(spark, counts, "times bigint"), col("times")
    )
    assert row_multiset(replicated_df) == {row: row[0] for row in counts[1:]}
    assert (
        replicated_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )


def test_latest_changes_are_reduced_before_the_shuffle(spark, capsys):
    plan = get_executed_plan(
        get_latest_changes(
            create_small_df(spark, random_feed_rows(3, 50), FEED_SCHEMA), KEY
        ),
        capsys,
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]


def test_merge_broadcasts_small_change_set(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    target_df = make_skewed_feed(spark).select("id", "value")
    changes_df = make_feed(spark, (1, "merge", 0, "a"), (1, "merge", -1, "b"))
    assert can_broadcast(changes_df) and not can_broadcast(target_df)
    plan = get_executed_plan(merge(target_df, changes_df, KEY), capsys)
    assert plan.count("BroadcastHashJoin") == plan.count("Join") > 0


def test_filter_by_keys_broadcasts_based_on_actual_size(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    feed_df = make_skewed_feed(spark)
    duplicate_keys_df = feed_df.groupBy("id").count().filter("count > 1")
    assert not can_broadcast(duplicate_keys_df)
    filtered_df = filter_by_keys(feed_df, duplicate_keys_df, KEY)
    assert "hashpartitioning" not in get_executed_plan(filtered_df, capsys)
    assert filtered_df.count() == LARGE_ROW_COUNT // 3


def count_scans(df, path, capsys) -> int:
    """Count the file scans of `path` in the DataFrame's physical plan."""
    df.explain("formatted")
    return capsys.readouterr().out.count(f"[file:{path}]")


def test_skew_handling_avoids_redundant_scans(spark, tmp_path, at_scale, capsys):
    feed_path = str(tmp_path / "feed")
    target_path = str(tmp_path / "target")
    make_skewed_feed(spark).write.parquet(feed_path)
    make_skewed_feed(spark).select("id", "value").write.parquet(target_path)
    feed_df = spark.read.parquet(feed_path)
    target_df = spark.read.parquet(target_path)
    history_df = create_small_df(
        spark,
        [(1, commit_time_at(1), "MERGE")],
        "commit_version long, commit_timestamp timestamp, operation_name string",
    )

    assert (
        count_scans(get_latest_changes_with_ties(feed_df, KEY), feed_path, capsys) == 1
    )
    assert (
        count_scans(summarize_feed_issues(feed_df, KEY, history_df), feed_path, capsys)
        == 1
    )
    # merge() materializes the changes up front in a single scan, so the resulting plan does not read the feed.
    assert (
        count_scans(
            merge(target_df, get_latest_changes(feed_df, KEY), KEY), feed_path, capsys
        )
        == 0
    )
