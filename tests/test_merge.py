"""Tests for merging changes into a table and comparing tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.errors import ConfigError
from changeflow.operators.diff import find_invalid_key_rows, diff_as_feed
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.merge import filter_effective_changes, merge
from changeflow.operators.reconcile import compare_checksums
from changeflow.session import create_small_df
from tests.building import (
    FEED_SCHEMA,
    TABLE_SCHEMA,
    commit_time_at,
    row_multiset,
    make_feed,
    random_feed_rows,
)

KEY = ["id"]
TABLE_STRATEGY = st.dictionaries(
    st.integers(-3, 8), st.sampled_from([None, "", "a", "A"])
)
DIRTY_TARGET_ROWS = [(0, "x"), (0, "y"), (1, "a"), (2, None), (None, "n"), (99, "z")]


def test_merge_applies_upserts_and_deletes_and_ignores_other_changes(spark):
    feed_df = make_feed(
        spark,
        (1, "merge", 0, None),
        (1, "delete", 1, "a"),
        (1, "delete", 2, None),
        (1, "insert", 2, "back"),
        (2, "other", 2, "unknown type"),
        (2, "insert", 3, "new"),
        (2, "delete", 4, "never there"),
        (2, "delete", None, "n"),
    )
    merged_df = merge(
        create_small_df(spark, DIRTY_TARGET_ROWS, TABLE_SCHEMA),
        get_latest_changes(feed_df, KEY, keep_null_keys=True),
        KEY,
    )
    assert row_multiset(merged_df) == row_multiset(
        [(0, None), (0, None), (2, "back"), (3, "new"), (None, "n"), (99, "z")]
    )


@pytest.mark.parametrize("options", [{}, {"null_safe": True}, {"deleted_at": "gone"}])
def test_merge_is_idempotent(spark, options):
    latest_df = get_latest_changes(
        create_small_df(spark, random_feed_rows(5, 80), FEED_SCHEMA),
        KEY,
        keep_null_keys=True,
    )
    merged_df = merge(
        create_small_df(spark, DIRTY_TARGET_ROWS, TABLE_SCHEMA),
        latest_df,
        KEY,
        **options
    )
    assert row_multiset(merge(merged_df, latest_df, KEY, **options)) == row_multiset(
        merged_df
    )


def test_reinsert_clears_soft_delete_timestamp(spark):
    soft_deleted_df = merge(
        create_small_df(spark, [(1, "a")], TABLE_SCHEMA),
        make_feed(spark, (1, "delete", 1, "?")),
        KEY,
        deleted_at="gone",
    )
    assert row_multiset(soft_deleted_df) == row_multiset([(1, "a", commit_time_at(1))])
    assert row_multiset(
        merge(
            soft_deleted_df,
            make_feed(spark, (2, "insert", 1, "b")),
            KEY,
            deleted_at="gone",
        )
    ) == row_multiset([(1, "b", None)])


def test_merge_preserves_target_schema(spark):
    target_df = create_small_df(
        spark, [("kept", 1, 5)], "`own.column` string, ID int, VALUE int"
    )
    merged_df = merge(
        target_df, make_feed(spark, (1, "merge", 1, "6"), (1, "insert", 2, "7")), KEY
    )
    assert merged_df.dtypes == target_df.dtypes
    assert row_multiset(merged_df) == row_multiset([("kept", 1, 6), (None, 2, 7)])


def test_merge_rejects_missing_key_column(spark):
    with pytest.raises(ConfigError, match="code"):
        merge(create_small_df(spark, [], TABLE_SCHEMA), make_feed(spark), ["code"])


def test_filtering_no_op_changes_preserves_merge_result(spark):
    target_df = create_small_df(spark, DIRTY_TARGET_ROWS, TABLE_SCHEMA)
    latest_df = make_feed(
        spark,
        (1, "merge", 0, "x"),
        (1, "merge", 1, "a"),
        (1, "merge", 2, None),
        (1, "delete", 5, None),
    )
    effective_df = filter_effective_changes(target_df, latest_df, KEY)
    assert row_multiset(effective_df.select("id", "action")) == row_multiset(
        [(0, "update")]
    )
    assert row_multiset(
        merge(target_df, effective_df.drop("action"), KEY)
    ) == row_multiset(merge(target_df, latest_df, KEY))


@given(old=TABLE_STRATEGY, new=TABLE_STRATEGY)
@settings(max_examples=6, deadline=None, database=None)
def test_merging_diff_into_old_table_produces_new_table(spark, old, new):
    old_df = create_small_df(spark, old.items(), TABLE_SCHEMA)
    new_df = create_small_df(spark, new.items(), TABLE_SCHEMA)
    changes_df = diff_as_feed(old_df, new_df, KEY, 1, commit_time_at(1)).filter(
        "_change_type <> 'update_preimage'"
    )
    assert row_multiset(merge(old_df, changes_df, KEY)) == row_multiset(new.items())


def test_duplicate_key_in_one_table_is_rejected_in_both(spark):
    old_df = create_small_df(spark, DIRTY_TARGET_ROWS, TABLE_SCHEMA)
    new_df = create_small_df(spark, [(0, "x"), (1, "a")], TABLE_SCHEMA)
    expected = [(0, "x", "old"), (0, "y", "old"), (0, "x", "new"), (None, "n", "old")]
    assert row_multiset(find_invalid_key_rows(old_df, new_df, KEY)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("other", "agrees"),
    [
        ([("b", "b"), ("a", None), ("a", None)], True),
        ([("b", "b"), ("a", None), (None, "a")], False),
        ([("b", "b"), ("a", None), ("a", "")], False),
        ([("b", "b"), ("c", "c"), ("c", "c")], False),
        ([], False),
    ],
)
def test_checksums_ignore_only_row_order(spark, other, agrees):
    rows = [("a", None), ("a", None), ("b", "b")]
    schema = "x string, y string"
    result_df = compare_checksums(
        create_small_df(spark, rows, schema), create_small_df(spark, other, schema)
    )
    assert result_df.collect() == [(3, len(other), agrees)]
