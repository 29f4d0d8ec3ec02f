"""Test the Parquet table store and its table maintenance jobs."""

import pytest

from changeflow.errors import ConfigError, PublishConflictError
from changeflow.jobs.upkeep import (
    QUARANTINE_TABLE,
    VALID_TABLE,
    merge_into,
    validate_and_publish_feed,
)
from changeflow.operators.commits import infer_commit_history
from changeflow.session import create_small_df
from changeflow.sinks.rewrite import write_table
from changeflow.sinks.tables import NULL_PARTITION, Partitioning, TableStore
from tests.building import (
    FEED_SCHEMA,
    TABLE_SCHEMA,
    row_multiset,
    make_feed,
    random_feed_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_previous_snapshot_remains_readable_after_merge(spark, store, tmp_path):
    store.save("things", create_small_df(spark, [(1, "old")], TABLE_SCHEMA))
    reader = TableStore(spark, str(tmp_path))
    previous_df = reader.read("things")
    superseded_folders = list(reader.manifest()["things"].folders)
    merge_into(store, "things", make_feed(spark, (1, "merge", 1, "new")), ["id"])
    assert (previous_df.collect(), reader.read("things").collect()) == (
        [(1, "old")],
        [(1, "new")],
    )
    assert store.unused_folders() == superseded_folders


def test_written_rows_are_invisible_until_published(spark, store):
    store.write(create_small_df(spark, [(1, "a")], TABLE_SCHEMA))
    with pytest.raises(ConfigError, match="does not exist"):
        store.read("things")


def test_concurrent_write_conflict_aborts_entire_publish(spark, store, tmp_path):
    base_manifest = store.manifest()
    staged_table = store.write(create_small_df(spark, [(1, "mine")], TABLE_SCHEMA))
    TableStore(spark, str(tmp_path)).save(
        "things", create_small_df(spark, [(1, "theirs")], TABLE_SCHEMA)
    )
    with pytest.raises(PublishConflictError):
        store.publish(
            {"things": staged_table, "other": staged_table}, based_on=base_manifest
        )
    assert list(store.manifest().tables) == ["things"]
    store.publish({"other": staged_table}, based_on=base_manifest)
    assert store.read("things").collect() == [(1, "theirs")]


def test_merge_rewrites_only_affected_partitions(spark, store):
    df = create_small_df(
        spark,
        [(1, "emptied"), (2, "left 5%+é/="), (3, "left 5%+é/="), (4, "a/b=c")],
        TABLE_SCHEMA,
    )
    before = write_table(store, df, Partitioning("shelf", "value"))
    store.publish({"things": before})

    feed = make_feed(
        spark,
        (1, "delete", 1, "elsewhere"),
        (1, "merge", 2, None),
        (1, "delete", 9, "a/b=c"),
    )
    merge_into(store, "things", feed, ["id"])
    after = TableStore(spark, str(store.root)).manifest()["things"]
    assert {
        partition: row_multiset(store.scan(after.only([partition])))
        for partition in after.partitions
    } == {
        NULL_PARTITION: row_multiset([(2, None)]),
        "left 5%+é/=": row_multiset([(3, "left 5%+é/=")]),
        "a/b=c": row_multiset([(4, "a/b=c")]),
    }
    assert [
        partition for path, partition in after.folders.items() if path in before.folders
    ] == ["a/b=c"]
    assert store.scan(after.only(["emptied"])).isEmpty()


def test_merge_populates_empty_partitioned_table_and_evolves_schema(spark, store):
    store.publish(
        {
            "things": write_table(
                store, spark.range(0), Partitioning("tens", "id div 10")
            )
        }
    )
    merge_into(
        store,
        "things",
        make_feed(spark, (1, "insert", 1, "a"), (1, "insert", 11, "b")),
        ["id"],
    )
    merge_into(
        store,
        "things",
        make_feed(spark, (2, "merge", 11, "c")),
        ["id"],
        add_columns=True,
    )
    assert row_multiset(store.read("things")) == row_multiset([(1, None), (11, "c")])
    assert store.manifest()["things"].partitions == {"0", "1"}


def test_rejects_partition_name_that_collides_with_column(spark, store):
    with pytest.raises(ConfigError, match="ID"):
        write_table(store, spark.range(1), Partitioning("ID", "id"))


def test_validation_splits_feed_into_valid_and_quarantined_rows(spark, store):
    rows = random_feed_rows(10, 80)
    feed = create_small_df(spark, rows + rows[:1] * 50, FEED_SCHEMA)
    validate_and_publish_feed(
        store, feed, ["id"], infer_commit_history(feed).filter("commit_version < 300")
    )
    valid_df = store.read(VALID_TABLE)
    quarantined_df = store.read(QUARANTINE_TABLE)
    assert row_multiset(valid_df) + row_multiset(
        quarantined_df.drop("reason")
    ) == row_multiset(feed)
    assert set(row_multiset(valid_df).values()) == {1}
    assert {row.reason for row in quarantined_df.collect()} == {
        "repeat",
        "unknown_type",
        "null_key",
        "unknown_commit",
    }


def test_rejects_feed_with_missing_change_columns(spark, store):
    with pytest.raises(ConfigError, match="_commit_version"):
        validate_and_publish_feed(
            store,
            make_feed(spark).drop("_commit_version"),
            ["id"],
            infer_commit_history(make_feed(spark)),
        )
