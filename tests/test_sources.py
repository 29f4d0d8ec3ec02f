from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from changeflow.changes import deduplicate_changes
from changeflow.errors import (
    ConfigError,
    HistoryExpiredError,
    FeedError,
    RunFailedError,
)
from changeflow.jobs.export import Exporter, ExportSpec
from changeflow.jobs.replicate import Replicator, WorkItem
from changeflow.operators.latest import get_current_rows
from changeflow.plans.progress import EXPORT_STATUS, SYNC_STATUS
from changeflow.session import (
    CHECKPOINT_SETTING,
    create_small_df,
    temporary_work,
    new_work_folder,
    materialize,
)
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.status import FileStatusTable
from changeflow.sinks.tables import TableStore
from changeflow.sources.delta import DeltaSource
from changeflow.sources.parquet import ParquetSource
from changeflow.sources.table import SourceRegistry
from changeflow.storage import Location
from changeflow.streaming.monitor import PublishMovements
from tests.building import (
    FEED_SCHEMA,
    TABLE_SCHEMA,
    commit_time_at,
    row_multiset,
    make_feed,
    make_source,
)

CHANGES = [
    (3, "insert", 1, "a"),
    (4, "update_preimage", 1, "a"),
    (4, "update_postimage", 1, "b"),
    (6, "insert", 1, "c"),
    (6, "delete", 1, "b"),
]


@pytest.fixture
def delta(spark):
    """Return a Delta source backed by a mock session that follows the Delta connector's documented behavior."""
    feed = make_feed(spark, *CHANGES).drop("_change_id")

    def mock_reader(**options):
        if options.get("versionAsOf") == 6:
            return Mock(
                table=lambda _: create_small_df(spark, [(1, "c")], TABLE_SCHEMA)
            )
        assert (
            options["readChangeFeed"]
            and 3 <= options["startingVersion"] <= options.get("endingVersion", 6) <= 6
        )
        version_filter = col("_commit_version").between(
            options["startingVersion"], options.get("endingVersion", 6)
        )
        return Mock(table={"`main`.`gold`.`things`": feed.filter(version_filter)}.get)

    history = [(version, commit_time_at(version), "MERGE") for version in range(3, 7)]
    session = Mock(read=Mock(options=mock_reader))
    session.sql.return_value = create_small_df(
        spark, history, "version bigint, timestamp timestamp, operation string"
    )
    return DeltaSource(session, "things", "gold", "main")


def test_range_filters_are_inclusive_and_pushed_down(spark, tmp_path, capsys):
    source = make_source(
        spark,
        tmp_path,
        "things",
        *CHANGES,
        (4, None, 2, "untyped"),
        (4, "other", 2, "odd")
    )
    by_version = source.changes_by_version(3, 4)
    by_time = source.changes_by_time(commit_time_at(3), commit_time_at(4))
    assert (
        row_multiset(by_version.select("value"))
        == row_multiset(by_time.select("value"))
        == row_multiset([("a",), ("b",), ("odd",)])
    )
    by_version.explain("formatted")
    assert "LessThanOrEqual(_commit_version,4)" in capsys.readouterr().out


def test_unreadable_feed_error_includes_table_name(spark, tmp_path):
    # Simulate a corrupt file with invalid bytes.
    (tmp_path / "corrupt").write_bytes(b"this is not Parquet")
    create_small_df(spark, [(1, "a")], TABLE_SCHEMA).write.parquet(
        str(tmp_path / "plain")
    )
    for name in ("absent", "corrupt", "plain"):
        with pytest.raises(FeedError, match="table things"):
            ParquetSource(
                spark, "things", str(tmp_path / name), feed_schema=FEED_SCHEMA
            ).changes_by_version(0, 1)


def test_registry_resolves_sources_by_name_and_layer(spark):
    gold_source = ParquetSource(spark, "things", "unused", layer="gold")
    assert SourceRegistry([gold_source]).table("things", "gold") is gold_source
    with pytest.raises(ConfigError, match="bronze"):
        SourceRegistry([gold_source]).table("things", "bronze")
    with pytest.raises(ConfigError, match="two sources"):
        SourceRegistry(
            [gold_source, ParquetSource(spark, "things", "unused", layer="gold")]
        )
    multi_layer_registry = SourceRegistry(
        [gold_source, ParquetSource(spark, "things", "unused")]
    )
    assert multi_layer_registry.table("things", "gold") is gold_source
    with pytest.raises(ConfigError, match="gold or silver"):
        multi_layer_registry.table("things")


def test_delta_range_reads_stay_within_retained_history(delta):
    assert row_multiset(delta.changes_by_version(4, 4).select("value")) == row_multiset(
        [("b",)]
    )
    assert row_multiset(
        delta.changes_by_time(commit_time_at(3), commit_time_at(5)).select("value")
    ) == row_multiset([("a",), ("b",)])
    assert delta.changes_by_time(commit_time_at(7), commit_time_at(9)).isEmpty()


def test_delta_sync_fails_on_expired_history_without_updating_status(
    spark, delta, tmp_path
):
    store = TableStore(spark, str(tmp_path / "targets"))
    status = FileStatusTable(spark, str(tmp_path), SYNC_STATUS)
    store.save("things", create_small_df(spark, [(1, "old")], TABLE_SCHEMA))
    status.record(("things", "sqlserver", commit_time_at(1)))
    with pytest.raises(RunFailedError, match="table things .* expired"):
        Replicator(ParquetDestination(store), status).sync([WorkItem(delta, ["id"])])
    assert status.get("things", "sqlserver").latest_updated_timestamp == commit_time_at(
        1
    )
    assert row_multiset(store.read("things")) == row_multiset([(1, "old")])
    with pytest.raises(HistoryExpiredError):
        delta.changes_by_version(2, 6)


def test_identical_rows_in_delta_commit_are_not_deduplicated(delta):
    identical_rows_df = delta.changes_by_version(3, 3).union(
        delta.changes_by_version(3, 3)
    )
    assert deduplicate_changes(identical_rows_df).count() == 2


def test_feed_without_change_ids_exports_all_rows_and_syncs_unambiguous_keys(
    spark, tmp_path
):
    identical_rows = [(2, "insert", 1, "a")] * 2
    conflicting_rows = [
        (2, "merge", 2, "b"),
        (2, "merge", 2, None),
        (2, "delete", 2, "b"),
    ]
    resolvable_rows = [
        (1, "merge", 3, "x"),
        (1, "merge", 3, "y"),
        (2, "insert", 3, "c"),
        (2, "delete", 3, "y"),
        (2, "delete", 4, None),
    ]
    make_feed(spark, *identical_rows, *conflicting_rows, *resolvable_rows).drop(
        "_change_id"
    ).write.parquet(str(tmp_path / "feed"))
    source = ParquetSource(spark, "things", str(tmp_path / "feed"))
    exporter = Exporter(
        SourceRegistry([source]), FileStatusTable(spark, str(tmp_path), EXPORT_STATUS)
    )
    assert (
        exporter.export_new(
            ExportSpec("silver", "things", str(tmp_path), keep_change_columns=True),
            commit_time_at(9),
        ).rows
        == 10
    )

    store = TableStore(spark, str(tmp_path / "targets"))
    quarantine = TableStore(spark, str(tmp_path / "conflicts"))
    store.save("things", create_small_df(spark, [(2, "old"), (4, "old")], TABLE_SCHEMA))
    replicator = Replicator(
        ParquetDestination(store), FileStatusTable(spark, str(tmp_path), SYNC_STATUS)
    )
    item = WorkItem(source, ["id"], window=(None, commit_time_at(2)))
    with pytest.raises(
        RunFailedError, match="1 keys of things have conflicting changes"
    ):
        replicator.sync([item])
    for _ in range(2):
        assert replace(replicator, quarantine=quarantine).sync([item])[0].conflicts == 1
        assert row_multiset(store.read("things")) == row_multiset(
            [(1, "a"), (2, "old"), (3, "c")]
        )
        assert row_multiset(
            quarantine.read("things").select(
                "_commit_version", "_change_type", "id", "value"
            )
        ) == row_multiset(conflicting_rows)


def test_row_deleted_and_inserted_in_same_delta_commit_is_retained(delta):
    snapshot, snapshot_time = delta.snapshot(["id"])
    assert (
        row_multiset(get_current_rows(delta.feed(), ["id"]))
        == row_multiset(snapshot)
        == row_multiset([(1, "c")])
    )
    assert snapshot_time == commit_time_at(6)


def test_delta_rejects_operations_requiring_intra_commit_order(spark, delta, tmp_path):
    with pytest.raises(ConfigError, match="no order"):
        delta.ordered_feed()
    with pytest.raises(ConfigError, match="no order"):
        PublishMovements(spark, str(tmp_path), ["id"], "value").start(delta.feed())


def test_temporary_work_cleans_up_only_its_own_folders(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with temporary_work(spark):
        [temp_file] = materialize(spark.range(5).coalesce(1), "own").inputFiles()
        assert Location(spark, temp_file).exists()
    assert existing_df.count() == 3 and not Location(spark, temp_file).exists()


def test_work_folders_are_unique_under_shared_checkpoint_folder():
    session = Mock(conf={CHECKPOINT_SETTING: "hdfs://shared/checkpoints/"})
    assert new_work_folder(session, "job").startswith("hdfs://shared/checkpoints/job-")
    assert new_work_folder(session, "job") != new_work_folder(session, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(ConfigError, match=CHECKPOINT_SETTING):
        new_work_folder(session, "job")
