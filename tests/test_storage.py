"""Test jobs on a non-local file system without concat support, using a Hadoop ViewFs mount of a local folder."""

from uuid import uuid4

import pytest

from changeflow.jobs.upkeep import merge_into
from changeflow.plans.progress import EXPORT_STATUS
from changeflow.session import create_small_df
from changeflow.sinks.files import FORMATS, read_files, write_file
from changeflow.sinks.folders import ChangeLog, get_version_range_starts
from changeflow.sinks.rewrite import write_table
from changeflow.sinks.status import FileStatusTable
from changeflow.sinks.tables import Partitioning, TableStore
from changeflow.storage import Location
from tests.building import TABLE_SCHEMA, commit_time_at, row_multiset, make_feed


@pytest.fixture(params=["viewfs", "basicfs"])
def root(request, configure, tmp_path):
    """Return a mounted root URI. Like some connectors, the test-only `basicfs` scheme has only Hadoop's older API."""
    mount_table = f"view{uuid4().hex}"
    configure(
        {
            "fs.basicfs.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
            f"fs.viewfs.mounttable.{mount_table}.link./lake": tmp_path.as_uri(),
        }
    )
    return f"{request.param}://{mount_table}/lake"


@pytest.mark.parametrize("output_format", FORMATS)
def test_writes_and_overwrites_single_file(spark, root, output_format):
    path = f"{root}/out.{output_format}"
    for rows in ([(0, "old")], [(key, "new") for key in range(20)], []):
        write_file(create_small_df(spark, rows, TABLE_SCHEMA), path, output_format)
        assert row_multiset(
            read_files(spark, [path], output_format, TABLE_SCHEMA)
        ) == row_multiset(rows)


@pytest.mark.parametrize("root", ["viewfs"], indirect=True)
def test_publish_respects_replace_flag_when_plain_rename_fails(
    spark, root, monkeypatch
):
    file = Location(spark, f"{root}/note").write_text("old")
    monkeypatch.setattr(Location, "_renamed", lambda source, target: False)
    with pytest.raises(FileExistsError):
        file.publish_text("new")
    assert file.read_text() == "old"
    file.publish_text("new", replace=True)
    assert file.read_text() == "new"


def test_status_table_keeps_latest_record(spark, root):
    status = FileStatusTable(spark, root, EXPORT_STATUS)
    status.record(
        ("things", "s3", commit_time_at(1), 1), ("things", "s3", commit_time_at(2), 2)
    )
    assert row_multiset(status.read()) == row_multiset(
        [("things", "s3", commit_time_at(2), 2)]
    )


def test_merges_into_partitioned_table(spark, root):
    store = TableStore(spark, root)
    df = create_small_df(spark, [(1, "a/b"), (2, "c")], TABLE_SCHEMA)
    store.publish({"things": write_table(store, df, Partitioning("shelf", "value"))})
    merge_into(store, "things", make_feed(spark, (1, "merge", 1, "d")), ["id"])
    assert row_multiset(store.read("things")) == row_multiset([(1, "d"), (2, "c")])


def test_change_log_append_is_idempotent(spark, root):
    log = ChangeLog(spark, f"{root}/log")
    feed = make_feed(spark, (1, "insert", 1, "a"), (250, "delete", 1, "a"))
    log.declare(feed.schema)
    for _ in range(2):
        log.add_unseen(feed, get_version_range_starts(feed))
    assert row_multiset(log.read()) == row_multiset(feed)
