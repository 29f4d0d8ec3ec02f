"""End-to-end CLI tests, from a settings file to delivered data."""

import json
from uuid import uuid4

import pytest

from changeflow.cli import main
from changeflow.errors import ConfigError
from changeflow.plans.progress import EXPORT_STATUS
from changeflow.session import create_small_df
from changeflow.settings import Settings
from changeflow.streaming.deliver import ApplyChanges
from tests.building import commit_time_at, row_multiset, make_source

# The bucket names and credentials are dummy test values.
CONFIG_TEMPLATE = """
[[sources]]
name = "things"
feed_path = "{folder}/things"

[status]
path = "{folder}/status"

[destination]
url = "jdbc:derby:memory:{database};create=true"
schema = "silver"
options = {{ user = "$LOADER_NAME" }}

[groups]
s3_root = "{folder}/buckets/"

[groups.overrides.partners]
name_form = "from_version"

[exports]
retry = {{ attempts = 1 }}

[[deliveries]]
group_name = "warehouse"
destination_type = "sqlserver"
source_table = "things"
merge_keys = ["id"]

[[deliveries]]
group_name = "partners"
destination_type = "s3"
layer = "silver"
source_table = "things"
output_format = "json"
bucket_url = "s3://made-up-bucket//reports/"
"""


@pytest.fixture
def settings(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("LOADER_NAME", "loader")
    make_source(spark, tmp_path, "things", (1, "insert", 1, "a"), (2, "insert", 2, "b"))
    path = tmp_path / "settings.toml"
    path.write_text(CONFIG_TEMPLATE.format(folder=tmp_path, database=uuid4().hex))
    return path


def target(spark, settings_path, table="things"):
    return row_multiset(
        Settings.read(spark, settings_path).replicator().destination.read(table)
    )


def outcomes(capsys) -> list[list[str]]:
    return [line.split("\t")[4:6] for line in capsys.readouterr().out.splitlines()[1:]]


def test_groups_run_initial_load_then_incremental_sync_and_export(
    spark, tmp_path, settings, capsys
):
    assert main(["run", str(settings), "--plan-only"]) == 0
    assert outcomes(capsys) == [["load", ""], ["export", ""]]
    assert main(["run", str(settings)]) == 0
    assert outcomes(capsys) == [["loaded", ""], ["exported", ""]]

    make_source(spark, tmp_path, "things", (3, "delete", 1, "a"))
    assert main(["run", str(settings), "--group", "warehouse"]) == 0
    assert outcomes(capsys) == [["synced", ""]]
    assert main(["run", str(settings)]) == 0
    assert outcomes(capsys) == [["up_to_date", ""], ["exported", ""]]

    assert target(spark, settings) == row_multiset([(2, "b")])
    files = sorted((tmp_path / "buckets/made-up-bucket/reports/things").iterdir())
    assert [path.name for path in files] == [
        "things_from_000000000001.json",
        "things_from_000000000003.json",
    ]
    assert [len(json.loads(path.read_text())) for path in files] == [2, 1]


def test_invalid_deliveries_fail_run_without_blocking_others(settings, capsys):
    entry_template = '\n[[deliveries]]\ndestination_type = "{}"\nsource_table = "{}"\nlayer = "silver"\n'
    invalid_entries = [
        ("ftp", "things"),
        ("s3", "things"),
        ("s3", "unheard_of"),
        ("sqlserver", "things"),
        ("s3", "lost"),
    ]
    missing_source = (
        f'\n[[sources]]\nname = "lost"\nfeed_path = "{settings.parent}/absent"\n'
    )
    settings.write_text(
        settings.read_text()
        + missing_source
        + "".join(entry_template.format(*entry) for entry in invalid_entries)
    )
    assert main(["run", str(settings)]) == 1
    assert outcomes(capsys) == [
        ["loaded", ""],
        ["exported", ""],
        ["invalid", "bad_destination"],
        ["invalid", "listed_twice"],
        ["unavailable", "no_source"],
        ["invalid", "no_keys"],
        ["unavailable", "unreadable_history"],
    ]


def test_status_reports_delivery_backlog(settings, capsys):
    assert (
        main(["load", str(settings), "things", "--keys", "id"])
        == main(["status", str(settings)])
        == 0
    )
    status_rows = [
        line.split("\t")[:4] for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert status_rows == [
        ["things", "s3", "2", "2"],
        ["things", "sqlserver", "0", "0"],
    ]


def test_check_fails_on_duplicate_feed_row(spark, tmp_path, settings, capsys):
    check_args = ["check", str(settings), "things", "--keys", "id"]
    assert main(check_args) == 0
    make_source(spark, tmp_path, "things", (1, "insert", 1, "a"))
    assert main(check_args) == 1
    assert capsys.readouterr().out.endswith("cases\nrows\trepeat\t1\n")


def test_single_table_commands(spark, tmp_path, settings):
    table_args = [str(settings), "things"]
    assert main(["sync", *table_args, "--keys", "id", "--target", "copy"]) == 1
    assert main(["load", *table_args, "--keys", "id", "--target", "copy"]) == 0
    make_source(spark, tmp_path, "things", (3, "merge", 1, "c"))
    assert (
        main(
            ["sync", *table_args, "--keys", "id", "--target", "copy", "--commits", "1"]
        )
        == 0
    )
    assert target(spark, settings, "copy") == row_multiset([(1, "c"), (2, "b")])

    options = [
        "--format",
        "csv",
        "--name-form",
        "{table}",
        "--versions",
        "2",
        "2",
        "--verify",
    ]
    assert main(["export", *table_args, f"{tmp_path}/out", *options]) == 0
    assert (tmp_path / "out/things/things.csv").read_text() == "id,value\n2,b\n"

    assert (
        main(["stream", *table_args, "movements", f"{tmp_path}/moves", "--keys", "id"])
        == 1
    )
    assert (
        main(["stream", *table_args, "apply", f"{tmp_path}/live", "--keys", "id"]) == 0
    )
    streamed_df = ApplyChanges(spark, f"{tmp_path}/live", ["id"]).read()
    assert row_multiset(streamed_df.select("id", "value")) == target(
        spark, settings, "copy"
    )


def test_export_resumes_from_legacy_pipeline_status(spark, tmp_path, settings):
    create_small_df(
        spark, [("things", "s3", commit_time_at(1), 1)], EXPORT_STATUS.schema
    ).createOrReplaceTempView("old_progress")
    settings.write_text(
        settings.read_text() + '\n[initial_status]\nexport_status = "old_progress"\n'
    )
    options = [
        "--format",
        "csv",
        "--name-form",
        "{table}",
        "--option",
        "header",
        "false",
    ]
    assert main(["export", str(settings), "things", f"{tmp_path}/out", *options]) == 0
    assert (tmp_path / "out/things/things.csv").read_text() == "2,b\n"


def test_parquet_targets_use_configured_partitioning(spark, tmp_path, settings):
    prefix, _, remainder = settings.read_text().partition("[destination]\n")
    parquet_config = f'path = "{tmp_path}/targets"\npartitioning.things = {{ name = "parity", expression = "id % 2" }}\n'
    settings.write_text(
        f"{prefix}[destination]\n{parquet_config}{remainder[remainder.index('[groups]') :]}"
    )
    assert main(["load", str(settings), "things", "--keys", "id"]) == 0
    assert sorted(path.name for path in tmp_path.glob("targets/data/*/parity=*")) == [
        "parity=0",
        "parity=1",
    ]
    assert target(spark, settings) == row_multiset([(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("feed_path", "feed_pth", "feed_pth"),
        ("merge_keys", "keys", "keys"),
        ("$LOADER_NAME", "$UNSET_NAME", "UNSET_NAME"),
        ("name_form", "naming", "naming"),
        ("attempts", "tries", "tries"),
    ],
)
def test_config_error_identifies_invalid_setting(
    spark, settings, right, wrong, complaint
):
    settings.write_text(settings.read_text().replace(right, wrong))
    with pytest.raises(ConfigError, match=complaint):
        parsed_settings = Settings.read(spark, settings)
        parsed_settings.deliveries()
        parsed_settings.group_runner()


def test_layers_store_status_in_separate_catalog_schemas(spark, tmp_path, capsys):
    prefix = f"run_{uuid4().hex}"
    path = tmp_path / "layers.toml"
    config = f'status.catalog_schema = "{prefix}_{{layer}}"\ngroups.s3_root = "{tmp_path}/"\n'
    config += f'destination.path = "{tmp_path}/targets/{{layer}}"\n'
    for version, layer in enumerate(["bronze", "silver"], 1):
        make_source(spark, tmp_path / layer, "things", (version, "insert", 1, layer))
        entry = f'[[deliveries]]\nlayer = "{layer}"\nsource_table = "things"\n'
        config += f'[[sources]]\nname = "things"\nlayer = "{layer}"\nfeed_path = "{tmp_path}/{layer}/things"\n'
        config += f'{entry}destination_type = "s3"\nbucket_url = "s3://out-{layer}"\n'
        config += f'{entry}destination_type = "sqlserver"\nmerge_keys = ["id"]\n'
    path.write_text(config)
    assert main(["run", str(path)]) == 0
    assert outcomes(capsys) == [["exported", ""], ["loaded", ""]] * 2
    for version, layer in enumerate(["bronze", "silver"], 1):
        assert spark.sql(
            f"SELECT last_processed_version FROM {prefix}_{layer}.export_status"
        ).collect() == [(version,)]
    assert main(["sync", str(path), "things", "--keys", "id"]) == 1
    assert main(["sync", str(path), "bronze.things", "--keys", "id"]) == 0

    path.write_text(config.replace("targets/{layer}", "targets"))
    assert main(["run", str(path)]) == 1


def test_sync_expires_own_snapshots_and_earlier_ones_are_listed_as_leftovers(
    spark, tmp_path, capsys
):
    path = tmp_path / "parquet.toml"
    data_dir = tmp_path / "targets/data"
    paths_config = (
        f'status.path = "{tmp_path}/status"\ndestination.path = "{tmp_path}/targets"\n'
    )
    path.write_text(
        f'{paths_config}[[sources]]\nname = "things"\nfeed_path = "{tmp_path}/things"\n'
    )
    make_source(spark, tmp_path, "things", (1, "insert", 1, "a"))
    assert main(["load", str(path), "things", "--keys", "id"]) == 0
    [initial_snapshot] = data_dir.iterdir()

    make_source(
        spark,
        tmp_path,
        "things",
        *[(version, "merge", 1, str(version)) for version in (2, 3, 4)],
    )
    assert (
        main(
            ["sync", str(path), "things", "--keys", "id", "--commits", "1", "--expire"]
        )
        == 0
    )
    assert len(list(data_dir.iterdir())) == 2 and target(spark, path) == row_multiset(
        [(1, "4")]
    )
    capsys.readouterr()
    assert main(["leftovers", str(path)]) == 0
    assert capsys.readouterr().out.split() == [f"file:{initial_snapshot}"]
