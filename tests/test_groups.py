"""Tests for interactions between delivery entries in a configuration."""

from dataclasses import replace

import pytest

from changeflow.errors import ConfigError
from changeflow.settings import Settings
from tests.building import commit_time_at, make_source


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that loads (group, source, target) entries into Parquet and returns each (outcome, detail)."""
    sources = [
        make_source(spark, tmp_path, name, (1, "insert", 1, name))
        for name in ("first", "second")
    ]

    def run_entries(*entries, groups=(), **options):
        defaults = {"destination_type": "sqlserver", "merge_keys": ["id"]}
        field_names = ("group_name", "source_table", "target_table")
        config = {
            "sources": [
                {"name": source.name, "feed_path": source.feed_path}
                for source in sources
            ],
            "status": {"path": f"{tmp_path}/status"},
            "destination": {"path": f"{tmp_path}/targets"},
            "deliveries": [
                defaults | dict(zip(field_names, entry, strict=True))
                for entry in entries
            ],
        }
        settings = Settings(spark, config)
        runner = replace(settings.group_runner(), **options)
        report_df = runner.run(
            settings.deliveries(), settings.history(), commit_time_at(2), groups
        )
        return [(entry.outcome, entry.detail) for entry in sorted(report_df.collect())]

    return run_entries


def test_duplicate_target_is_rejected_instead_of_overwritten(run):
    assert run(("a", "first", "copy"), ("b", "second", "COPY")) == [
        ("loaded", None),
        ("invalid", "shared_target"),
    ]


def test_atomic_group_with_missing_source_fails_without_blocking_other_groups(run):
    entries = [("a", "first", None), ("a", "unheard_of", None), ("b", "second", None)]
    expected = [
        ("failed", "incomplete_group"),
        ("unavailable", "no_source"),
        ("loaded", None),
    ]
    assert run(*entries, rollback_on_error=True) == expected


def test_rejects_unknown_groups_and_group_settings(run):
    with pytest.raises(ConfigError, match="no group b"):
        run(("a", "first", None), groups=["a", "b"])
    with pytest.raises(ConfigError, match="no setting colour"):
        run(("a", "first", None), overrides={"a": {"colour": "red"}})
