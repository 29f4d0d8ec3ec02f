"""Tests for sketches, forecasts and commit anomaly scoring."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from changeflow.operators import sketches
from changeflow.operators.anomalies import score_commits
from changeflow.operators.forecast import forecast_daily_rows
from changeflow.queries.estimates import unusual_commits
from changeflow.session import create_small_df
from tests.building import commit_time_at, make_feed

KEY = ["id"]


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    n_rows, row_id = 600_000, col("id")
    key = (
        when(row_id < 200_000, -1)
        .when(row_id < 206_000, -2)
        .when(row_id < 208_900, -3)
        .otherwise(row_id + 2**62)
    )
    feed = spark.range(0, n_rows, 1, 16).select(
        key.alias("id"),
        lit("insert").alias("_change_type"),
        lit(commit_time_at(0)).alias("_commit_timestamp"),
    )
    assert {row.id for row in sketches.find_frequent_keys(feed, "id").collect()} == {
        -1,
        -2,
    }
    for period in sketches.estimate_changed_keys_by_period(feed, KEY).collect():
        assert period.approx_keys == pytest.approx(n_rows - 208_900 + 3, rel=0.05)
    first_bound, *other_bounds = sketches.estimate_key_range_bounds(
        feed, "id", 4
    ).collect()
    assert first_bound.upper_id == -1
    assert [bound.upper_id - 2**62 for bound in other_bounds] == pytest.approx(
        [300_000, 450_000], abs=0.002 * n_rows
    )


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(8)
    counts = [
        max(0, 20 - day + 9 * (day % 7 == 2) + rng.randrange(-3, 4))
        for day in range(23)
    ]
    feed = make_feed(
        spark,
        *[
            (96 * day, "insert", 1, None)
            for day, count in enumerate(counts)
            for _ in range(count)
        ],
    )
    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(30)],
        float,
    )
    expected = design_matrix[23:] @ np.linalg.lstsq(design_matrix[:23], counts)[0]

    actual = sorted(
        forecast_daily_rows(feed, date(2025, 1, 1), date(2025, 1, 23), 7).collect()
    )
    assert [row.forecast_date for row in actual] == [
        date(2025, 1, 24) + timedelta(days) for days in range(7)
    ]
    assert [row.expected_rows for row in actual] == pytest.approx(expected.clip(0))


def test_injected_anomalies_are_detected_and_classified(spark):
    rng = np.random.default_rng(9)
    change_ratios = {"mostly_updates": [0.08, 0.87, 0.05], "only_inserts": [1, 0, 0]}
    normal_commits = [
        (table, *rng.multinomial(rng.integers(20, 400), ratios), None)
        for table, ratios in change_ratios.items()
        for _ in range(300)
    ]
    anomalous_commits = [
        ("mostly_updates", 0, 0, 90, "mass_delete"),
        ("mostly_updates", 150, 0, 160, "overwrite"),
        ("mostly_updates", 0, 2_000, 0, "bulk_update"),
        ("mostly_updates", 300, 0, 0, "bulk_insert"),
        ("only_inserts", 0, 0, 50, "mass_delete"),
        ("only_inserts", 5_000, 0, 0, "surge"),
    ]
    schema = "table_name string, inserts bigint, updates bigint, deletes bigint, planted string"
    scored_df = score_commits(
        create_small_df(spark, normal_commits + anomalous_commits, schema)
    )
    assert (
        scored_df.filter(~scored_df.finding.eqNullSafe(scored_df.planted)).collect()
        == []
    )


def test_anomaly_findings_match_held_out_operation_names(spark, data_root):
    commits = (
        unusual_commits(spark, str(data_root / "sf0.1"))
        .dropna(subset="operation_name")
        .collect()
    )
    expected_findings = {
        "DELETE": "mass_delete",
        "WRITE": "overwrite",
        "UPDATE": "bulk_update",
    }
    bulk_commits = [
        commit for commit in commits if commit.operation_name in expected_findings
    ]
    assert (
        sum(
            commit.finding == expected_findings[commit.operation_name]
            for commit in bulk_commits
        )
        >= 0.9 * len(bulk_commits)
        > 0
    )
    assert sum(
        commit.is_unusual for commit in commits if commit.operation_name == "MERGE"
    ) <= 0.002 * len(commits)
