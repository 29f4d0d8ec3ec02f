"""Pure Python reference checks for queries whose expected results cannot be expressed in SQL.

Each check is named after its query and takes the result rows and a function that reads a table's rows.
"""

import base64
import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from changeflow.queries.lake import TABLE_KEYS, SCHEMAS, get_dataset_name
from tests.comparing import hashable

UPSERTS = ("insert", "update_postimage", "merge")
CHANGES = (*UPSERTS, "delete")


def decode_decimal(
    data: bytes | None, scale: int, signed: bool = True
) -> Decimal | None:
    if data is None:
        return None
    unscaled = int.from_bytes(data, signed=signed)
    return Decimal(f"{unscaled}E-{scale}") if abs(unscaled) < 10**38 else None


def staging_projection(result, table):
    def to_staging_value(value):
        if isinstance(value, dict | list | bool):
            return _to_json(value)
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
        return (
            value if value is None or isinstance(value, bytes | float) else str(value)
        )

    assert not {"nan", "inf", "-inf"} & {row["risk_score"] for row in result}
    parsed_rows = [
        {**row, "risk_score": row["risk_score"] and float(row["risk_score"])}
        for row in result
    ]
    _assert_same_rows(
        parsed_rows,
        [map(to_staging_value, row.values()) for row in table("account_changes")],
    )


def serialize_complex(result, table):
    def build_expected_row(row):
        extras = None if row["extras"] is None else dict(row["extras"])
        json_values = [
            None if value is None else _to_json(value)
            for value in (row["line_items"], extras)
        ]
        return row["_change_id"], row["payment_id"], *json_values

    _assert_same_rows(result, map(build_expected_row, table("payment_changes")))


def binary_to_decimal(result, table):
    rows = [
        (row["_change_id"], row["amount_bytes"]) for row in table("payment_changes")
    ]
    _assert_same_rows(
        result,
        [
            (change_id, decode_decimal(data, 4), decode_decimal(data, 4, signed=False))
            for change_id, data in rows
        ],
    )


def base64_to_decimal(result, table):
    def decode_fee(encoded):
        if encoded is None:
            return None, "missing"
        if len(encoded) % 4 or not re.fullmatch("[A-Za-z0-9+/]*=?=?", encoded):
            return None, "malformed"
        fee = decode_decimal(base64.b64decode(encoded), 2)
        return fee, "overflow" if fee is None else None

    _assert_same_rows(
        result,
        [
            (row["_change_id"], *decode_fee(row["fee_base64"]))
            for row in table("payment_changes")
        ],
    )


def load_with_transform(result, table):
    changes = sorted(
        _changes(table, "payments"),
        key=lambda row: (row["_commit_timestamp"], row["_change_id"]),
    )
    current_rows = [
        row
        for row in {row["payment_id"]: row for row in changes}.values()
        if row["_change_type"] != "delete"
    ]
    expected = [
        (
            row["payment_id"],
            row["account_id"],
            decode_decimal(row["amount_bytes"], 4),
            row["receipt_uri"],
        )
        for row in current_rows
    ]
    _assert_same_rows(result, expected)


def column_churn(result, table):
    def normalize_value(row, name):
        return hashable(
            sorted(row[name]) if name == "extras" and row[name] else row[name]
        )

    expected = []
    for name in TABLE_KEYS:
        rows_by_id = {
            row["_change_id"]: row for row in table(get_dataset_name(name, "changes"))
        }
        pairs = [
            (rows_by_id[change_id - 1], post)
            for change_id, post in rows_by_id.items()
            if change_id - 1 in rows_by_id
        ]
        source_columns = _get_source_columns(name)
        changed_column_sets = [
            {
                column
                for column in source_columns
                if normalize_value(pre, column) != normalize_value(post, column)
            }
            for pre, post in pairs
            if (pre["_change_type"], post["_change_type"])
            == ("update_preimage", "update_postimage")
            and pre["_commit_version"] == post["_commit_version"]
        ]
        for column in source_columns:
            change_count = sum(
                column in changed_columns for changed_columns in changed_column_sets
            )
            expected.append(
                (
                    name,
                    column,
                    len(changed_column_sets),
                    change_count,
                    changed_column_sets.count({column}),
                )
            )
    _assert_same_rows(result, expected)


def text_width_check(result, table):
    schema_rows = sorted(table("source_columns"), key=lambda row: -row["row_no"])
    declared_types = {
        (row["table_name"], row["col_name"].strip().lower()): row["data_type"]
        for row in schema_rows
    }
    expected = []
    for name in TABLE_KEYS:
        rows = [
            row
            for row in table(get_dataset_name(name, "changes"))
            if row["_change_type"] in UPSERTS
        ]
        for column in (
            column
            for column, data_type in _get_source_columns(name).items()
            if data_type == "string"
        ):
            width_match = re.fullmatch(
                r"(var)?char\((\d+)\)", declared_types.get((name, column), "")
            )
            width = width_match and int(width_match[2])
            lengths = [
                len(row[column].encode("utf-16-le")) // 2
                for row in rows
                if row[column] is not None
            ]
            overflow_count = (
                sum(length > width for length in lengths) if width_match else 0
            )
            expected.append(
                (name, column, width, max(lengths, default=None), overflow_count)
            )
    _assert_same_rows(result, expected)


def approx_changed_keys(result, table):
    keys_by_period = defaultdict(list)
    for name, keys in TABLE_KEYS.items():
        changes = [
            (row["_commit_timestamp"].date(), tuple(row[key] for key in keys))
            for row in _changes(table, name)
        ]
        first_day = min((day for day, _ in changes), default=None)
        for day, key in changes:
            for grain, start in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", first_day),
            ):
                keys_by_period[name, grain, start].append(key)
    assert len(result) == len(keys_by_period)
    for row in result:
        keys = keys_by_period.pop(
            (row["table_name"], row["grain"], row["period_start"])
        )
        assert row["change_rows"] == len(keys)
        assert abs(row["approx_keys"] - len(set(keys))) <= max(0.05 * len(set(keys)), 2)


def approx_hot_keys(result, table):
    counts = Counter(
        row["account_id"]
        for row in table("account_changes")
        if row["account_id"] is not None
    )
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row["account_id"] for row in result
    }
    for row in result:
        assert row["total_rows"] == total
        assert (
            counts[row["account_id"]]
            >= 0.005 * total
            >= abs(row["approx_rows"] - counts[row["account_id"]])
        )


def approx_commit_delay(result, table):
    for name in ("accounts", "coverages"):
        upserts = [
            row
            for row in table(get_dataset_name(name, "changes"))
            if row["_change_type"] in UPSERTS and row["updated_at"]
        ]
        delays = [
            (row["_commit_timestamp"] - row["updated_at"]) // timedelta(microseconds=1)
            for row in upserts
        ]
        table_results = [row for row in result if row["table_name"] == name]
        actual = {
            row["percentile_no"] / 100: (row["delay_micros"], row["row_count"])
            for row in table_results
        }
        _assert_quantiles(actual, [0.5, 0.9, 0.99], delays, 0.002)


def approx_key_ranges(result, table):
    ids = [
        row["account_id"]
        for row in table("account_snapshot")
        if row["account_id"] is not None
    ]
    actual = {
        row["cut_no"] / 16: (row["upper_account_id"], row["total_rows"])
        for row in result
    }
    _assert_quantiles(actual, [cut / 16 for cut in range(1, 16)], ids, 0.005)


def unusual_commits(result, table):
    commits = {
        (name, row["_commit_version"])
        for name in TABLE_KEYS
        for row in _changes(table, name, keyed=False)
    }
    assert sorted(
        (row["table_name"], row["commit_version"]) for row in result
    ) == sorted(commits)
    assert all(
        math.isfinite(row["mix_score"]) and row["is_unusual"] == bool(row["finding"])
        for row in result
    )
    assert sum(row["is_unusual"] for row in result) <= 0.02 * len(result)


def run_configured_groups(result, table):
    assert sorted(row["entry_id"] for row in result) == sorted(
        row["entry_id"] for row in table("outbound_config")
    )
    delivered = [
        row for row in result if row["outcome"] in ("loaded", "synced", "exported")
    ]
    assert bool(delivered) == bool(result)
    assert len(
        {(row["source_table"], row["destination_type"]) for row in delivered}
    ) == len(delivered)
    assert all(
        row["detail"]
        for row in result
        if row["outcome"] in ("invalid", "unavailable", "failed")
    )
    for row in delivered:
        commits = [
            commit
            for commit in table("commit_history")
            if commit["table_name"] == row["source_table"]
        ]
        if row["outcome"] == "synced":
            assert row["synced_to"] == max(
                commit["commit_timestamp"] for commit in commits
            )
        if row["outcome"] == "exported" and row["rows_written"]:
            feed = table(get_dataset_name(row["source_table"], "changes"))
            exported = [
                change
                for change in feed
                if change["_change_type"] not in (None, "update_preimage")
            ]
            versions = {change["_commit_version"] for change in exported}
            max_history_version = max(commit["commit_version"] for commit in commits)
            assert row["exported_version"] == max(
                version for version in versions if version <= max_history_version
            )


def _changes(table, name: str, keyed: bool = True) -> list[dict]:
    rows = [
        row
        for row in table(get_dataset_name(name, "changes"))
        if row["_change_type"] in CHANGES
    ]
    return [
        row
        for row in rows
        if not keyed or all(row[key] is not None for key in TABLE_KEYS[name])
    ]


def _get_source_columns(name: str) -> dict[str, str]:
    return dict(
        field.split()
        for field in SCHEMAS[get_dataset_name(name, "changes")].split(", ")
        if not field.startswith("_")
    )


def _to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def _assert_same_rows(result: list[dict], expected) -> None:
    actual_counts = Counter(hashable(tuple(row.values())) for row in result)
    expected_counts = Counter(hashable(tuple(row)) for row in expected)
    assert (
        list(actual_counts - expected_counts)[:2],
        list(expected_counts - actual_counts)[:2],
    ) == ([], [])


def _assert_quantiles(
    actual: dict, probabilities: list[float], values: list[int], relative_error: float
) -> None:
    values = sorted(values)
    assert sorted(actual) == (probabilities if values else [])
    assert [actual[probability] for probability in sorted(actual)] == sorted(
        actual.values()
    )
    for probability, (value, count) in actual.items():
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        rank_tolerance = relative_error * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * count
            <= max_rank + rank_tolerance
        )
