import base64
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import TimestampType

from changeflow.functions.compare import differing_fields, rows_match
from changeflow.functions.decimals import (
    base64_to_decimal,
    binary_to_decimal,
    decimal_to_binary,
)
from changeflow.functions.serialize import as_base64, as_json, as_text
from changeflow.functions.text import is_blank, standard_name
from changeflow.functions.times import parse_mixed_timestamp, utc_date, utc_hour
from changeflow.session import create_small_df
from tests.by_hand import decode_decimal

FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None)

EDGE_INTEGERS = [
    sign * (base + offset)
    for base in (
        0,
        2**7,
        2**8,
        10**17,
        10**18,
        2**63,
        2**64,
        2**71,
        2**120,
        10**38,
        2**127,
        2**128,
    )
    for offset in (-1, 0, 1)
    for sign in (1, -1)
]


def evaluate(spark, values, data_type, column_fn):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(col("x"))).toArrow()[0].to_pylist()


@pytest.mark.parametrize(("scale", "signed"), [(0, True), (4, False), (20, True)])
@given(arbitrary=st.lists(st.binary(max_size=20), min_size=20))
@FEW_EXAMPLES
def test_binary_to_decimal_matches_reference(spark, scale, signed, arbitrary):
    number_width_pairs = [
        (number, number.bit_length() // 8 + 1 + padding)
        for number in EDGE_INTEGERS
        for padding in (0, 1, 12)
    ]
    values = [
        None,
        b"",
        *arbitrary,
        *(number.to_bytes(width, signed=True) for number, width in number_width_pairs),
    ]
    actual = evaluate(
        spark, values, "binary", lambda x: binary_to_decimal(x, scale, signed=signed)
    )
    assert actual == [decode_decimal(value, scale, signed) for value in values]


def test_binary_to_decimal_returns_null_on_precision_overflow(spark):
    actual = evaluate(
        spark,
        [b"\x03\xe7", b"\x03\xe8"],
        "binary",
        lambda x: binary_to_decimal(x, 1, precision=3),
    )
    assert actual == [Decimal("99.9"), None]


@pytest.mark.parametrize("scale", [0, 3, 10])
@given(arbitrary=st.lists(st.integers(-(10**38) + 1, 10**38 - 1), min_size=20))
@FEW_EXAMPLES
def test_decimal_to_binary_truncates_toward_zero(spark, scale, arbitrary):
    unscaled = [number for number in EDGE_INTEGERS + arbitrary if abs(number) < 10**38]
    truncated = [
        (abs(number) // 10 ** (10 - scale)) * (-1 if number < 0 else 1)
        for number in unscaled
    ]
    values = [Decimal(f"{number}E-10") for number in unscaled]
    actual = evaluate(
        spark, values, "decimal(38,10)", lambda x: decimal_to_binary(x, scale)
    )
    assert actual == [
        number.to_bytes(number.bit_length() // 8 + 1, signed=True)
        for number in truncated
    ]


def test_unsigned_encoding_returns_null_if_negative_after_truncation(spark):
    values = [Decimal("-1.0"), Decimal("-0.5"), Decimal("255.0"), None]
    actual = evaluate(
        spark, values, "decimal(5,1)", lambda x: decimal_to_binary(x, 0, signed=False)
    )
    assert actual == [None, b"\x00", b"\x00\xff", None]


def test_decimals_round_trip_through_base64(spark):
    values = [
        Decimal(f"{number}E-2") for number in EDGE_INTEGERS if abs(number) < 10**38
    ]
    actual = evaluate(
        spark,
        values,
        "decimal(38,2)",
        lambda x: base64_to_decimal(as_base64(decimal_to_binary(x, 2)), 2),
    )
    assert actual == values


def test_base64_has_no_line_breaks(spark):
    data = bytes(range(256))
    assert evaluate(spark, [data, b"", None], "binary", as_base64) == [
        base64.b64encode(data).decode(),
        "",
        None,
    ]


def test_parse_mixed_timestamp_accepts_only_supported_formats(spark):
    valid_cases = {
        "2025-1-2": datetime(2025, 1, 2, tzinfo=UTC),
        "2024-02-29T3:4:5": datetime(2024, 2, 29, 3, 4, 5, tzinfo=UTC),
        "0001-01-01 23:59:59": datetime(1, 1, 1, 23, 59, 59, tzinfo=UTC),
    }
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-02-29",
        "2025-01-02 10:30",
        "2025-01-02 1:2:3.5",
        " 2025-01-02",
        "2025-01-02\n",
    ]
    assert evaluate(
        spark, [*valid_cases, *invalid_inputs], "string", parse_mixed_timestamp
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})

    def convert_timestamp(x):
        return struct(
            utc_date(x), utc_hour(x), as_text(x, TimestampType()), as_json(array(x))
        )

    [actual] = evaluate(
        spark,
        [datetime(2025, 1, 1, 23, 45, 0, 120, UTC)],
        "timestamp",
        convert_timestamp,
    )
    assert list(actual.values()) == [
        date(2025, 1, 1),
        datetime(2025, 1, 1, 23, tzinfo=UTC),
        "2025-01-01 23:45:00.00012",
        '["2025-01-01T23:45:00.000120Z"]',
    ]


def test_text_functions_handle_unicode_whitespace(spark):
    assert evaluate(spark, [" Été Total\t\n"], "string", standard_name) == [
        '"été total"'
    ]
    assert evaluate(spark, [None, "", "　\r", " x"], "string", is_blank) == [
        True,
        True,
        True,
        False,
    ]


def test_standard_and_null_safe_row_equality(spark):
    cases = {
        ((1, math.nan), (1, math.nan)): (True, True, None),
        ((None, 1.0), (None, 1.0)): (None, True, None),
        ((None, 1.0), (1, 1.0)): (None, False, "b"),
        ((None, 1.0), (1, 2.0)): (False, False, "a,b"),
    }
    pairs_df = create_small_df(
        spark, cases, "l struct<b:int,a:double>, r struct<b:int,a:double>"
    )
    args = (pairs_df.l, pairs_df.r, pairs_df.schema["l"].dataType)
    actual = pairs_df.select(
        rows_match(*args, null_safe=False), rows_match(*args), differing_fields(*args)
    ).collect()
    assert actual == list(cases.values())


def test_nested_map_equality_ignores_entry_order(spark):
    def make_row(*entries):
        return {"items": [{"map": list(entries)}, None]}

    cases = [
        (make_row(("a", 1), ("b", None)), make_row(("b", None), ("a", 1))),
        (make_row(("a", 1)), make_row(("a", 2))),
    ]
    struct_type = "struct<items:array<struct<map:map<string,int>>>>"
    pairs_df = create_small_df(spark, cases, f"l {struct_type}, r {struct_type}")
    assert pairs_df.select(
        rows_match(pairs_df.l, pairs_df.r, pairs_df.schema["l"].dataType)
    ).collect() == [(True,), (False,)]
