"""Tests for schema-driven operators."""

from decimal import Decimal

import pytest

from changeflow.errors import ConfigError
from changeflow.operators.align import align_schemas, normalize_column_names
from changeflow.operators.quality import check_text_widths
from changeflow.operators.staging import flatten_to_text
from changeflow.session import create_small_df
from tests.building import row_multiset


def test_align_schemas_produces_matching_columns(spark):
    left_df, right_df = align_schemas(
        create_small_df(spark, [(1, "a")], "Id int, A string"),
        create_small_df(spark, [(2.5, 2)], "`B.c` double, id int"),
    )
    assert (
        left_df.dtypes
        == right_df.dtypes
        == [("Id", "int"), ("A", "string"), ("b.c", "double")]
    )
    assert (left_df.collect(), right_df.collect()) == (
        [(1, "a", None)],
        [(2, None, 2.5)],
    )


def test_normalize_column_names_rejects_collisions(spark):
    assert normalize_column_names(
        create_small_df(spark, [], "` Full Name` string")
    ).columns == ["full name"]
    with pytest.raises(ConfigError, match="name"):
        normalize_column_names(
            create_small_df(spark, [], "` Name` string, name string")
        )


@pytest.mark.parametrize(
    ("switches", "nested", "binary"),
    [
        ({}, '{"x":null}', b"\x01"),
        ({"nested": False, "binary": True}, {"x": None}, "AQ=="),
    ],
)
def test_flatten_to_text_respects_nested_and_binary_options(
    spark, switches, nested, binary
):
    row = (Decimal("1E-10"), True, {"x": None}, b"\x01")
    df = create_small_df(
        spark, [row], "`a.b` decimal(20,10), `c``d` boolean, e struct<x:int>, f binary"
    )
    assert row_multiset(flatten_to_text(df, **switches)) == row_multiset(
        [("0.0000000001", "true", nested, binary)]
    )


def test_text_width_counts_emoji_as_two_code_units(spark):
    df = create_small_df(
        spark,
        [("é嵐", "free text", 1), ("a😀", None, 2)],
        "Code string, note string, id int",
    )
    report_df = check_text_widths(df, {"code": "char(2)", "note": "string"})
    assert row_multiset(report_df) == row_multiset(
        [("Code", 2, 3, 1), ("note", None, 9, 0)]
    )
    assert check_text_widths(df.select("id"), {}).isEmpty()
