"""Compute exact distinct change counts with bitmaps, without deduplicating rows first.

Each block of 64 consecutive change ids is stored as a bitmap with one bit per change.
Duplicates set the same bit, so a block's rows reduce to a few integers before they are shuffled or stored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright, when

from changeflow.changes import CHANGE_ID, CHANGE_KINDS, has_change_type

ID_BLOCK = "id_block"


def id_block(change_id: Column) -> Column:
    return shiftright(change_id, 6).alias(ID_BLOCK)


def id_bit(change_id: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), change_id.bitwiseAND(63).cast("int")
    )


def change_bitmap_columns() -> list[Column]:
    """Return columns that encode a feed row as its `id_block` and a bit in `inserts`, `updates` or `deletes`."""
    bit = id_bit(col(CHANGE_ID))
    bitmaps = [
        when(has_change_type(*types), bit).otherwise(0).alias(kind)
        for kind, types in CHANGE_KINDS.items()
    ]
    return [id_block(col(CHANGE_ID)), *bitmaps]


def bitmap_union_aggs() -> list[Column]:
    """Return the bitwise OR aggregates that merge a block's bitmaps into one row."""
    return [bit_or(kind).alias(kind) for kind in CHANGE_KINDS]
