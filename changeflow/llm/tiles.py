"""All-pairs comparison within a hash bucket, without collecting the bucket in a single task.

Each bucket is partitioned into blocks of bounded size. A tile is one block, or a pair of blocks from the same bucket,
that a task compares as a matrix. Individual pairs are never materialized as rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)


def assign_block(num_blocks: Column) -> Column:
    """Hash a (bucket, id) row to one of `num_blocks` blocks. Each bucket is partitioned differently."""
    return pmod(xxhash64("bucket", "id"), num_blocks)


def explode_into_tiles(
    members: DataFrame, block: Column, num_paired_blocks: Column
) -> DataFrame:
    """Replicate each row once per tile that pairs its block with one of the bucket's first `num_paired_blocks` blocks.

    Adds `tile` and `side` columns. `side` is 0 for a single-block tile and -1 or 1 otherwise.
    """
    own = col("own_block")
    other = col("other_block")
    exploded = members.select(
        "*",
        block.alias("own_block"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("other_block"),
    )
    tile_id = xxhash64("bucket", least(own, other), greatest(own, other))
    return exploded.select(
        *members.columns,
        tile_id.alias("tile"),
        signum(own - other).cast("byte").alias("side")
    )
