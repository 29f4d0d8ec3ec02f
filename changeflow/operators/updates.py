"""Analyze updates in a change feed using their pre-images and post-images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    try_add,
    when,
)

from changeflow.changes import (
    CHANGE_ID,
    COMMIT_TIME,
    COMMIT_VERSION,
    POST_IMAGE,
    PRE_IMAGE,
    source_columns,
    has_change_type,
)
from changeflow.functions.columns import columns
from changeflow.functions.compare import differing_fields, rows_match


def update_id() -> Column:
    """Return the ID shared by both images of an update, which is the post-image's change ID."""
    return try_add(col(CHANGE_ID), has_change_type(PRE_IMAGE).cast("bigint"))


def pair_images(feed: DataFrame) -> DataFrame:
    """Return one row per update with both images: the post-image's ID and commit, `before` and `after`.

    Using groupBy instead of a self-join scans the feed once and deduplicates before the shuffle.
    """
    image = struct(*columns(source_columns(feed)))

    def any_value_for(change_type: str, value: Column) -> Column:
        return any_value(when(has_change_type(change_type), value), True)

    return (
        feed.filter(has_change_type(PRE_IMAGE, POST_IMAGE))
        .groupBy(update_id().alias(CHANGE_ID), COMMIT_VERSION)
        .agg(
            any_value_for(POST_IMAGE, col(COMMIT_TIME)).alias(COMMIT_TIME),
            any_value_for(PRE_IMAGE, image).alias("before"),
            any_value_for(POST_IMAGE, image).alias("after"),
        )
        .filter(col("before").isNotNull() & col("after").isNotNull())
    )


def find_unpaired_images(feed: DataFrame) -> DataFrame:
    """Return deduplicated update images that have no matching pre-image or post-image in the feed."""
    is_unpaired = F.min(has_change_type(PRE_IMAGE)) == F.max(has_change_type(PRE_IMAGE))
    return (
        feed.filter(has_change_type(PRE_IMAGE, POST_IMAGE))
        .groupBy(update_id(), COMMIT_VERSION)
        .agg(
            any_value(struct(*columns(feed.columns))).alias("image"),
            is_unpaired.alias("is_alone"),
        )
        .filter("is_alone")
        .select("image.*")
    )


def audit_updates(feed: DataFrame) -> DataFrame:
    """Return the output of `pair_images` plus `changed_columns`, which is null for no-op updates."""
    updates = pair_images(feed)
    fields = updates.schema["after"].dataType
    return updates.withColumn(
        "changed_columns", differing_fields(col("before"), col("after"), fields)
    )


def compute_column_churn(feed: DataFrame) -> DataFrame:
    """Count how often updates change each source column.

    `updates` is the total, `changed_in` counts updates that changed the column, and `changed_alone`
    counts those that changed only that column. A destination that omits the column could skip
    the `changed_alone` updates.
    """
    updates = pair_images(feed)
    before = col("before")
    after = col("after")
    fields = updates.schema["after"].dataType
    change_flags = array(*[~rows_match(before, after, [field]) for field in fields])
    changed = col("changed")
    is_single_column_change = size(array_remove(changed, False)) == 1
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("updates"),
            count_if(changed[index]).alias("changed_in"),
            count_if(changed[index] & col("is_single")).alias("changed_alone"),
        )
        for index, name in enumerate(fields.names)
    ]
    flagged = updates.select(change_flags.alias("changed")).withColumn(
        "is_single", is_single_column_change
    )
    return flagged.agg(array(*column_stats).alias("churn")).select(inline("churn"))
