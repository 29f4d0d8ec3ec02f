"""Change feed schema: the source table's columns plus four CDC metadata columns.

`_change_id` is a row's position in the log, so rows with the same ID are duplicates.
An update is two rows in one commit: the pre-image, followed by the post-image with the next ID.

Some sources have no change ID: they deliver every row exactly once, and rows within a commit are unordered.
They are assigned a synthetic ID, which can rank changes but cannot deduplicate them or pair pre- and post-images.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod

CHANGE_ID = "_change_id"
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIME = "_commit_timestamp"

CHANGE_COLUMNS = (CHANGE_ID, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIME)
LOG_ORDER = (COMMIT_TIME, CHANGE_ID)

# Column metadata that marks `_change_id` as synthetic.
SYNTHETIC_ID_METADATA = {"stand_in": True}

# Values of `_change_type`. A merge carries new values and has no pre-image.
INSERT = "insert"
PRE_IMAGE = "update_preimage"
POST_IMAGE = "update_postimage"
MERGE = "merge"
DELETE = "delete"

UPDATES = (POST_IMAGE, MERGE)
UPSERTS = (INSERT, *UPDATES)

# Maps each category counted in reports to its change types.
CHANGE_KINDS = {"inserts": (INSERT,), "updates": UPDATES, "deletes": (DELETE,)}

# An ingested log is partitioned by version range. Each partition is named after its first version: versions_from=200.
VERSIONS_FROM = "versions_from"
VERSIONS_PER_FOLDER = 100


def has_change_type(*change_types: str) -> Column:
    """Return whether a row has one of the given change types, or null if its type is null."""
    return col(CHANGE_TYPE).isin(*change_types)


def is_change() -> Column:
    """Match the rows that a merge applies: upserts and deletes."""
    return has_change_type(*UPSERTS, DELETE)


def has_known_type() -> Column:
    """Match upserts, deletes and pre-images."""
    return has_change_type(*UPSERTS, DELETE, PRE_IMAGE)


def is_deliverable() -> Column:
    """Match the rows that a standard feed read returns: any non-null change type except pre-images."""
    return col(CHANGE_TYPE) != PRE_IMAGE


def version_partition() -> Column:
    """Return a row's partition value in an ingested log: the first version of its version range."""
    return col(COMMIT_VERSION) - pmod(COMMIT_VERSION, VERSIONS_PER_FOLDER)


def source_columns(feed_df: DataFrame) -> list[str]:
    """Return the column names in order, excluding the CDC metadata columns."""
    return [name for name in feed_df.columns if name not in CHANGE_COLUMNS]


def has_log_order(feed_df: DataFrame) -> bool:
    """Return whether the feed's change IDs are log positions rather than synthetic IDs."""
    return (
        not SYNTHETIC_ID_METADATA.items() <= feed_df.schema[CHANGE_ID].metadata.items()
    )


def deduplicate_changes(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by change ID, unless it is synthetic. Partial aggregation drops duplicates before the shuffle."""
    return feed_df.dropDuplicates([CHANGE_ID]) if has_log_order(feed_df) else feed_df
