"""Handle rekeys: updates that change a merge key. A merge sees only the new key, leaving a stale row at the old one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, desc, lit, struct

from changeflow.changes import (
    CHANGE_COLUMNS,
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    UPSERTS,
    has_known_type,
    has_change_type,
)
from changeflow.functions.columns import all_not_null, columns
from changeflow.functions.compare import row_struct
from changeflow.operators.joins import lookup_join, filter_by_keys
from changeflow.operators.skew import distinct_keys, first_per_key
from changeflow.operators.staging import drop_change_columns
from changeflow.operators.timeline import look_ahead
from changeflow.operators.updates import pair_images
from changeflow.session import new_work_folder, materialize


def find_rekeys(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find updates whose key differs between the `before` and `after` structs, ignoring keys that contain nulls."""
    images = feed.select(*CHANGE_COLUMNS, *columns(keys)).filter(all_not_null(keys))
    return pair_images(images).filter(col("before") != col("after"))


def add_rekey_deletes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a delete of the old key for every rekey in the feed, so that a merge leaves no stale rows.

    The delete uses the pre-image's log position, so a row that reuses the old key later is preserved. If a row took
    the key earlier in the same commit, as when keys are swapped or shifted, its upsert is emitted instead of the delete.
    Rows are identified by value, so two rows with identical non-key columns are treated as one row rekeyed twice.
    """
    join_keys = [*keys, COMMIT_VERSION]
    rekeys = materialize(find_rekeys(feed, keys), "rekeys")
    old_keys = rekeys.select(
        (col(CHANGE_ID) - 1).alias(CHANGE_ID), "before.*", COMMIT_VERSION, COMMIT_TIME
    )
    old_key_changes = materialize(
        filter_by_keys(
            feed.filter(has_known_type()), distinct_keys(old_keys, join_keys), join_keys
        ),
        "rekeys",
    )
    new_keys = rekeys.select("after.*", COMMIT_VERSION).union(
        old_key_changes.filter(has_change_type(INSERT)).select(*columns(join_keys))
    )
    reused_key_changes = lookup_join(
        old_key_changes, new_keys.distinct(), join_keys, "left_semi"
    )
    synthetic_changes = lookup_join(
        old_keys, _get_surviving_upserts(reused_key_changes, join_keys), join_keys
    ).fillna({CHANGE_TYPE: DELETE})
    return feed.unionByName(synthetic_changes)


def _get_surviving_upserts(changes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the latest upsert per key and commit that is not superseded by a later matching pre-image or delete."""
    source_values = drop_change_columns(changes)
    latest_first = [desc(CHANGE_ID)]
    latest_per_value = first_per_key(
        changes.withColumn("_values", row_struct(source_values)),
        ["_values", COMMIT_VERSION],
        latest_first,
    )
    return first_per_key(
        latest_per_value.filter(has_change_type(*UPSERTS)), group_keys, latest_first
    ).drop("_values", CHANGE_ID, COMMIT_TIME)


def resolve_rekey_chains(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every rekey with its row's `final` key and the number of `hops` needed to reach it.

    Each rekey links to the next one whose old key equals its new key. Pointer jumping doubles the
    distance covered per pass, so a chain of n hops takes log2(n) passes, and resolved rows drop out.
    This triggers Spark jobs: each pass is written to the shared working folder to truncate the lineage.
    """
    spark = feed.sparkSession
    work_folder = new_work_folder(spark, "rekeys")
    chains = _link_rekeys(
        materialize(
            find_rekeys(feed, keys).select(CHANGE_ID, "before", "after"), "rekeys"
        )
    )

    reader = spark.read.schema(chains.schema)
    pass_paths = []
    is_unresolved = col("_next").isNotNull()
    while True:
        pass_paths.append(f"{work_folder}/pass-{len(pass_paths)}")
        observation = Observation()
        chains.observe(
            observation, count_if(is_unresolved).alias("unfinished")
        ).write.parquet(pass_paths[-1])
        resolved = reader.parquet(*pass_paths).filter(~is_unresolved)
        if not observation.get["unfinished"]:
            return resolved.drop("_next")
        chains = _extend_chains(
            reader.parquet(pass_paths[-1]).filter(is_unresolved), resolved
        )


def _link_rekeys(rekeys: DataFrame) -> DataFrame:
    """Build a one-hop chain for each rekey, with `_next` set to the change ID of its successor."""
    by_new_key = rekeys.withColumn("_at", col("after"))
    by_old_key = rekeys.select(
        CHANGE_ID, col("before").alias("_at"), col(CHANGE_ID).alias("_departure")
    )
    key_events = by_new_key.unionByName(by_old_key, allowMissingColumns=True)
    return (
        look_ahead(key_events, ["_at"], [CHANGE_ID], "_departure", "_next")
        .filter(col("_departure").isNull())
        .select(
            CHANGE_ID,
            "before",
            "after",
            col("after").alias("final"),
            lit(1).cast("bigint").alias("hops"),
            "_next",
        )
    )


def _extend_chains(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    """Extend each unresolved chain with its successor's chain as computed so far."""
    successors = unresolved.unionByName(resolved).select(
        col(CHANGE_ID).alias("_next"), struct("final", "hops", "_next").alias("_onward")
    )
    return unresolved.join(successors, "_next").select(
        CHANGE_ID,
        "before",
        "after",
        "_onward.final",
        (col("hops") + col("_onward.hops")).alias("hops"),
        "_onward._next",
    )
