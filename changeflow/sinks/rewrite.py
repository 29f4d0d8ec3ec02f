"""Write the next snapshot of a stored table. Merging into a partitioned table rewrites only the affected partitions.

The fewer partitions a change window affects, the cheaper the merge. If changes mostly affect recent
rows, partition by creation month or by a range of increasing IDs, such as `account_id div 10000000`.
"""

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, split

from changeflow.changes import DELETE, has_change_type
from changeflow.errors import ConfigError
from changeflow.functions.columns import columns
from changeflow.operators.align import align_schemas
from changeflow.operators.joins import lookup_join
from changeflow.operators.merge import merge
from changeflow.operators.skew import HotKeys
from changeflow.sinks.tables import (
    DraftSnapshot,
    Partitioning,
    Snapshot,
    TableStore,
    parse_partition_value,
)


def write_table(
    store: TableStore, rows: DataFrame, partitioning: Partitioning | None = None
) -> DraftSnapshot:
    """Write the rows as an unpublished snapshot, with few files per partition.

    For partitioned tables, rows are first counted per partition so that large partitions are split across many tasks.
    """
    if not partitioning:
        return store.write(rows)
    name = partitioning.name
    if name.lower() in map(str.lower, rows.columns):
        raise ConfigError(f"the partitioning {name} needs a name that no column has")
    df = rows.select("*", partitioning.label())
    return replace(
        store.write(HotKeys.of(df, [name]).gather(df), split_by=name),
        partitioning=partitioning,
    )


def write_merged(
    store: TableStore,
    target: Snapshot,
    changes_df: DataFrame,
    keys: Sequence[str],
    **options,
) -> DraftSnapshot:
    """Merge the latest changes into `target` and write an unpublished snapshot. `options` are passed to `merge`.

    `changes_df` is read more than once, so it should be file-backed. File size also determines whether it is broadcast.
    """
    if not target.partitioning:
        return store.write(merge(store.scan(target), changes_df, keys, **options))
    _, upserts_df = align_schemas(
        store.scan(target.only([])), changes_df.filter(~has_change_type(DELETE))
    )
    affected = _find_partitions_with_keys(
        store, target, changes_df, keys
    ) | get_partition_values(upserts_df, target.partitioning)
    merged_df = merge(store.scan(target.only(affected)), changes_df, keys, **options)
    return write_table(store, merged_df, target.partitioning).over(target, affected)


def _find_partitions_with_keys(
    store: TableStore, target: Snapshot, changes_df: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return the partitions that contain any of the changed keys. Only the key columns are read."""
    if not target.folders:
        return set()
    folder_col = element_at(split("_metadata.file_path", "/"), -2).alias("_folder")
    target_keys_df = store.scan(target).select(*columns(keys), folder_col)
    matched_df = lookup_join(
        target_keys_df,
        changes_df.select(*columns(keys)),
        keys,
        "left_semi",
        null_safe=True,
    )
    return {
        parse_partition_value(unquote(name))
        for (name,) in matched_df.select("_folder").distinct().collect()
    }


def get_partition_values(rows: DataFrame, partitioning: Partitioning) -> set[str]:
    """Return the distinct partition values of the rows."""
    return {
        value for (value,) in rows.select(partitioning.label()).distinct().collect()
    }
