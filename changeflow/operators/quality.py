"""Data quality checks for feeds and tables, run before writing to a destination."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ByteType, StringType, StructField

from changeflow.changes import (
    CHANGE_COLUMNS,
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    LOG_ORDER,
    POST_IMAGE,
    PRE_IMAGE,
    has_known_type,
    is_change,
    has_change_type,
)
from changeflow.functions.columns import (
    all_not_null,
    column,
    columns,
    first_matching_condition,
    require_columns,
)
from changeflow.functions.compare import row_struct, rows_match
from changeflow.functions.serialize import is_finite
from changeflow.functions.text import declared_length, utf16_length
from changeflow.operators.joins import filter_by_keys
from changeflow.operators.latest import get_latest_changes_with_ties
from changeflow.operators.skew import HotKeys, distinct_keys, replicate_rows
from changeflow.operators.staging import FLOATING_TYPES, drop_change_columns
from changeflow.operators.timeline import look_back

FIT_REPORT_TYPE = "array<struct<column_name:string,rule_name:string,values_checked:bigint,values_failing:bigint>>"
WIDTH_REPORT_TYPE = "array<struct<column_name:string,declared_width:int,longest:int,values_too_long:bigint>>"


def build_row_error_conditions(keys: Sequence[str]) -> dict[str, Column]:
    """Return the row-level error conditions, keyed by name and in order of precedence."""
    return {
        "unknown_type": ~has_known_type().eqNullSafe(True),
        "null_key": ~all_not_null(keys),
    }


def validate_feed(
    feed: DataFrame, keys: Sequence[str], history: DataFrame
) -> DataFrame:
    """Return every feed row with a rejection `reason`, which is null for valid rows.

    When a change is duplicated, all but one of its rows are marked `repeat`. The remaining row may be
    marked `unknown_type`, `null_key`, or `unknown_commit` if its commit is not in the table history.
    """
    require_columns(feed.columns, [*keys, *CHANGE_COLUMNS], "the change feed")
    commit_cols = [COMMIT_VERSION, COMMIT_TIME]
    known_commits = history.select(
        "commit_version", "commit_timestamp", lit(True)
    ).toDF(*commit_cols, "_listed")
    # Duplicates share a commit, so isolating hot commits also catches any large group of duplicates.
    if hot_keys := HotKeys.of(feed, commit_cols):
        (regular_rows, hot_rows), (_, hot_commits) = hot_keys.split(
            feed
        ), hot_keys.split(known_commits)
        flagged = _flag_duplicates(
            regular_rows.join(known_commits, commit_cols, "left")
        ).unionByName(
            _flag_duplicates_by_count(
                hot_rows.join(broadcast(hot_commits), commit_cols, "left")
            )
        )
    else:
        flagged = _flag_duplicates(feed.join(known_commits, commit_cols, "left"))
    reason = first_matching_condition(
        repeat=col("_repeat"),
        **build_row_error_conditions(keys),
        unknown_commit=isnull("_listed"),
    )
    return flagged.select(*columns(feed.columns), reason.alias("reason"))


def find_sequence_breaks(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find rows that are inconsistent with the previous row for their key, which indicates missing changes."""
    value_fields = drop_change_columns(feed).drop(*keys).schema
    changes = feed.filter(has_known_type() & all_not_null(keys)).select(
        *columns(keys),
        *LOG_ORDER,
        CHANGE_TYPE,
        struct(CHANGE_ID, CHANGE_TYPE, *columns(value_fields.names)).alias("_row"),
    )
    previous = col("_previous")
    previous_type = previous[CHANGE_TYPE]
    has_old_values = has_change_type(PRE_IMAGE, DELETE)
    problem = first_matching_condition(
        missing_postimage=(previous_type == PRE_IMAGE) & ~has_change_type(POST_IMAGE),
        missing_preimage=(previous_type != PRE_IMAGE) & has_change_type(POST_IMAGE),
        insert_on_live=(previous_type != DELETE) & has_change_type(INSERT),
        change_after_delete=(previous_type == DELETE) & has_old_values,
        stale_image=previous.isNotNull()
        & has_old_values
        & ~rows_match(col("_row"), previous, value_fields),
    )
    return (
        look_back(changes, keys, LOG_ORDER, "_row", "_previous")
        .select(
            CHANGE_ID,
            *columns(keys),
            previous[CHANGE_ID].alias("previous_change_id"),
            problem.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def find_tie_conflicts(
    feed: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys with multiple changes at their latest commit time, which a merge cannot order by timestamp alone."""
    conflicts = (
        get_latest_changes_with_ties(feed.filter(is_change()), keys)
        .groupBy(*columns(keys))
        .agg(
            F.max(COMMIT_TIME).alias("commit_timestamp"),
            count("*").alias("tied_rows"),
            count_distinct(CHANGE_ID).alias("distinct_changes"),
            array_join(sort_array(collect_set(CHANGE_TYPE)), ",").alias("change_types"),
        )
        .filter(col("tied_rows") > 1)
    )
    target_keys = distinct_keys(target, keys).withColumn("in_target", lit(True))
    return conflicts.join(target_keys, list(keys), "left").fillna({"in_target": False})


def find_key_violations(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys that contain a null or are not unique.

    Violations are detected from the key columns alone, so only the affected rows are shuffled for comparison.
    """
    problem = first_matching_condition(
        null_key=~all_not_null(keys), repeated_key=col("row_count") > 1
    )
    invalid_keys = (
        table.groupBy(*columns(keys))
        .agg(count("*").alias("row_count"))
        .filter(problem.isNotNull())
    )
    return (
        filter_by_keys(table, invalid_keys, keys)
        .groupBy(*columns(keys), row_struct(table).alias("_content"))
        .agg(count("*").alias("_copies"))
        .groupBy(*columns(keys))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .select(*columns(keys), problem.alias("problem"), "row_count", "distinct_rows")
    )


def check_type_compatibility(table: DataFrame) -> DataFrame:
    """Count the values per at-risk column that standard SQL Server types would reject or corrupt, in one scan."""
    findings = [
        struct(
            lit(field.name), lit(rule), count(column(field.name)), count_if(is_invalid)
        )
        for field in table.schema
        for rule, is_invalid in _build_compatibility_rules(field).items()
    ]
    return table.agg(array(*findings).cast(FIT_REPORT_TYPE).alias("findings")).select(
        inline("findings")
    )


def check_text_widths(table: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Report each string column's `declared_width` (if any), maximum length and overflow count, in one scan.

    Lengths are in UTF-16 code units to match NVARCHAR, so text that fits in the source may still overflow.
    """
    findings = []
    for name in (
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ):
        length = utf16_length(column(name))
        width = lit(declared_length(declared_types.get(name.lower(), "")))
        findings.append(
            struct(lit(name), width, F.max(length), count_if(length > width))
        )
    return table.agg(array(*findings).cast(WIDTH_REPORT_TYPE).alias("findings")).select(
        inline("findings")
    )


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Add `_repeat`, true for all but one row per change. Input already partitioned by commit is not reshuffled."""
    window = Window.partitionBy(COMMIT_VERSION, COMMIT_TIME, CHANGE_ID).orderBy(
        CHANGE_ID
    )
    return df.withColumn("_repeat", row_number().over(window) > 1)


def _flag_duplicates_by_count(df: DataFrame) -> DataFrame:
    """Like `_flag_duplicates`, but skew-safe: count duplicates before the shuffle and recreate them afterwards."""
    change_counts = (
        df.groupBy(CHANGE_ID)
        .agg(
            any_value(struct(*columns(df.columns))).alias("_row"),
            count("*").alias("_copies"),
        )
        .select("_row.*", "_copies")
    )
    duplicates = replicate_rows(change_counts, col("_copies") - 1).withColumn(
        "_repeat", lit(True)
    )
    return (
        change_counts.withColumn("_repeat", lit(False))
        .unionByName(duplicates)
        .drop("_copies")
    )


def _build_compatibility_rules(field: StructField) -> dict[str, Column]:
    """Return the failure conditions for the field's SQL Server type, keyed by rule name.

    TINYINT is unsigned, FLOAT and REAL hold only finite numbers, and VARCHAR is safe only for ASCII.
    """
    value = column(field.name)
    if isinstance(field.dataType, ByteType):
        return {"negative": value < 0}
    if isinstance(field.dataType, FLOATING_TYPES):
        return {"not_finite": ~is_finite(value)}
    if isinstance(field.dataType, StringType):
        return {"non_ascii": octet_length(value) > F.length(value)}
    return {}
