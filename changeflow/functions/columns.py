"""Helpers for referencing columns whose names come from a schema or configuration."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from changeflow.errors import ConfigError


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the given name."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote top-level column names for Spark methods that accept them as strings."""
    return [quoted(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def require_columns(
    available: Iterable[str], required: Iterable[str], table_label: str
) -> None:
    """Raise `ConfigError` if any required column is missing. Matching is case-insensitive."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ConfigError(f"{table_label} lacks the column(s) {', '.join(missing)}")
