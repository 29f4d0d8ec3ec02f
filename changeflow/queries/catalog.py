"""Look up the built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeflow.queries import (
    comparisons,
    conversions,
    estimates,
    exports,
    feeds,
    merges,
    planning,
    quality,
    recovery,
    replication,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    feeds,
    quality,
    comparisons,
    merges,
    conversions,
    planning,
    estimates,
    exports,
    replication,
    recovery,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every function in `MODULES` with the signature `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
