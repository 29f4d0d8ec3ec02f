"""Retry idempotent operations on transient failures, with exponential backoff."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark import errors as spark_errors

from changeflow.errors import ConfigError, HistoryExpiredError, TransformError

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Spark errors caused by the query or its data rather than by a node or network failure.
QUERY_ERRORS = (
    spark_errors.AnalysisException,
    spark_errors.ArithmeticException,
    spark_errors.ArrayIndexOutOfBoundsException,
    spark_errors.DateTimeException,
    spark_errors.IllegalArgumentException,
    spark_errors.PythonException,
    spark_errors.SparkRuntimeException,
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts and backoff. The delay starts at `pause` seconds and doubles up to `longest_pause`."""

    attempts: int = 3
    pause: float = 2.0
    longest_pause: float = 10.0

    def run(self, func: Callable[..., Result], *args) -> Result:
        """Call `func`, retrying on failure. Non-retryable errors are raised immediately."""
        for attempt in range(self.attempts - 1):
            try:
                return func(*args)
            except (ConfigError, HistoryExpiredError, TransformError, *QUERY_ERRORS):
                raise
            except Exception as error:
                log.warning(
                    "attempt %d of %d failed: %s", attempt + 1, self.attempts, error
                )
                time.sleep(min(self.pause * 2**attempt, self.longest_pause))
        return func(*args)
