"""Exceptions raised by changeflow."""

from collections.abc import Sequence


class ChangeflowError(Exception):
    """Base class for all changeflow exceptions."""


class ConfigError(ChangeflowError):
    """A job's configuration or arguments are invalid. Not retryable."""


class FeedError(ChangeflowError):
    """A source table, its change feed or its history cannot be read."""


class HistoryExpiredError(FeedError):
    """Undelivered commits have expired from a table's history. Recovery requires a full load."""


class TransformError(ChangeflowError):
    """A user-supplied transformation failed."""


class WriteError(ChangeflowError):
    """A write failed or was incomplete. Safe to retry."""


class OutputExistsError(ConfigError):
    """An export's output already exists and the write mode forbids overwriting it."""


class PublishConflictError(WriteError):
    """A concurrent writer published first, so this writer's result is based on stale data."""


class RunFailedError(ChangeflowError):
    """One or more tables in a run failed. `outcomes` covers every table, including those that succeeded."""

    def __init__(self, outcomes: Sequence):
        self.outcomes = list(outcomes)
        failures = [
            f"{outcome.table}: {outcome.error}" for outcome in outcomes if outcome.error
        ]
        super().__init__(
            f"{len(failures)} of {len(outcomes)} tables failed. " + "; ".join(failures)
        )
