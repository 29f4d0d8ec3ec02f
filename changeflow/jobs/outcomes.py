"""Outcome handling for multi-table runs, which report on every table and raise at the end if any failed."""

from collections.abc import Callable

from changeflow.errors import RunFailedError


def raise_if_any_failed(outcomes: list) -> list:
    """Return the outcomes, or raise `RunFailedError` if any failed. Each must have a `table` and an `error`."""
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise RunFailedError(outcomes) from errors[0]
    return outcomes


def collect_outcomes(run: Callable[[], list]) -> list:
    """Call `run` and return its outcomes even if some failed, for callers that report failures themselves."""
    try:
        return run()
    except RunFailedError as error:
        return error.outcomes
