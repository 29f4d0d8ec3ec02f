"""UTC date and timestamp helpers, independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400

# Year-month-day, optionally followed by "T" or a space and hour:minute:second.
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME = r"[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def to_utc_datetime(timestamp: datetime | None) -> datetime | None:
    """Convert a datetime that Spark returned in system local time to a timezone-aware UTC datetime."""
    return timestamp and timestamp.astimezone(UTC)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, MICROS_PER_HOUR))


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse a date or datetime string as UTC. Returns null for other formats and invalid dates."""
    suffix = when(text.rlike(_DATE + _TIME + r"\z"), "Z").when(
        text.rlike(_DATE + r"\z"), "T00:00:00Z"
    )
    return concat(text, suffix).try_cast("timestamp_ltz")
