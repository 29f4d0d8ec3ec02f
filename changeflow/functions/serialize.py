"""Serialize column values for destinations with limited type support."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import base64, lit, replace, to_json
from pyspark.sql.types import DataType, TimestampType

from changeflow.functions.times import to_utc_timestamp_ntz

# Spark's JSON and CSV writers default to millisecond precision and the session time zone.
TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def as_json(value: Column) -> Column:
    """Serialize an array, map or struct as compact JSON, including null fields."""
    return to_json(value, {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"})


def as_base64(data: Column) -> Column:
    """Encode bytes as single-line base64. Spark's `base64` inserts a line break every 76 characters."""
    return replace(base64(data), lit("\r\n"))


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a scalar to a string that round-trips to the same value. Timestamps with a time zone are written in UTC."""
    return (
        to_utc_timestamp_ntz(value) if isinstance(data_type, TimestampType) else value
    ).try_cast("string")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf
