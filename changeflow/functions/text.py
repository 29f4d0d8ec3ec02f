"""String helpers for whitespace, lengths, column names and S3 URIs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

S3_SCHEME = "s3://"

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_S3_URI_PATTERN = rf"(?s)\A{S3_SCHEME}([^/]+)/(.*)"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return text.isNull() | (strip(text) == "")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF, such as emoji, count as two."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def declared_length(declared_type: str) -> int | None:
    """Return n for a char(n) or varchar(n) type, or None for any other type."""
    length_match = re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type)
    return int(length_match[1]) if length_match else None


def standard_name(name: Column) -> Column:
    """Normalize a column name for destinations: strip, lowercase and double-quote it."""
    return concat(lit('"'), lower(strip(name)), lit('"'))


def parse_s3_uri(uri: Column) -> tuple[Column, Column]:
    """Split `s3://bucket/path` into bucket and path, without normalizing. Both are null if the URI does not match."""
    is_valid = uri.rlike(_S3_URI_PATTERN)
    bucket, path = (
        when(is_valid, regexp_extract(uri, _S3_URI_PATTERN, group)) for group in (1, 2)
    )
    return bucket, path


def build_s3_folder_uri(base_uri: Column, subfolder: Column) -> Column:
    """Append `subfolder` to `base_uri`, which may omit the scheme or contain redundant slashes."""
    segments = array_remove(
        split(regexp_replace(base_uri, rf"\A{S3_SCHEME}", ""), "/"), ""
    )
    return concat(lit(S3_SCHEME), concat_ws("/", segments, subfolder))
