"""Encode and decode decimals as big-endian bytes, the format used by many CDC connectors.

Conversions are exact up to Spark's maximum precision of 38. Values that fit in 64 bits use a fast path;
larger ones are split into two 64-bit halves. The scale is applied through string operations, because
decimal division and multiplication lose precision as a result approaches 38 digits.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    concat,
    conv,
    floor,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    replace,
    shiftright,
    substr,
    substring,
    try_add,
    try_multiply,
    try_to_binary,
    unhex,
    when,
)
from pyspark.sql.types import DecimalType

from changeflow.functions.columns import first_matching_condition

MAX_PRECISION = 38

_HALF_RANGE = Decimal(2**64)
_HALF_DIGITS = 16
_BASE64 = r"\A[A-Za-z0-9+/]*={0,2}\z"


def binary_to_decimal(
    data: Column, scale: int, *, precision: int = MAX_PRECISION, signed: bool = True
) -> Column:
    """Decode big-endian bytes of any length as an unscaled integer and apply `scale`.

    Empty input decodes to 0. Returns null if the integer exceeds `precision` digits.
    """
    hex_digits = F.hex(data)
    is_negative = substring(hex_digits, 1, 1) >= "8" if signed else lit(False)
    unscaled_64bit = conv(
        _sign_extend(hex_digits, is_negative, _HALF_DIGITS), 16, -10 if signed else 10
    )
    unscaled = when(length(data) <= 8, unscaled_64bit).otherwise(
        _hex_to_decimal(hex_digits, is_negative).cast("string")
    )
    return concat(unscaled, lit(f"E-{scale}")).try_cast(DecimalType(precision, scale))


def base64_to_decimal(
    encoded: Column, scale: int, *, precision: int = MAX_PRECISION, signed: bool = True
) -> Column:
    """Decode a base64 string and convert it with `binary_to_decimal`. Returns null for malformed input."""
    data = when(_is_base64(encoded), try_to_binary(encoded, lit("base64")))
    return binary_to_decimal(data, scale, precision=precision, signed=signed)


def base64_error_reason(encoded: Column, decoded: Column) -> Column:
    """Classify a null result from `base64_to_decimal` as missing, malformed or overflow. Returns null on success."""
    return first_matching_condition(
        missing=encoded.isNull(),
        malformed=~_is_base64(encoded),
        overflow=decoded.isNull(),
    )


def decimal_to_binary(value: Column, scale: int, *, signed: bool = True) -> Column:
    """Truncate toward zero to `scale` decimal places and encode the unscaled value in two's complement.

    The width is the magnitude's `bit_length // 8 + 1` bytes, so -128 takes two bytes.
    Returns null if the value exceeds 38 digits, or is negative when `signed` is false.
    """
    is_negative = value < 0
    truncated = when(is_negative, ceil(value, scale)).otherwise(floor(value, scale))
    unscaled_str = replace(
        truncated.try_cast(DecimalType(MAX_PRECISION, scale)).try_cast("string"),
        lit("."),
    )
    unscaled_long = unscaled_str.try_cast("bigint")
    unscaled_decimal = unscaled_str.cast(DecimalType(MAX_PRECISION, 0))
    hex_digits = when(
        length(unscaled_str) <= 18, _long_to_hex(unscaled_long)
    ).otherwise(_decimal_to_hex(unscaled_decimal))
    return unhex(hex_digits if signed else when(truncated >= 0, hex_digits))


def _is_base64(text: Column) -> Column:
    return (length(text) % 4 == 0) & text.rlike(_BASE64)


def _sign_extend(hex_digits: Column, is_negative: Column, width: int) -> Column:
    return lpad(hex_digits, width, when(is_negative, "F").otherwise("0"))


def _hex_to_decimal(hex_digits: Column, is_negative: Column) -> Column:
    """Parse a hex string as an integer. Returns null if it exceeds 38 decimal digits."""
    significant_digits = ltrim(hex_digits, when(is_negative, "F").otherwise("0"))
    padded = _sign_extend(significant_digits, is_negative, 2 * _HALF_DIGITS)
    high, low = (
        conv(substring(padded, start, _HALF_DIGITS), 16, 10).cast("decimal(20,0)")
        for start in (1, 1 + _HALF_DIGITS)
    )
    # Make both halves of a negative number negative, so no intermediate value exceeds the result in magnitude.
    high = high - when(is_negative, _HALF_RANGE - 1).otherwise(0)
    low = low - when(is_negative, _HALF_RANGE).otherwise(0)
    unscaled = try_add(try_multiply(high, lit(_HALF_RANGE)), low)
    return when(length(significant_digits) <= 2 * _HALF_DIGITS, unscaled)


def _long_to_hex(unscaled: Column) -> Column:
    return _trim_hex_to_width(
        lpad(F.hex(unscaled), _HALF_DIGITS, "0"), length(F.bin(F.abs(unscaled)))
    )


def _decimal_to_hex(unscaled: Column) -> Column:
    quotient = call_function("div", unscaled, lit(_HALF_RANGE))
    remainder = unscaled % _HALF_RANGE
    high = F.hex(quotient - (remainder < 0).cast("int"))
    low = conv(pmod(remainder, lit(_HALF_RANGE)).cast("string"), 10, 16)
    low_bits = length(conv(F.abs(remainder).cast("string"), 10, 2))
    magnitude_bits = when(quotient == 0, low_bits).otherwise(
        64 + length(F.bin(F.abs(quotient)))
    )
    return _trim_hex_to_width(
        concat(lpad(high, _HALF_DIGITS, "0"), lpad(low, _HALF_DIGITS, "0")),
        magnitude_bits,
    )


def _trim_hex_to_width(hex_digits: Column, magnitude_bits: Column) -> Column:
    return substr(hex_digits, -2 * (shiftright(magnitude_bits, 3) + 1))
