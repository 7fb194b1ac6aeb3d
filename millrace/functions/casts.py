"""Conversions between strings and typed values that are stricter than Spark's casts.

Spark casts ``1d`` and ``NaN`` to doubles and ``yes`` to a boolean. In log data these are invalid values.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    from_json,
    lit,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from millrace.functions.times import DEFAULT_TIMESTAMP_PARSER, TimestampParser

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Accepted boolean literals.
TRUE_LITERALS = ("t", "T", "true", "True", "TRUE")
FALSE_LITERALS = ("f", "F", "false", "False", "FALSE")

NESTED_TYPES = (ArrayType, MapType, StructType)
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def to_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    return when(F.abs(number) <= sys.float_info.max, number)


def to_bool(text: Column, allow_digits: bool = False) -> Column:
    """Parse a boolean literal, also accepting 1 and 0 if ``allow_digits`` is set."""
    truthy, falsy = (
        ((*TRUE_LITERALS, "1"), (*FALSE_LITERALS, "0"))
        if allow_digits
        else (TRUE_LITERALS, FALSE_LITERALS)
    )
    return when(text.isin(*truthy), True).when(text.isin(*falsy), False)


def truncate_to_long(text: Column) -> Column:
    """Truncate a decimal string toward zero, without being limited to a double's 53-bit precision."""
    magnitude = F.abs(to_double(text))
    truncated = when(magnitude < 1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("long")
    )
    return coalesce(to_long(text), truncated)


def from_text(
    text: Column, data_type: DataType, times: TimestampParser = DEFAULT_TIMESTAMP_PARSER
) -> Column:
    """Parse ``text`` as ``data_type``. Nested types are parsed from JSON."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        return to_double(text)
    if isinstance(data_type, NumericType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        return when(text.rlike(pattern), text.try_cast(data_type.simpleString()))
    if isinstance(data_type, BooleanType):
        return to_bool(text)
    if isinstance(data_type, TimestampType):
        return times(text)
    if isinstance(data_type, NESTED_TYPES):
        return from_json(text, data_type)
    return text.try_cast(data_type)


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value for sinks and lookups: plain decimal numbers, RFC 3339 timestamps, and JSON for nested types."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, (DoubleType, FloatType)):
        return call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT))
    if isinstance(data_type, TimestampType):
        return concat(translate(value.cast("string"), " ", "T"), lit("Z"))
    if isinstance(data_type, NESTED_TYPES):
        return to_json(value)
    return value.cast("string")
