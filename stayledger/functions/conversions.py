"""Convert input values to column types more strictly than Spark's casts do.

A plain cast reads ``2026`` as a date, ``1e3`` as a price and 4.5 as 4 guests, and under ANSI mode
one bad value fails the whole job. Here an invalid value becomes null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from stayledger.schema import Field

_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"

# Accepted string formats for numbers, dates and timestamps.
TEXT_FORMATS = {
    NumericType: r"[+-]?[0-9]+(\.[0-9]+)?",
    DateType: _DAY,
    TimestampNTZType: _DAY + _TIME_OF_DAY,
}

# Formats for machine-generated data, which may contain any year. The first matching type is used.
_ANY_DAY = "[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
EXACT_FORMATS = {
    IntegralType: "[+-]?[0-9]+",
    NumericType: TEXT_FORMATS[NumericType],
    DateType: _ANY_DAY,
    TimestampNTZType: _ANY_DAY + _TIME_OF_DAY,
}


def convert(value: Column, source_type: DataType, field: Field) -> Column:
    """Cast ``value`` to the type of ``field``, or to null if it is malformed or out of range.

    Numbers are rounded half away from zero. Strings are truncated to the column's maximum length,
    which drops only spaces unless :func:`is_too_long` is true.
    """
    if isinstance(field.dtype, StringType):
        text = value.cast("string")
        return (
            text if field.max_length is None else F.substring(text, 1, field.max_length)
        )
    if source_type == field.dtype:
        return value
    if isinstance(source_type, StringType):
        value = _null_if_malformed(F.trim(value), field.dtype)
    if isinstance(field.dtype, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        value = value.try_cast("decimal(20,0)")
    return value.try_cast(field.dtype)


def parse_exactly(text: Column, dtype: DataType) -> Column:
    """Parse a machine-generated number, date or timestamp; null if malformed or out of range.

    Unlike user input, integers cannot have a fractional part and values cannot be space-padded.
    """
    pattern = next(
        regex
        for type_cls, regex in EXACT_FORMATS.items()
        if isinstance(dtype, type_cls)
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(dtype))


def is_unconvertible(value: Column, source_type: DataType, field: Field) -> Column:
    if source_type == field.dtype:
        return F.lit(False)
    return value.isNotNull() & convert(value, source_type, field).isNull()


def stored_length(text: Column) -> Column:
    """Return the length used for limit checks: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def is_too_long(value: Column, field: Field) -> Column:
    if field.max_length is None:
        return F.lit(False)
    return stored_length(value.cast("string")) > field.max_length


def _null_if_malformed(text: Column, target_type: DataType) -> Column:
    for type_cls, pattern in TEXT_FORMATS.items():
        if isinstance(target_type, type_cls):
            return F.when(text.rlike(rf"\A{pattern}\z"), text)
    return text
