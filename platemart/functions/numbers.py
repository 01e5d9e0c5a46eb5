"""Numeric parsing and exact aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

_MANTISSA_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# Spark's cast alone is too lenient: it accepts tabs, line breaks and non-ASCII digits. It also expands
# the exponent, so only exponents of up to four digits are passed to it.
_NUMBER_PATTERN = rf"\A *+[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"
# Numeric strings that fail or skip the cast are out of range, except those matching this pattern, which round to zero.
_ZERO_PATTERN = rf"\A *+[+-]?(?:{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}|(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]++) *+\z"
_BIGINT_DIGITS = 19
_BIGINT_RANGE = (-(2**63), 2**63 - 1)


def _parse_rounded_decimal(text: Column, scale: int) -> Column:
    parsed = when(
        text.rlike(_NUMBER_PATTERN),
        text.try_cast(f"decimal({_BIGINT_DIGITS + scale},{scale})"),
    )
    return coalesce(parsed, when(text.rlike(_ZERO_PATTERN), 0))


def parse_integer(text: Column) -> Column:
    """Parse a numeric string as a bigint, rounding half away from zero; null for invalid input.

    Surrounding spaces, a sign, a decimal point and an exponent are allowed. Thousands separators, units, ``NaN``
    and values outside the bigint range are not. Invalid input never raises, regardless of ANSI mode.
    """
    return _parse_rounded_decimal(text, 0).try_cast("bigint")


def parse_decimal(text: Column, scale: int) -> Column:
    """Parse like :func:`parse_integer`, but return a decimal rounded to ``scale`` decimal places."""
    parsed = _parse_rounded_decimal(text, scale)
    return when(parsed.between(*_BIGINT_RANGE), parsed)


def rounded_mean(column: Column) -> Column:
    """Aggregate the non-null integers to their mean, rounded by :func:`rounded_ratio`."""
    return rounded_ratio(exact_sum(column), F.count(column))


def exact_sum(column: Column) -> Column:
    """Sum an integer column as a decimal to avoid bigint overflow."""
    return F.sum(column.cast("decimal(22,0)"))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide an integer total by a count, rounding half away from zero to a two-place decimal; null if count is 0.

    ``round(avg(x), 2)`` is subject to double rounding or floating-point error, so it can be wrong near
    half-cent boundaries. This uses integer arithmetic until the final step.
    """
    total = total.cast("decimal(32,0)")
    count = nullif(count, lit(0))
    numerator = total * 200 + when(total < 0, -count).otherwise(count)
    cents = (numerator - numerator % (count * 2)) / (count * 2)
    return (cents / 100).cast(f"decimal({_BIGINT_DIGITS + 2},2)")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a count column over the rows that match the condition; 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
