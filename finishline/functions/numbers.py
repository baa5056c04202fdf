"""Numeric parsing and arithmetic that handles non-finite values, overflow and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log2,
    trim,
    try_divide,
    when,
)

# Spark's casts also accept tabs, "Infinity", "1d" and hexadecimal, so validate by regex first.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Sums of squares do not overflow for values below ``HUGE``. Scale larger values by ``SHRINK``.
HUGE, SHRINK = 2.0**400, 2.0**-624


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value.cast("double"))


def power_of_two_scale(min_value: Column, max_value: Column) -> Column:
    """Return a power of two near the largest magnitude. Divide by it to square without overflow."""
    exponent = floor(log2(greatest(F.abs(min_value), F.abs(max_value))))
    return F.pow(lit(2.0), least(coalesce(exponent, lit(0)), lit(1023)))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean: finite for finite values, null if the total weight is zero."""
    unscaled_mean, scaled_mean = (
        try_divide(F.sum(column * weight), F.sum(weight))
        for column in (value, value * SHRINK)
    )
    return when(F.max(F.abs(value)) < HUGE, unscaled_mean).otherwise(
        scaled_mean / SHRINK
    )


def is_nan_string(text: Column) -> Column:
    return trim(text) == "NaN"


def is_decimal_string(text: Column) -> Column:
    return text.rlike(_DECIMAL)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and space padding; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal such as ``-2``, ``.5``, ``5.`` or ``1e-2``; null if invalid."""
    number = text.try_cast("double")
    return when(is_decimal_string(text) & is_finite(number), number)


def parse_double(text: Column) -> Column:
    """Parse like :func:`parse_decimal`, but also accept ``NaN``."""
    return when(is_nan_string(text), math.nan).otherwise(parse_decimal(text))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)
