"""Predicates, aggregates and exact formatting for floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values in the column with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def unique_value_or_null(value: Column | str) -> Column:
    """Aggregate a group to its single distinct value, or null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def total(value: Column | str, decimals: int = 6) -> Column:
    """Aggregate a group to its rounded sum, or 0 if it has no non-null values."""
    return F.round(F.coalesce(F.sum(value), F.lit(0.0)), decimals)


def deterministic_sum(value: Column) -> Column:
    """Sum a group at 12 decimal places so that the result is independent of row order.

    Falls back to a floating-point sum if any value is too large or all values are too small.
    """
    decimal_sum = F.try_sum(value.try_cast("decimal(28, 12)")).cast("double")
    return F.when(F.max(F.abs(value)).between(1e-6, 1e12), decimal_sum).otherwise(
        F.sum(value)
    )


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace values smaller in magnitude than `tolerance` with 0 to suppress numerical noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double like C's `%.Nf`, or as `nan` if it is not finite.

    Spark's built-in formatters round the shortest decimal representation, which gives the wrong
    last digit for values such as 0.00005. This rounds the exact binary value, with ties to even.
    """
    scale = 10**decimals
    magnitude = F.abs(value)
    fraction = magnitude - F.floor(magnitude)
    scaled = fraction * scale
    # The fraction's high and low parts each scale exactly, which recovers the rounding error in `scaled`.
    high_part = fraction.cast("float").cast("double")
    rounding_error = (high_part * scale - scaled) + (fraction - high_part) * scale
    tie_break = F.when(
        scaled - F.floor(scaled) == 0.5, F.signum(rounding_error) / 4
    ).otherwise(0.0)
    rounded = F.rint(scaled + tie_break).cast("long")
    long_digits = F.concat(
        (F.floor(magnitude) + (rounded == scale).cast("long")).cast("string"),
        F.lit("."),
        F.lpad((rounded % scale).cast("string"), decimals, "0"),
    )
    big_decimal_digits = F.concat(
        F.java_method(F.lit("scala.math.BigDecimal"), F.lit("exact"), magnitude),
        F.lit("." + "0" * decimals),
    )
    is_negative = F.when(value == 0, value.cast("string").startswith("-")).otherwise(
        value < 0
    )
    digits = F.when(magnitude < 2.0**63, long_digits).when(
        magnitude < math.inf, big_decimal_digits
    )
    return F.coalesce(
        F.concat(F.when(is_negative, "-").otherwise(""), digits), F.lit("nan")
    )
