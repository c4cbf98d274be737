"""Percentages, means and rounding. Null input or division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, try_divide


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale the double, round half to even and scale back, matching NumPy. Never returns -0.0."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_of(part: Column, total: Column) -> Column:
    return ratio(part, total) * 100


def percent_change(current: Column, baseline: Column) -> Column:
    return (ratio(current, baseline) - 1) * 100


def mean_amount(amount: Column) -> Column:
    """Aggregate decimal amounts to their mean as a double, computed from the exact sum."""
    return ratio(F.sum(amount), count(amount))


def is_finite(value: Column) -> Column:
    """Check for a finite value. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))
