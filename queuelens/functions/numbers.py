"""Numeric helpers for reports, including rounding and ratios that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return ratio(numerator, denominator) * 100


def round_one_decimal(value: Column) -> Column:
    """Round half to even at one decimal place, matching NumPy. ``bround`` differs on a few values."""
    return F.rint(value * 10) / 10


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column)))


def wilson_interval(
    successes: Column, n: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for ``successes`` out of ``n`` trials."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / n * (n - successes) + z * z / 4)
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / (n + z * z))
    upper = F.when(successes == n, 1.0).otherwise((centre + margin) / (n + z * z))
    return lower, upper
