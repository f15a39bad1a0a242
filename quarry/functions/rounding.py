"""Exact half-up rounding of quotients and decimal means.

Averages of prices such as 1.00 and 1.01 sit exactly on a rounding tie, and
binary doubles cannot say which side of it they fall. These helpers compute on
exact decimals (DECIMAL(38,6) numerators, integer denominators), so the result
is the rounding of the true quotient, half away from zero, whatever the group
size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for sums of money-like values (six decimals kept).
EXACT = "decimal(38,6)"
_INT = "decimal(38,0)"


def exact_decimal(value: Column) -> Column:
    """A double holding a short decimal (a price such as 39.99) as the exact
    decimal of its shortest text; null when it does not fit."""
    return value.try_cast("decimal(28,6)")


def rounded_quotient(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as double.

    ``num`` is exact (an integer or a decimal with at most six places),
    ``den`` a positive integer; null if either is null.
    """
    n = num.cast(EXACT)
    d2 = den.cast(_INT) * F.lit(2)
    a = F.abs(n) * F.lit(2 * 10**places) + den.cast(_INT)
    magnitude = (a - (a % d2)) / d2  # exact floor division of non-negatives
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(10**places))


def decimal_mean(exact_sum: Column, count: Column, places: int) -> Column:
    """Mean from an exact sum and a count, rounded half up; null when empty."""
    return F.when(count > 0, rounded_quotient(exact_sum, count, places))


def round_decimal(value: Column, places: int) -> Column:
    """A double rounded half up on its exact decimal value."""
    return F.round(exact_decimal(value), places).cast("double")
