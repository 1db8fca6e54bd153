"""Exact ratios and percentages.

Ratios are computed in decimal arithmetic with enough scale that rounding to a
few digits is exact (halves away from zero), then returned as doubles.  A zero
or NULL denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_ratio(
    numerator: Column,
    denominator: Column,
    digits: int = 2,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``round(factor * numerator / denominator, digits)`` as a double.

    Both sides are cast to 28-digit decimals with the given scales, which
    leaves Spark's decimal division at least eight fractional digits.
    """
    num = (numerator.cast(T.DecimalType(28, num_scale)) * F.lit(factor)).cast(
        T.DecimalType(28, num_scale)
    )
    den = denominator.cast(T.DecimalType(28, den_scale))
    return F.round(F.try_divide(num, den), digits).cast(T.DoubleType())


def percent(part: Column, whole: Column, digits: int = 2, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded halves away from zero; NULL when whole is 0."""
    return exact_ratio(part, whole, digits, 100, scale, scale)
