"""Exact ratios of sums.

Ratings carry one decimal, so ``rating * 10`` is an integer. Sums of such
integers are exact (decimal or long arithmetic), and a mean computed as one
final division of two exact integers is the same double on every engine and
in every row order. Floating-point running sums would not be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,0)"


def tenths(rating: Column) -> Column:
    """A decimal(3,1) rating as an exact integer number of tenths."""
    return (rating * 10).cast("int")


def exact_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``numerator / (denominator * scale)`` as a double, null when the denominator is 0.

    Both arguments are exact integer sums; they are converted to double once and
    divided once.
    """
    den = denominator.cast("double") * F.lit(float(scale))
    return F.try_divide(numerator.cast("double"), den)


def weighted_sum(value_tenths: Column, weight: Column) -> Column:
    """Exact sum of ``value * weight`` over a group (value in tenths)."""
    return F.sum((value_tenths.cast(SUM_TYPE) * weight.cast(SUM_TYPE)).cast(SUM_TYPE))
