"""Year arithmetic: decades and inclusive periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = tuple[int, int]


def decade(year: Column, width: int = 10) -> Column:
    """Round a year down to a multiple of ``width`` (1999 -> 1990, -5 -> -10)."""
    return year - F.pmod(year, F.lit(width))


def in_period(year: Column, period: Period) -> Column:
    """True when ``lo <= year <= hi``; false for a null year."""
    lo, hi = period
    return F.coalesce(year.between(lo, hi), F.lit(False))


def in_any_period(year: Column, periods: Sequence[Period]) -> Column:
    """True when the year lies in at least one of the inclusive periods."""
    condition = F.lit(False)
    for period in periods:
        condition = condition | in_period(year, period)
    return condition


def period_label(period: Period) -> str:
    """Text label of a period, for example ``1995-2000``."""
    return f"{period[0]}-{period[1]}"


def period_labels(year: Column, periods: Sequence[Period]) -> Column:
    """Array of the labels of every period holding the year (periods may overlap)."""
    labels = [F.when(in_period(year, p), F.lit(period_label(p))) for p in periods]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())
