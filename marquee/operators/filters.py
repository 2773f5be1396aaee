"""Filters shared by several analyses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_thresholds(
    df: DataFrame,
    votes: str = "numVotes",
    rating: str = "averageRating",
    min_votes: int = 10000,
    rating_above: float = 8.5,
) -> DataFrame:
    """Keep ratings with ``votes >= min_votes`` and ``rating > rating_above``."""
    threshold = F.lit(Decimal(str(rating_above)))
    return df.filter((F.col(votes) >= min_votes) & (F.col(rating) > threshold))
