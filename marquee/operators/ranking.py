"""Ordering, top-k and per-group ranking.

Global top-k is planned by Spark as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those are merged, so no full sort happens.
Per-group top-n filters a rank computed over a window; Spark pushes the limit
into the window's sort (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_as: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered 1..k in ``rank_as``.

    ``order`` must end in a unique column so that the cut is deterministic.
    """
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so a single partition is expected.
    return best.withColumn(rank_as, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_as: str = "rank"
) -> DataFrame:
    """Per group, the first n rows of a total order, never more than n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w).cast("int")).filter(F.col(rank_as) <= n)


def top_n_with_ties(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_as: str = "rank"
) -> DataFrame:
    """Per group, every row whose rank (1 + rows strictly ahead) is at most n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_as, F.rank().over(w).cast("int")).filter(F.col(rank_as) <= n)


def collect_ranked(df: DataFrame, group: Sequence[str], rank: str, fields: Sequence[str], as_name: str) -> DataFrame:
    """Per group, the rows' fields as a list of structs ordered by ``rank``."""
    ranked = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("_rank"), *[F.col(f) for f in fields])))
    strip = F.transform(ranked, lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return df.groupBy(*group).agg(strip.alias(as_name))


def number_rows(df: DataFrame, order: Sequence[Column], as_name: str = "position") -> DataFrame:
    """Number all rows 1..n in a total order.

    A global numbering needs one ordered pass; use it on small, bounded
    results such as per-decade summaries.
    """
    return df.withColumn(as_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
