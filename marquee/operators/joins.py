"""Joins on a single key.

Broadcasting a side avoids shuffling the other side, but a broadcast table
must fit in every executor's memory. Callers therefore check the candidate side
with :func:`row_count_at_most` (a scan and filter, no shuffle) and broadcast it
only below a row bound; otherwise the choice is left to the planner, which uses a
shuffled sort-merge join and, with adaptive execution, can still switch
strategy from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to executors. Rows joined here are narrow
# (an id and a few numbers), so this stays well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows."""
    return df.count() <= limit


def join_names(
    stats: DataFrame,
    names: DataFrame,
    id_column: str = "nconst",
    name_column: str = "primaryName",
    as_name: str = "name",
) -> DataFrame:
    """Attach a non-missing person name to ``stats``, which has one row per id; ids without a named row drop out.

    Copies of people are removed after the join, when only those of ``stats`` are left.
    """
    named = names.filter(F.col(name_column).isNotNull()).select(
        F.col(id_column), F.col(name_column).alias(as_name)
    )
    return stats.join(named, on=id_column, how="inner").dropDuplicates([id_column])


def attach_names(people: DataFrame, names: DataFrame, as_name: str = "name") -> DataFrame:
    """``people``, which has one row per ``nconst``, with each person's name; null for ids without a named row."""
    named = names.filter(F.col("primaryName").isNotNull()).select("nconst", F.col("primaryName").alias(as_name))
    return people.join(named.dropDuplicates(["nconst"]), "nconst", "left")
