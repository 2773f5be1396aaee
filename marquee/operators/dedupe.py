"""Removing repeated rows.

The catalogue tables contain re-delivered copies of rows, and rows that share
a key are identical. A group of copies may be very large (a re-delivered
batch), so both ways of removing copies combine them on the map side before
anything is shuffled: a hot group costs one row per map task, not one reducer.

* :func:`distinct_by_key` keeps one row per key. Spark plans it as a sort-based
  aggregate whose shuffle is hash-partitioned on the key and whose output is
  sorted by it, so a following sort-merge join on the same key needs neither a
  second exchange nor a second sort. Use it for inputs of a join on the key.
* :func:`distinct_rows` keeps one row per distinct content with a hash
  aggregate (no sort). Use it when the rows next go to an aggregate or to the
  output rather than to a join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates([key])


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row."""
    return df.distinct()


def unique(df: DataFrame, key: str, unique_keys: bool, joined: bool = True) -> DataFrame:
    """Remove copies unless the table is known to have none; ``joined`` when a join on ``key`` follows."""
    if unique_keys:
        return df
    return distinct_by_key(df, key) if joined else distinct_rows(df)
