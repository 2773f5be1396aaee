"""Expressions over list columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(c: Column) -> Column:
    """A null list becomes an empty list of strings."""
    return F.coalesce(c, F.array().cast("array<string>"))


def union_lists(*cols: Column) -> Column:
    """Distinct union of lists, in order of first appearance; null lists count as empty."""
    return F.array_distinct(F.concat(*[empty_if_null(c) for c in cols]))


def is_non_empty(c: Column) -> Column:
    """True for a list with at least one element; false for null."""
    return c.isNotNull() & (F.size(c) > 0)
