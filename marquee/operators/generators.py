"""Turning list columns into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, column: str, as_name: str, *keep: str) -> DataFrame:
    """One row per element of the list, repeats kept; a null or empty list gives no row."""
    return df.select(*keep, F.explode(F.col(column)).alias(as_name))


def explode_with_position(df: DataFrame, column: str, as_name: str, *keep: str) -> DataFrame:
    """As :func:`explode_list`, with the element's 1-based place in the list as ``position``."""
    exploded = df.select(*keep, F.posexplode(F.col(column)).alias("pos", as_name))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), as_name)


def explode_distinct(df: DataFrame, column: str, as_name: str, *keep: str) -> DataFrame:
    """One row per distinct element of the list; the de-duplication stays inside the row."""
    return df.select(*keep, F.explode(F.array_distinct(F.col(column))).alias(as_name))
