"""Reading inputs and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, as a Parquet table under the session's shared folder.

    Later steps read the files, so nothing is computed again when an executor
    is lost, and the plan of ``df`` is cut off.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: a split that depends on the key alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


@contextmanager
def without_cycle_search():
    """Pause Python's search for reference cycles, which takes long where millions of small objects have none."""
    collects = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if collects:
            gc.enable()


def in_parts(texts: list[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters, so that what is made of one list stays small."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
