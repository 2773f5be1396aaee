"""Comparing the rows of each group with each other, however large a group is.

Rows that share a key must all meet, but one group may hold a large part of a
table. :func:`meetings` cuts such a group into blocks and sends every row to one
meeting for each other block, so each pair of rows meets and no task holds more
than two blocks at a time. :func:`runs` then reads the meetings of a sorted
partition one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """``rows`` with the columns left, right and block added, partitioned and sorted for :func:`runs`.

    ``key`` names the group and ``member`` tells its rows apart. A group of up to
    ``block_rows`` rows has the one meeting (0, 0). A larger one is dealt to blocks by
    a hash of ``member``; the meeting (i, j) holds the rows of blocks i and j, and
    (i, i) those of block i alone. Groups of one row are left out, as nothing meets there.
    """
    sizes = rows.groupBy(key).count().filter("count > 1").select(
        F.col(key).alias("_key"), F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")
    )
    dealt = (
        rows.join(sizes, F.col(key) == F.col("_key"))
        .withColumn("block", F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("left", F.least("block", "_other"))
        .withColumn("right", F.greatest("block", "_other"))
        .drop("_key", "_blocks", "_other")
    )
    return dealt.repartition(key, "left", "right").sortWithinPartitions(key, "left", "right", member)


def runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with equal ``keys``, from the frames of one sorted partition."""
    kept = None
    for frame in frames:
        if kept is not None:
            frame = pd.concat([kept, frame], ignore_index=True)
        if frame.empty:
            continue
        columns = {name: frame[name].to_numpy() for name in frame.columns}
        changes = np.zeros(len(frame) - 1, dtype=bool)
        for name in keys:
            changes |= columns[name][1:] != columns[name][:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, stop in zip(starts, starts[1:]):
            yield {name: values[start:stop] for name, values in columns.items()}
        kept = frame.iloc[starts[-1] :]
    if kept is not None and len(kept):
        yield {name: kept[name].to_numpy() for name in kept.columns}
