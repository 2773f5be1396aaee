"""Near-duplicate vectors by E8 lattice hashing.

Each table projects the unit vectors to eight random directions and decodes the
result to the nearest point of the E8 lattice, the densest packing in eight
dimensions: close vectors mostly fall into the same cell. A vector also joins the cells
of the lattice points that come next after its own, so a pair cut apart by a cell's
border still meets. Vectors that meet are compared by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.components import connected_components
from marquee.llm.groups import meetings, runs
from marquee.llm.tables import written

TABLES = 6
PROBES = 1
# Size of a lattice step, in units of a projection's spread over random unit vectors.
CELL = 1.6
SEED = 11


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row, doubled so that all coordinates are integers.

    E8 is the union of D8, the integer points with an even sum, and D8 shifted by a half in every coordinate.
    """
    even = _nearest_d8(points)
    shifted = _nearest_d8(points - 0.5) + 0.5
    nearer = ((points - even) ** 2).sum(1) <= ((points - shifted) ** 2).sum(1)
    return np.rint(2 * np.where(nearer[:, None], even, shifted)).astype(np.int64)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(1) % 2)
    off = points[odd] - rounded[odd]
    worst = np.abs(off).argmax(1)
    rounded[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return rounded


def cells(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, cell: float = CELL) -> np.ndarray:
    """Hashes of the cells that each unit vector joins: its own and ``probes`` neighbours in each table.

    A neighbour is found by stepping from the cell's centre through the vector and decoding again, first
    straight on, then with the smallest of the steps left out.
    """
    rng = np.random.default_rng(SEED)
    weights = np.random.default_rng(SEED + 1).integers(1, 2**55, size=8) | 1
    found = []
    for table in range(tables):
        points = units @ rng.standard_normal((units.shape[1], 8)) / cell
        own = nearest_e8(points)
        visits = [own]
        off = points - own / 2
        for _ in range(probes):
            reach = np.linalg.norm(off, axis=1, keepdims=True)
            visits.append(nearest_e8(own / 2 + off / np.maximum(reach, 1e-12) * 1.2))
            off = np.where(np.abs(off) == np.abs(off).max(1, keepdims=True), 0, off)
        found += [v @ weights + table for v in visits]
    return np.stack(found, axis=1)


def _stack(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), max(width, 1)))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return rows


def usable(vector: str):
    """Whether a vector column holds a vector of finite components (exact zeros allowed)."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def lattice_components(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    tables: int = TABLES,
    probes: int = PROBES,
    cell: float = CELL,
    block_rows: int = 4096,
) -> DataFrame:
    """Per row of ``vectors``: its id, n_links, component_id and whether it is kept.

    Two rows are linked if their labels are equal and the cosine of their vectors, in double
    precision, is at least ``min_cosine``. n_links counts the other rows linked to a row directly,
    component_id is the smallest id that links lead to, and a row is kept if that is its own.
    Vectors that are missing, empty, zero or not finite, and those without a label, link with
    nothing. Equal vectors are compared once, whatever their number.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    takes_part = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.withColumn("compared", takes_part)
    classes = written(
        rows.filter("compared")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("member", F.xxhash64("label", "vector", "first")),
        "vector-classes",
    )

    @pandas_udf("array<long>")
    def cells_of(column: pd.Series) -> pd.Series:
        units = _stack(column)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        return pd.Series(list(cells(units, tables, probes, cell)))

    visits = classes.withColumn("cells", F.transform(cells_of("vector"), lambda c: F.xxhash64("label", c)))
    visits = visits.select("member", "copies", "vector", "cells", F.explode(F.array_distinct("cells")).alias("cell"))
    met = meetings(visits, "cell", "member", block_rows)

    def compare(frames):
        for run in runs(frames, ["cell", "left", "right"]):
            left, right = run["left"][0], run["right"][0]
            one = np.flatnonzero(run["block"] == left)
            other = one if left == right else np.flatnonzero(run["block"] == right)
            if len(one) and len(other):
                yield from _compare(run, one, other, left == right, min_cosine)

    found = written(met.mapInPandas(compare, "member long, links long, linked_to long"), "vector-links")
    counted = found.groupBy("member").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("member").alias("a"), F.col("linked_to").alias("b")))
    rooted = (
        classes.join(counted, "member", "left")
        .join(roots, F.col("member") == F.col("node"), "left")
        .select("label", "vector", "first", "copies", "links", F.coalesce("root", "member").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(smallest, "root").select(
        F.col("label").alias("_label"),
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    same = F.col("compared") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return rows.join(known, same, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def _compare(run: dict, one: np.ndarray, other: np.ndarray, same: bool, min_cosine: float, at_once: int = 512):
    """Links between two blocks of a cell: their number per member and one link into each connected part."""
    units = _stack(pd.Series(run["vector"]))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    members, copies, cells_of = run["member"], run["copies"], np.stack(run["cells"])
    links = np.zeros(len(members), dtype=np.int64)
    label = np.arange(len(members))
    for start in range(0, len(one), at_once):
        part = one[start : start + at_once]
        i, j = np.nonzero(units[part] @ units[other].T >= min_cosine)
        i, j = part[i], other[j]
        if same:
            i, j = i[i < j], j[i < j]
        first = _first_shared(cells_of, i, j) == run["cell"][0]
        np.add.at(links, i[first], copies[j[first]])
        np.add.at(links, j[first], copies[i[first]])
        for a in np.unique(i):
            met = np.unique(label[np.append(j[i == a], a)])
            if met.size > 1:
                label[np.isin(label, met)] = met[0]
    touched = np.flatnonzero((links > 0) | (label != np.arange(len(label))))
    if touched.size:
        yield pd.DataFrame({"member": members[touched], "links": links[touched], "linked_to": members[label[touched]]})


def _first_shared(cells_of: np.ndarray, i: np.ndarray, j: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """The smallest cell that the members of each pair share: vectors may meet often, but a pair counts there only."""
    smallest = np.empty(len(i), dtype=np.int64)
    for start in range(0, len(i), at_once):
        a, b = cells_of[i[start : start + at_once]], cells_of[j[start : start + at_once]]
        shared = (a[:, :, None] == b[:, None, :]).any(2)
        smallest[start : start + at_once] = np.where(shared, a, np.iinfo(np.int64).max).min(1)
    return smallest
