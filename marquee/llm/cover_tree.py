"""Hard negatives for training embeddings, found in cover trees by inner product.

For an anchor vector, its positives are the nearest vectors of its own label. A hard negative has another label and a score
in a window below the positive's: near enough to teach something, and not so near that its label is likely wrong.

Candidates are lifted by one component so that all have the same length. On that sphere, the distance to a node's centre
bounds every inner product below the node from above and below. A search goes to the node with the best bound first,
skips nodes that lie outside all windows, and computes the exact scores of the rows in the leaves that it reaches.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.lattice import usable
from marquee.llm.tables import written

# Components of the vectors that one tree holds, and anchors that search it in one task.
TREE_COMPONENTS = 2_000_000
ANCHORS_AT_ONCE = 4096
LEAF_ROWS = 1024
# Sums of whole numbers up to this are exact in doubles, which are multiplied much faster than integers.
EXACT = 2**53


def whole_numbers(vectors, width: int, scale: int) -> np.ndarray:
    """floor(``scale`` * x) of each component as a double, one row a vector; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = np.floor(scale * np.asarray(v, dtype=np.float64))
    return rows


class CoverTree:
    """A tree over integer vectors in which each node covers its rows within a radius, smaller on every level."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        exact = vectors.astype(np.float64)
        squares = (exact**2).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0))) or 1.0
        self.lifted = np.column_stack([exact, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])
        self.centres, self.reach, self.children, self.rows = [], [], [], []
        self._add(0, np.arange(len(vectors)))
        at = 0
        while at < len(self.rows):
            if len(self.rows[at]) > leaf_rows:
                self._divide(at, leaf_rows // 2)
            at += 1
        self.centres = exact[self.centres]
        # The angle, seen from the middle of the sphere, between a centre and its farthest row.
        self.angles = 2 * np.arcsin(np.minimum(np.array(self.reach) / (2 * self.length), 1))
        del self.lifted
        # The rows of each leaf lie side by side.
        self.order = np.concatenate(self.rows)
        self.ends = np.cumsum([len(rows) for rows in self.rows])
        self.vectors, self.doubles = vectors[self.order], exact[self.order]

    def _add(self, centre: int, rows: np.ndarray) -> int:
        self.centres.append(centre)
        self.reach.append(self._distances(centre, rows).max(initial=0))
        self.children.append([])
        self.rows.append(rows)
        return len(self.rows) - 1

    def _distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.lifted[rows] - self.lifted[centre]) ** 2).sum(axis=1))

    def _divide(self, node: int, few: int) -> None:
        """Cover the rows of a node by nodes of a radius that half of them have to its centre; up to ``few`` rows stay with it."""
        left, centre = self.rows[node], self.centres[node]
        radius = np.median(self._distances(centre, left))
        if radius >= self.reach[node]:
            return
        while len(left) > few:
            near = self._distances(centre, left) <= radius
            self.children[node].append(self._add(centre, left[near]))
            left = left[~near]
            centre = left[0] if len(left) else centre
        self.rows[node] = left

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product with ``query`` that the rows below each node can have."""
        most = float(np.sqrt((query.astype(np.float64) ** 2).sum())) * self.length
        angle = np.arccos(np.clip(self.centres @ query / (most or 1.0), -1, 1))
        # Angles are rounded, so bounds are a little wider.
        slack = 1 + 1e-6 * most
        return most * np.cos(np.minimum(angle + self.angles, np.pi)) - slack, most * np.cos(np.maximum(angle - self.angles, 0)) + slack

    def best(self, query: np.ndarray, wanted: np.ndarray, order: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list:
        """For each window from ``lows`` to ``highs``, the rows and scores of the ``k`` best ``wanted`` rows in it.

        Rows with equal scores come in the order of ``order``.
        """
        lowest, highest = self.bounds(query)
        wanted = wanted[self.order]
        # No inner product is larger than that of the lengths.
        exact = self.length * float(np.sqrt((query.astype(np.float64) ** 2).sum())) * len(query) < EXACT
        vectors, query = (self.doubles, query.astype(np.float64)) if exact else (self.vectors, query)
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(lows)
        # A score below this can't be among a window's best any more.
        needed = np.array(lows)
        waiting = [(-highest[0], 0)]
        while waiting:
            limit, node = heappop(waiting)
            if -limit < needed.min():
                break
            if not ((highest[node] >= needed) & (lowest[node] <= highs)).any():
                continue
            for child in self.children[node]:
                heappush(waiting, (max(limit, -highest[child]), child))
            if not len(self.rows[node]):
                continue
            leaf = slice(self.ends[node] - len(self.rows[node]), self.ends[node])
            scores = vectors[leaf] @ query
            inside = (scores >= needed[:, None]) & (scores <= highs[:, None]) & wanted[leaf]
            for w in np.flatnonzero(inside.any(axis=1)):
                r = np.concatenate([found[w][0], self.order[leaf][inside[w]]])
                s = np.concatenate([found[w][1], scores[inside[w]].astype(np.int64)])
                first = np.lexsort([order[r], -s])[:k]
                found[w] = r[first], s[first]
                if len(first) == k:
                    needed[w] = s[first[-1]]
        return found


def _search(width: int, scale: int, k: int, same_label: bool):
    """For a group of anchors and a block of candidates: the best candidates for each window of each anchor."""

    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(anchors) and len(candidates):
            tree = CoverTree(whole_numbers(candidates["vector"], width, scale))
            ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
            queries = whole_numbers(anchors["vector"], width, scale)
            for number, anchor, label, query, lows, highs in zip(anchors["number"], anchors["id"], anchors["label"], queries, anchors["lows"], anchors["highs"]):
                wanted = ((labels == label) == same_label) & (ids != anchor)
                for place, (found, scores) in enumerate(tree.best(query, wanted, ids, np.array(lows), np.array(highs), k)):
                    rows += [(number, place, ids[r], s) for r, s in zip(found, scores)]
        return pd.DataFrame(rows, columns=["number", "place", "found", "score"])

    return search


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` picks.

    A score is the inner product of the components as floor(``scale`` * x). An anchor's positives are its ``positives`` best
    other rows of its label. For each, the ``negatives`` best rows of other labels follow whose score is between the two
    percentages of ``window`` of the positive's score. Ties go to the smaller id; there are fewer rows where fewer exist.

    Rows without an id or a label, and vectors that are missing, empty or not finite, take no part. Components that only one of
    two vectors has count as zero. Rows with the anchor's own id are left out, and other repeated rows count each time. Scores must fit into 64 bits.

    Rows are dealt to blocks by a number of their own, so equal ids or labels don't gather in one. Every block of candidates is
    held against every group of anchors, in a task each.
    """
    rows = vectors.filter(usable(vector_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(
        F.monotonically_increasing_id().alias("number"),
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = written(rows, "candidates")
    count, anchor_count, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-count * (width or 1) // TREE_COMPONENTS))
    groups = max(1, -(-anchor_count // ANCHORS_AT_ONCE))

    def dealt(to: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(to)).cast("int")

    candidates = rows.select("id", "label", "vector", dealt(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    anchors = rows.filter("is_anchor").drop("is_anchor")

    def best(anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best for each window of each anchor, from all blocks, with their rank."""
        meeting = anchors.select("*", dealt(groups).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        met = meeting.groupBy("block", "group").cogroup(candidates.groupBy("block", "group"))
        found = met.applyInPandas(_search(width or 1, scale, k, same_label), "number long, place int, found long, score long")
        order = Window.partitionBy("number", "place").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    anywhere = [F.array(F.lit(end).cast("long")).alias(name) for name, end in (("lows", -(2**62)), ("highs", 2**62))]
    near = best(anchors.select("*", *anywhere), positives, True).groupBy("number").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("found").alias("id"), "score"))).alias("positives")
    )
    near = written(anchors.join(near, "number"), "anchors")
    low, high = window

    def hundredths(part: Column) -> Column:
        """The largest whole number up to ``part`` / 100."""
        return F.call_function("div", part - F.pmod(part, F.lit(100)), F.lit(100))

    # The whole numbers at the window's ends: the lower one rounded up, the upper one down.
    lows = F.transform("positives", lambda p: -hundredths(-p["score"] * low))
    highs = F.transform("positives", lambda p: hundredths(p["score"] * high))
    windows = near.select("number", "id", "label", "vector", lows.alias("lows"), highs.alias("highs"))
    found = best(windows, negatives, False).join(near.select("number", F.col("id").alias("anchor"), "positives"), "number")
    positive = F.col("positives")[F.col("place")]
    return found.select(
        F.col("anchor").alias("anchor_id"),
        positive["id"].alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
