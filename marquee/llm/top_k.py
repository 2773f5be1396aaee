"""Exact top-k by inner product, reading sorted lists without random access.

For each component of the vectors there is a list of the candidates' values in order.
All lists are read from their better end to the same depth. A value not yet read lies
between the last value read and the far end of its list, which bounds every candidate's
score from below and above. Reading goes deeper until few candidates can still reach the
k-th best lower bound; the final scores of those are then resolved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.lattice import usable
from marquee.sources.storage import new_run_dir

SCALE = 1024
# Shares of each list that are read before the bounds are looked at again. With many components, only the last ones rule out most candidates.
DEPTHS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 0.99)
LISTED_AT_ONCE = 8192


def scaled(vectors, width: int) -> np.ndarray:
    """floor(1024 * x) of the first ``width`` components of each vector, one row a vector, filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        v = np.asarray(v, dtype=np.float64)[:width]
        rows[i, : len(v)] = np.floor(SCALE * v)
    return rows


def contenders(queries: np.ndarray, block: np.ndarray, own: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
    """Which candidates (columns) may be among the k best of each query (rows).

    ``own`` marks candidates a query leaves out and ``known`` is a score that k earlier candidates of
    the query reach. A list serves queries with a positive component from its top and others from its bottom.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(block, axis=0)
    may = ~own
    for depth in DEPTHS:
        read = int(len(block) * depth)
        if read <= k or may.sum() <= 4 * k * len(queries):
            break
        top, bottom = lists[-read], lists[read - 1]
        from_top, from_bottom = block >= top, block <= bottom
        at_most = up @ np.where(from_top, block, top).T + down @ np.where(from_bottom, block, bottom).T
        at_least = up @ np.where(from_top, block, lists[0]).T + down @ np.where(from_bottom, block, lists[-1]).T
        at_least[own] = -np.inf
        known = np.maximum(known, np.partition(at_least, -k, axis=1)[:, -k])
        may &= at_most >= known[:, None]
    return may


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(frames):
        best = pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype=np.int64)
        known = np.full(len(queries), -np.inf)
        for frame in frames:
            for start in range(0, len(frame), LISTED_AT_ONCE):
                part = frame.iloc[start : start + LISTED_AT_ONCE]
                ids, block = part["vec_id"].to_numpy(), scaled(part["vector"].tolist(), queries.shape[1])
                q, c = np.nonzero(contenders(queries, block, query_ids[:, None] == ids, known, k))
                scores = np.concatenate(
                    [np.zeros(0), *[np.einsum("ij,ij->i", queries[q[a : a + 65536]], block[c[a : a + 65536]]) for a in range(0, len(q), 65536)]]
                )
                found = pd.DataFrame({"query": q, "vec_id": ids[c], "score": scores.astype(np.int64)})
                best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
                best = best.groupby("query").head(k)
                full = best.groupby("query")["score"].agg(["size", "min"])
                full = full[full["size"] == k]
                known[full.index] = full["min"]
        yield best.assign(query_id=query_ids[best["query"]])

    return search


def top_k_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    queries_at_once: int = 2048,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each row of ``vectors`` that ``is_query`` picks.

    A score is the inner product of the vectors' components as floor(1024 * x). Ties go to the smaller
    id. Vectors that are missing, empty or not finite take no part, neither do rows without an id, and
    components that only one of two vectors has count as zero. Rows with the query's own id are left
    out; a repeated query row gives repeated results.

    Queries go to the executors in blocks of about ``queries_at_once`` vectors, and each block is held
    against all rows. Its results are written before the next block is collected, so the driver holds one at a time.
    """
    rows = vectors.filter(usable(vector_col) & F.col(id_col).isNotNull())
    chosen = rows.filter(is_query).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    blocks = -(-chosen.count() // queries_at_once)
    spark = vectors.sparkSession
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    target = new_run_dir(spark, "nearest-vectors")
    none.write.mode("append").parquet(target)
    for block in range(blocks):
        picked = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if not picked:
            continue
        ids = np.array([r.id for r in picked], dtype=np.int64)
        queries = scaled([r.vector for r in picked], max(len(r.vector) for r in picked))
        found = rows.mapInPandas(_search(ids, queries, k), "query long, query_id long, vec_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("vec_id"))
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(target)
    return spark.read.schema(none.schema).parquet(target)
