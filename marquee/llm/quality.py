"""Quality of documents by regularised quadratic discriminant analysis.

A text is described by a few statistics, transformed so that they spread roughly like a normal
distribution. Each class has a mean and a covariance, shrunk towards a multiple of the identity,
whose Cholesky factor is kept. The score is the chance of the good class that follows from the
difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.tables import written

SHRINKAGE = 0.05
# Kinds of bytes in UTF-8 text: control and white space, symbols, plain punctuation, digits, capitals, small letters, others.
KINDS = np.full(256, 6)
KINDS[:33] = 0
KINDS[33:127] = 1
KINDS[list(b".,;:?'()-")] = 2
KINDS[48:58] = 3
KINDS[65:91] = 4
KINDS[97:123] = 5
FEATURES = 7


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text; a missing text counts as an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    space, symbols, points, digits, capitals, small, others = (
        np.bincount(KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=7).tolist()
    )
    words = data.split()
    n = len(words)
    again = sum(map(eq, words, words[1:]))
    short = sum(1 for w in words if len(w) <= 3)
    letters = capitals + small + others

    return [
        _odds(symbols, len(data), 0.002, 100),
        _odds(points, len(data), 0.03, 100),
        _odds(digits, len(data), 0.002, 100),
        _odds(capitals, letters, 0.03, 100),
        _odds(again, n, 0.01, 20),
        _odds(short, n, 0.35, 20),
        float(np.log((letters + 100) / (n + 20))),
    ]


def _odds(part: float, whole: float, usual: float, weight: float) -> float:
    """Log odds of a share, held near its usual value in short texts, which say little, by ``weight`` extra units."""
    part, whole = part + usual * weight, whole + weight
    return float(np.log(part / (whole - part + usual * weight)))


@dataclass
class Discriminant:
    """Per class (0 and 1): log prior, mean, Cholesky factor of the shrunk covariance and its log determinant."""

    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    @classmethod
    def fit(cls, counts, sums, squares, shrinkage: float = SHRINKAGE) -> Discriminant | None:
        """From each class's number of rows, sum and sum of outer products; None unless both classes have rows."""
        if min(counts) < 1:
            return None
        classes = []
        for n, total, square in zip(counts, sums, squares):
            mean = total / n
            cov = square / n - np.outer(mean, mean)
            level = max(np.trace(cov) / len(mean), 1e-6)
            factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * level * np.eye(len(mean)))
            classes.append((np.log(n / sum(counts)), mean, factor, 2 * np.log(np.diag(factor)).sum()))
        return cls(classes)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of statistics."""
        logs = []
        for prior, mean, factor, log_det in self.classes:
            away = np.linalg.solve(factor, (rows - mean).T)
            logs.append(prior - 0.5 * (log_det + (away**2).sum(0)))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit to all labelled rows.

    ``described`` has id and stats, ``labels`` id and good (0 or 1). Each task sums up its rows, so the
    driver gets a few small matrices for each task.
    """
    rows = described.join(labels.filter("good in (0, 1)"), "id").select("stats", F.col("good").cast("int").alias("good"))

    def add_up(frames):
        counts, sums, squares = np.zeros(2), np.zeros((2, FEATURES)), np.zeros((2, FEATURES, FEATURES))
        for frame in frames:
            for good in (0, 1):
                part = frame.loc[frame["good"] == good, "stats"]
                if len(part):
                    x = np.stack(part)
                    counts[good] += len(x)
                    sums[good] += x.sum(0)
                    squares[good] += x.T @ x
        if counts.any():
            yield pd.DataFrame({"n": counts, "sums": list(sums), "squares": list(squares.reshape(2, -1)), "good": [0, 1]})

    parts = rows.mapInPandas(add_up, "n double, sums array<double>, squares array<double>, good int").collect()
    counts, sums, squares = np.zeros(2), np.zeros((2, FEATURES)), np.zeros((2, FEATURES, FEATURES))
    for part in parts:
        counts[part.good] += part.n
        sums[part.good] += part.sums
        squares[part.good] += np.reshape(part.squares, (FEATURES, FEATURES))
    return Discriminant.fit(counts, sums, squares)


def _describe(text: Column) -> Column:
    @pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return describe(text)


def _score(model: Discriminant, stats: Column) -> Column:
    @pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(stats)) if len(stats) else [], dtype="float64")

    return score(stats)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the chance that each document of ``docs`` is good, after learning from ``labels`` (id, good).

    Texts that are missing or empty are scored like any other. Without labels of both classes every
    score is 1, so nothing is rejected.
    """
    described = written(docs.select(F.col(id_col).alias("id"), _describe(F.col(text_col)).alias("stats")), "text-statistics")
    model = fit_quality(described, labels)
    if model is None:
        return described.select("id", F.lit(1.0).alias("score"))
    return described.select("id", _score(model, F.col("stats")).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with all their columns, after learning from ``labels`` (id, good)."""
    described = written(docs.select(F.col(id_col).alias("id"), _describe(F.col(text_col)).alias("stats")), "text-statistics")
    model = fit_quality(described, labels)
    return docs if model is None else docs.filter(_score(model, _describe(F.col(text_col))) >= 0.5)
