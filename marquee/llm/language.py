"""Language identification with a string kernel.

Two texts are as similar as the letter n-grams (one to three letters) that occur in both, whatever
their number, divided by the geometric mean of the n-grams that each has. The kernel between all texts
is approximated from a few landmark texts (Nyström), and one ridge regression for each language,
that language against the rest, gives the scores. All of it is products of matrices, for many texts at once.

A very long text has nearly every n-gram and would be like any other. Texts are therefore compared in windows of
a few thousand letters, and the scores of all windows are averaged.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
# N-grams are hashed to so many places.
PLACES = 1 << 14
# Whether each code point is a letter.
IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)
WINDOW = 2000
# Texts of each language to learn from, at most about so many, and landmarks among all of them.
TEXTS_A_LANGUAGE = 500
LANDMARKS = 128
RIDGE = 1e-2
TEXTS_AT_ONCE = 128


def only_letters(text: str) -> str:
    """The text with one space in place of whatever stands between letters, and nothing before or after them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = IS_LETTER[codes]
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    return np.where(letters, codes, np.uint32(ord(" ")))[kept].tobytes().decode("utf-32-le").strip()


def windows(text: str | None) -> list[str]:
    """The text in lower case and without anything but letters, in windows of equal length; none without letters."""
    words = only_letters((text or "").lower())
    if not words:
        return []
    count = -(-len(words) // WINDOW)
    size = -(-len(words) // count)
    return [part for at in range(0, len(words), size) if (part := words[at : at + size].strip())]


def present(window: str) -> np.ndarray:
    """Which n-gram places occur in a window."""
    letters = np.frombuffer(f" {window} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    there = np.zeros(PLACES, dtype=bool)
    grams = letters
    for _ in range(3):
        there[(grams * np.uint32(2654435761)) >> np.uint32(18)] = True
        grams = grams[:-1] * np.uint32(1000003) + letters[len(letters) - len(grams) + 1 :]
    return there


def similarity(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel between rows and landmarks, both 0/1 matrices with a column for each place."""
    return (rows @ landmarks.T) / np.sqrt(np.outer(rows.sum(1), landmarks.sum(1)))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, langs: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
        """Learn from the n-gram places of texts and their languages."""
        languages = sorted(set(langs))
        chosen = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).round().astype(int)].astype(np.float32)
        values, vectors = np.linalg.eigh(similarity(chosen, chosen).astype(np.float64))
        kept = values > 1e-6 * values[-1]
        to_features = vectors[:, kept] / np.sqrt(values[kept])
        near = [
            similarity(rows[at : at + TEXTS_AT_ONCE].astype(np.float32), chosen) for at in range(0, len(rows), TEXTS_AT_ONCE)
        ]
        features = np.concatenate(near) @ to_features
        targets = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
        # Languages count alike, however many texts each has.
        share = 1 / np.sqrt(len(languages) * (targets > 0).sum(0))[(targets > 0).argmax(1)][:, None]
        a, b = features * share, targets * share
        solved = np.linalg.solve(a.T @ a + ridge * np.eye(a.shape[1]) / len(rows), a.T @ b)
        return cls(languages, chosen, (to_features @ solved).astype(np.float32))

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred and score (0 to 1) of each text."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        waiting: list[tuple[int, str]] = []

        def score() -> None:
            """Add the scores of the waiting windows to those of their texts."""
            found = similarity(np.stack([present(w) for _, w in waiting]).astype(np.float32), self.landmarks) @ self.weights
            np.add.at(sums, [i for i, _ in waiting], found)
            np.add.at(counts, [i for i, _ in waiting], 1)
            waiting.clear()

        for i, text in enumerate(texts):
            for window in windows(text):
                waiting.append((i, window))
                if len(waiting) == TEXTS_AT_ONCE:
                    score()
        if waiting:
            score()
        told = counts > 0
        langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        mean = sums[told] / counts[told, None]
        langs[told] = np.array(self.languages, dtype=object)[mean.argmax(1)]
        scores[told] = np.clip((mean.max(1, initial=-1) + 1) / 2, 0, 1)
        return pd.DataFrame({"lang_pred": langs, "score": scores})


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_a_language: int = TEXTS_A_LANGUAGE
) -> LanguageModel | None:
    """Learn from a sample of the documents that have a language and letters.

    The sample has all texts of a language with up to ``texts_a_language`` different ones, else about that many, chosen
    by a hash of the text. Copies of a text count once, and a long text is learned by the window in its middle. The driver gets
    n-gram places (2 kB a text), not texts.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null")
    texts = F.count_distinct(F.xxhash64("text")).alias("texts")
    counts = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(texts).collect()}
    if not counts:
        return None

    @pandas_udf("binary")
    def places(texts: pd.Series) -> pd.Series:
        parts = map(windows, texts)
        return pd.Series([np.packbits(present(p[len(p) // 2])).tobytes() if p else None for p in parts], dtype=object)

    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_a_language / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 31)) / float(1 << 31)
    sample = rows.filter(drawn <= shares[F.col("lang")]).distinct().select("lang", places("text").alias("places"))
    found = sorted((r.lang, bytes(r.places)) for r in sample.collect() if r.places is not None)
    if not found:
        return None
    places_of = np.unpackbits(np.frombuffer(b"".join(p for _, p in found), dtype=np.uint8)).reshape(len(found), PLACES)
    return LanguageModel.fit(places_of, [lang for lang, _ in found])


def has_letters(text: Column) -> Column:
    """Whether a text has anything that its language could be told by; false for a missing text."""

    @pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(only_letters(t or "")) for t in texts], dtype=bool)

    return found(text)


def predicted_language(model: LanguageModel | None, text: Column) -> Column:
    """A struct of lang_pred and score for each text; ``und`` with score 0 for texts without letters or without a model."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    return predict(text)
