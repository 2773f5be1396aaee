"""Token counts of documents of any length.

A huge document is encoded in overlapping chunks whose tokens carry their places in the text. Two chunks
are spliced where both have a token's start at the edge of white space: tokens don't reach over such an edge, so
what follows it doesn't depend on what came before. If an overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.tokenizer import Words, drops_white_space, encode_all, load

# Characters from which a document is huge, of a chunk, and of an overlap to begin with.
HUGE = 1 << 16
CHUNK = 1 << 14
OVERLAP = 1 << 8


def token_starts(path: str, text: str) -> list[int]:
    """Where each token of ``text`` starts, in characters."""
    if path.endswith(".model"):
        # This library counts in bytes.
        begins = (np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80
        character = np.append(np.cumsum(begins) - 1, len(text))
        return [int(character[p.begin]) for p in load(path).encode(text, return_type="proto").pieces]
    return [start for start, _ in load(path).encode(text, add_special_tokens=False).offsets]


def _edges(text: str, starts: list[int], low: int, high: int) -> set[int]:
    """The starts between ``low`` and ``high`` with white space on one side only."""
    return {s for s in starts if low < s < high and text[s - 1].isspace() != text[s].isspace()}


def count_in_chunks(path: str, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, from chunks of about ``chunk`` characters."""
    total, spliced, begin, end = 0, 0, 0, min(chunk, len(text))
    starts = token_starts(path, text[:end])
    while end < len(text):
        shared = overlap
        while True:
            begin_next = max(begin, end - shared)
            if begin_next == begin:
                # The whole chunk has no place to splice at: it grows.
                end_next = min(len(text), begin + 2 * (end - begin))
                following, place = [begin + s for s in token_starts(path, text[begin:end_next])], spliced
                break
            end_next = min(len(text), begin_next + chunk + shared)
            following = [begin_next + s for s in token_starts(path, text[begin_next:end_next])]
            low = max(begin_next, spliced)
            common = _edges(text, starts, low, end) & _edges(text, following, low, end)
            if common:
                place = min(common)
                total += sum(spliced <= s < place for s in starts)
                break
            shared *= 2
        starts, spliced, begin, end = following, place, begin_next, end_next
    return total + sum(s >= spliced for s in starts)


@lru_cache(maxsize=2)
def _lengths(path: str) -> Words:
    return Words(path, lambda ids: len(ids) // 4)


def count_tokens(path: str, texts: list[str]) -> list[int]:
    """The number of tokens of each whole text."""
    usual = [t for t in texts if len(t) < HUGE]
    if drops_white_space(path):
        counts = iter(_lengths(path).of_texts(usual, sum))
    else:
        counts = iter(map(len, encode_all(path, usual)))
    return [next(counts) if len(t) < HUGE else count_in_chunks(path, t) for t in texts]


def token_counts(
    docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a .json or .model vocabulary file that every executor has, by default a
    file in the folder that TOKENIZER_DIR names. A missing text counts as an empty one. Strings of special
    tokens in a text are treated as the library does by default.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(path, texts.tolist()), dtype="int64")

    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = counted.withColumn("n_tokens", count("text"))
    return counted.select(
        F.col("id").alias(id_col),
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
