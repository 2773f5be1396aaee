"""Byte-level BPE by replaying the merges over many words at once.

All new words of a batch of documents are laid out byte by byte. An index says for each merge where in these
words its pair stands. Merges are applied in rank order, each at all its places at once, and only the pairs with
the neighbours of a place change. The tokens of a word are kept for later documents of the same worker.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.tables import in_parts, without_cycle_search

# How texts are split before merging, as published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text may be cut before a space that follows anything but white space: no match reaches over such a place.
CUT = re.compile(r"(?<=\S)(?= )")
SPACES = re.compile(r"\s ")
# Bytes of pieces and their tokens after which a worker begins to forget those that it hasn't met again.
KEPT_BYTES = 16_000_000
# Longer pieces are kept only while their own texts are encoded.
KEPT_LENGTH = 64
# Texts of about so many characters are looked through for new words together.
MERGED_TOGETHER = 3_000_000
# New words of about so many bytes are merged together; only a single word may be longer.
REPLAYED_BYTES = 2_000_000


class Merges:
    """The merges of a vocabulary, for replaying them over words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # The number that stands between words, larger than any token's.
        self.gap = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        # Tokens that, once merged, can belong to a pair of a lower rank.
        self.give_way = set()
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.gap + 1) + right] = rank
                    if rank < max(left, right):
                        self.give_way.add(max(left, right))
        # The last pair is larger than any that is looked up.
        self.pairs = np.array(sorted(pairs) + [(self.gap + 1) ** 2])
        self.merged = np.array([pairs[p] for p in sorted(pairs)] + [-1], dtype=np.int32)
        # Two places of such a token can overlap, as it ends in the way it begins.
        self.overlaps = {r for t, r in ranks.items() if any(t[:n] == t[-n:] for n in range(1, len(t)))}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, -1 where there is none."""
        pair = left.astype(np.int64) * (self.gap + 1) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as little-endian unsigned 32-bit integers."""
        ends = np.cumsum([len(w) + 1 for w in words])
        tokens = self.of_byte[np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)]
        tokens[0] = tokens[ends] = self.gap
        after = np.arange(1, len(tokens) + 1, dtype=np.int32)
        before = np.arange(-1, len(tokens) - 1, dtype=np.int32)
        # The rank of the pair that begins at each place, and the places by rank.
        pending = np.append(self.rank(tokens[:-1], tokens[1:]), np.int32(-1))
        places = np.argsort(pending, kind="stable").astype(np.int32)
        starts = pending[places].searchsorted(np.arange(self.gap + 1)).tolist()
        later = defaultdict(list)
        alone = set()
        for rank in range(self.gap):
            at = places[starts[rank] : starts[rank + 1]]
            if rank in later:
                at = np.concatenate([at, np.array(later.pop(rank))])
            if not len(at):
                continue
            # A place is out of date if one of its two parts has been merged with another neighbour.
            at = at[pending[at] == rank]
            if rank in self.overlaps:
                at = _leftmost(np.unique(at), after)
            right = after[at]
            following = after[right]
            tokens[at] = rank
            tokens[right] = -1
            pending[right] = -1
            after[at] = following
            before[following] = at
            if rank in self.give_way:
                # Of two such places side by side, the second may have had to wait.
                alone.update(ends.searchsorted(at[tokens[following] == rank]).tolist())
            changed = np.concatenate([before[at], at])
            new = self.rank(tokens[changed], tokens[after[changed]])
            pending[changed] = new
            for next_rank, place in zip(new.tolist(), changed.tolist()):
                if next_rank > rank:
                    later[next_rank].append(place)
                elif next_rank >= 0:
                    alone.add(int(ends.searchsorted(place)))
        tokens[ends] = tokens[0] = -1
        left = tokens >= 0
        bounds = (4 * np.cumsum(left)[ends]).tolist()
        ids = tokens[left].astype("<u4").tobytes()
        found = [ids[start:end] for start, end in zip([0, *bounds], bounds)]
        for word in alone:
            found[word] = self.one_by_one(words[word])
        return found

    def one_by_one(self, word: bytes) -> bytes:
        """As :meth:`replay`, for a word in which a merge makes way for one of lower rank."""
        # An empty part stands after the word and, as the last of the list, before it. A merged part is empty, too.
        parts = [*(word[i : i + 1] for i in range(len(word))), b""]
        after = [*range(1, len(parts)), 0]
        before = [-1, *range(len(word))]

        def pair(at: int) -> tuple[int, int]:
            left, right = parts[at], parts[after[at]]
            return (self.ranks.get(left + right, self.gap) if left and right else self.gap), at

        order = [p for p in map(pair, range(len(word))) if p[0] < self.gap]
        heapify(order)
        while order:
            lowest = heappop(order)
            at = lowest[1]
            if pair(at) != lowest:
                continue
            right = after[at]
            parts[at], parts[right] = parts[at] + parts[right], b""
            after[at] = after[right]
            before[after[right]] = at
            for changed in (before[at], at):
                if pair(changed)[0] < self.gap:
                    heappush(order, pair(changed))
        return np.array([self.ranks[p] for p in parts if p], dtype="<u4").tobytes()


def _leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The places of a pair without those that overlap an earlier one that stays."""
    if not (after[places[:-1]] == places[1:]).any():
        return places
    kept, taken = [], -1
    for place, right in zip(places.tolist(), after[places].tolist()):
        if place != taken:
            kept.append(place)
            taken = right
    return np.array(kept)


class ByteBpe:
    """Encodes and decodes with a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.merges = ranks, Merges(ranks)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.tokens = np.full(self.merges.gap, None, dtype=object)
        self.tokens[list(ranks.values())] = list(ranks)
        # \s is meant as Unicode's white space, without the control characters that Python adds.
        self.pattern = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}"))
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.kept = 0

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        found = []
        with without_cycle_search():
            for together in in_parts(texts, MERGED_TOGETHER):
                long = self._meet(together)
                for part in in_parts(together):
                    found += [b"".join(map(self.known.__getitem__, pieces(text))) for text in part]
                for piece in long:
                    del self.known[piece]
        return found

    def _meet(self, texts: list[str]) -> list[str]:
        """See to it that ``known`` has all pieces of the texts; returns those too long to be kept for others."""
        if self.kept > KEPT_BYTES:
            # Pieces that still occur move on, and those that don't are forgotten the next time.
            self.known, self.before, self.kept = {}, self.known, 0
        split = {}
        for part in in_parts(texts):
            for piece in set().union(*map(pieces, part)).difference(self.known, split):
                if piece in self.before:
                    self._keep(piece, self.before[piece])
                else:
                    split[piece] = self.pattern.findall(piece)
        ids, words, new = {}, [], []
        for word in set().union(*split.values()):
            known = self.known.get(word) or self.before.get(word)
            if known is None:
                data = word.encode("utf-8", "replace")
                known = self.packed.get(data)
            if known is None:
                words.append(word)
                new.append(data)
            else:
                ids[word] = known
        for part in in_parts(new, REPLAYED_BYTES):
            ids.update(zip(words, self.merges.replay(part)))
            del words[: len(part)]
        for piece, found in split.items():
            self._keep(piece, b"".join(map(ids.__getitem__, found)))
        return [piece for piece in split if len(piece) > KEPT_LENGTH]

    def _keep(self, piece: str, ids: bytes) -> None:
        self.known[piece] = ids
        self.kept += sys.getsizeof(piece) + sys.getsizeof(ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(self.tokens[np.frombuffer(ids, dtype="<u4")].tolist())


def pieces(text: str) -> list[str]:
    """The text, cut at such places that each piece can be encoded by itself."""
    return CUT.split(text) if SPACES.search(text) else _at_spaces(text)


def _at_spaces(text: str) -> list[str]:
    """:data:`CUT` for a text whose spaces all follow something else."""
    first, *others = text.split(" ")
    return [first, *[" " + piece for piece in others]]


@lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBpe:
    return ByteBpe.from_file(path)


def byte_bpe_round_trip(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, n_tokens, and the SHA-256 of its token ids and of the bytes they decode to.

    ``ranks`` is the path of a rank file (one token in base64 and its rank a line) that every executor has, by
    default a file in the folder that TOKENIZER_DIR names. Strings of special tokens are ordinary text. A
    missing text counts as an empty one.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        bpe = _loaded(path)
        rows = [
            (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
            for ids in bpe.encode(texts.tolist())
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.select(F.col(id_col).alias("id"), encode(F.coalesce(text_col, F.lit(""))).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.*")
