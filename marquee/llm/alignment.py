"""How the tokens of two tokenizers lie over each other, in each document and in the whole corpus.

Both token sequences of a text are cut wherever tokens of both end at the same byte. Tokens in one such group are linked, and
a pair of ids counts in how many documents it is linked. That shows which token of one vocabulary stands for which of the other.

Corpora repeat whole documents, so texts are brought together by their full text first. Each different text is tokenised and aligned
once, and its pairs count as often as it occurs. Only then are its measures joined to the ids of all its documents.
"""

from __future__ import annotations

import hashlib
import os
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_bpe import pieces
from marquee.llm.tables import in_parts, without_cycle_search, written

# Texts of about so many characters share one list of id pairs.
CHUNK = 2_000_000
# Bytes of pieces and what is known about them after which a worker begins to forget those that it hasn't met again.
KEPT_BYTES = 32_000_000
KEPT_LENGTH = 64
ENCODED_AT_ONCE = 10_000
# Texts with more than this part of all documents are joined by broadcast; there are fewer than 1,000 of them.
FREQUENT = 1000


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself where it can be seen, otherwise one from U+0100 on."""
    seen = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


def groups_of(a: list[int], b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> list[tuple[list[int], list[int]]]:
    """The ids of both sequences, cut wherever tokens of both end."""
    found, i, j, end_a, end_b, from_i, from_j = [], 0, 0, 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            end_a += len(bytes_a[a[i]])
            i += 1
        else:
            end_b += len(bytes_b[b[j]])
            j += 1
        if end_a == end_b:
            found.append((a[from_i:i], b[from_j:j]))
            from_i, from_j = i, j
    return found


class Aligner:
    """Aligns a byte-level BPE vocabulary (.json) with a sentencepiece one (.model) that marks spaces at the front of its tokens.

    No token of either reaches over a space that follows something else, so texts are aligned piece by piece, and a
    worker keeps the pieces it has met lately.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        alphabet = byte_alphabet()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            # Special tokens don't occur in results, whatever their characters.
            self.bytes_a[number] = bytes(alphabet.get(c, 0) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{path_b} has tokens that reach over spaces")
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.known: dict[str, tuple[str, bytes, bytes] | None] = {}
        self.before: dict[str, tuple[str, bytes, bytes] | None] = {}
        self.kept = 0

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the tokenizer adds by itself unless nothing follows."""
        return [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]

    def _align(self, new: list[str]) -> None:
        """Put into ``known``, for each piece: its groups as text, its numbers of tokens and groups, and its linked pairs.

        A pair is one number, with the id of the first vocabulary in its upper half. None stands for a piece whose tokens don't give its bytes again.
        """
        encoded = self.a.encode_batch_fast(new, add_special_tokens=False)
        for piece, a, b in zip(new, encoded, self._encode_b(new)):
            a, data, entry = a.ids, piece.encode("utf-8", "replace"), None
            if b"".join([self.bytes_a[i] for i in a]) == data == b"".join([self.bytes_b[i] for i in b]):
                groups = groups_of(a, b, self.bytes_a, self.bytes_b)
                text = ";".join([f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups])
                links = [i << 32 | j for left, right in groups for i in left for j in right]
                entry = text, np.array([len(a), len(b), len(groups)]).tobytes(), np.array(links, dtype=np.int64).tobytes()
                self.kept += sum(map(sys.getsizeof, entry))
            self.kept += sys.getsizeof(piece)
            self.known[piece] = entry

    def align(self, texts: list[str]) -> list[tuple[str, np.ndarray, np.ndarray] | None]:
        """For each text, with a space before it: its groups, (tokens a, tokens b, groups) and linked pairs, or None."""
        if self.kept > KEPT_BYTES:
            # Pieces that still occur move on, and those that don't are forgotten the next time.
            self.known, self.before, self.kept = {}, self.known, 0
        # What stands before the first space is empty.
        split = [list(filter(None, pieces(" " + text))) for text in texts]
        new = []
        for piece in set().union(*split).difference(self.known):
            if piece in self.before:
                self.known[piece] = self.before[piece]
                self.kept += 300
            else:
                new.append(piece)
        for at in range(0, len(new), ENCODED_AT_ONCE):
            self._align(new[at : at + ENCODED_AT_ONCE])
        found = []
        for parts in split:
            entries = [self.known[p] for p in parts]
            if None in entries:
                found.append(None)
            else:
                text, sizes, links = zip(*entries)
                sizes = np.frombuffer(b"".join(sizes), dtype=np.int64).reshape(-1, 3).sum(axis=0)
                found.append((";".join(text), sizes, np.frombuffer(b"".join(links), dtype=np.int64)))
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return found


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _aligned_texts(path_a: str, path_b: str):
    """For frames of different texts: each one's measures, and once for each chunk the pairs that its texts link.

    ``places`` and ``times`` say which of the chunk's pairs a text links, and how often.
    """

    def align(frames):
        aligner, number = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for frame in frames:
            start = 0
            for texts in in_parts(frame["text"].tolist(), CHUNK):
                part = frame.iloc[start : start + len(texts)]
                start += len(texts)
                with without_cycle_search():
                    found = [one for few in in_parts(texts) for one in aligner.align(few)]
                kept = [(key, copies, *one) for key, copies, one in zip(part["key"], part["copies"], found) if one]
                if kept:
                    yield _chunk(number, *zip(*kept))
                number += 1

    return align


def _chunk(number: int, keys, copies, groups, sizes, links) -> pd.DataFrame:
    held = [np.unique(pairs, return_counts=True) for pairs in links]
    pairs, places = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
    weights = np.bincount(places, np.repeat(copies, [len(h[0]) for h in held]), len(pairs)).astype(np.int64)
    ends = np.cumsum([len(h[0]) for h in held])[:-1]
    rows = pd.DataFrame(np.array(sizes), columns=["n_a", "n_b", "n_groups"])
    return rows.assign(
        key=keys,
        chunk=number,
        n_links=[len(pairs) for pairs in links],
        groups_sha256=[hashlib.sha256(text.encode()).hexdigest() for text in groups],
        places=[p.astype(np.int32).tobytes() for p in np.split(places, ends)],
        times=[h[1].astype(np.int32).tobytes() for h in held],
        pairs=[pairs, *[None] * (len(held) - 1)],
        weights=[weights, *[None] * (len(held) - 1)],
    )


def _summed(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """The sums over each text's links of one chunk, from the corpus-wide counts of the chunk's pairs."""
    pairs = pairs.sort_values("place")
    counts, best = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    rows = []
    for key, places, times in zip(texts["key"], texts["places"], texts["times"]):
        places, times = np.frombuffer(places, dtype=np.int32), np.frombuffer(times, dtype=np.int32).astype(np.int64)
        rows.append((key, times[best[places]].sum(), (times * counts[places]).sum()))
    return pd.DataFrame(rows, columns=["key", "n_best", "count_sum"])


def align_tokenizers(
    docs: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its tokens by both tokenizers, groups and links, and how usual its links are in the whole corpus.

    ``n_a``, ``n_b`` and ``n_groups`` are numbers of tokens and groups, and ``n_links`` that of linked pairs of tokens. ``count_sum`` adds up,
    over the links, how many documents link the same two ids. ``n_best`` is the number of links that no other partner
    of the first id surpasses in that. ``groups_sha256`` is a digest of all groups.

    Both tokenizers see a space before the text. Missing and empty texts, and those whose tokens don't give their bytes again, have
    zeros and an empty digest, and count nowhere. Every row is a document of its own, also with repeated or missing ids. The
    tokenizers are files that every executor has, by default in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    path_a, path_b = tokenizer_a or os.path.join(folder, "byte_bpe_50k.json"), tokenizer_b or os.path.join(folder, "piece_bpe_32k.model")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.sha2("text", 256).alias("key")
    texts = rows.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(key, "text", "copies")
    measures = "n_a long, n_b long, n_groups long, key string, chunk long, n_links long, groups_sha256 string"
    aligned = texts.mapInPandas(_aligned_texts(path_a, path_b), f"{measures}, places binary, times binary, pairs array<long>, weights array<long>")
    aligned = written(aligned, "aligned-texts")

    listed = aligned.filter("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "weights")).alias("place", "at"))
    listed = listed.select("chunk", "place", F.col("at.pairs").alias("pair"), F.col("at.weights").alias("weight"))
    counts = written(listed.groupBy("pair").agg(F.sum("weight").alias("count")), "pair-counts")
    first_id = F.shiftright("pair", 32).alias("a")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(first_id).agg(F.max("count").alias("highest"))
    counts = counts.select("pair", "count", first_id).join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = listed.select("chunk", "place", "pair").join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    sums = aligned.select("chunk", "key", "places", "times").groupBy("chunk").cogroup(known.groupBy("of_chunk"))
    sums = sums.applyInPandas(_summed, "key string, n_best long, count_sum long")
    return _joined(rows.select("id", key), aligned.drop("chunk", "places", "times", "pairs", "weights").join(sums, "key"), id_col)


def _joined(rows: DataFrame, measured: DataFrame, id_col: str) -> DataFrame:
    """The measures of each row's text; those of very frequent texts are broadcast."""
    rows, measured = written(rows, "document-keys"), written(measured, "text-measures")
    many = rows.count() // FREQUENT
    often = rows.groupBy("key").count().filter(F.col("count") > many).select("key") if many else rows.select("key").limit(0)
    often = F.broadcast(written(often, "frequent-texts"))
    found = rows.join(F.broadcast(often.join(measured, "key", "left")), "key").unionByName(
        rows.join(often, "key", "left_anti").join(measured, "key", "left")
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return found.select(F.col("id").alias(id_col), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
