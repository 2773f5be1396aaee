"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each bit position that is set in over half of the
document's shingle hashes, so documents that share most shingles differ in few
bits. Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and linked documents form a component.

Fingerprints within ``max_bits`` bits agree on at least one of ``max_bits + 1`` bands
of bits, so each band value is a shard whose members are compared through a
BK-tree: a tree in which the children of a node are keyed by their integer Hamming
distance to it, and a search with radius r follows only edges within r of its own
distance. Equal fingerprints are one member, whatever number of documents has them,
and a search reports which members are connected, not every pair.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.components import connected_components
from marquee.llm.groups import meetings, runs
from marquee.llm.tables import written

SEED = 42
BITS = 64
# Shingles whose bits are counted at a time, so a very long document needs little memory.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of the shingles of ``words`` words; 0 for a text without words.

    Letters A-Z are lower-cased and words are separated by ASCII white space. A text with
    fewer words has one shingle, all of it. Repeated shingles count each time.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]][: max(1, len(parts) - words + 1)]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[s : e - 1], SEED) for s, e in zip(starts, ends[words - 1 :] or ends[-1:])),
        dtype=np.uint64,
        count=len(starts),
    )
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + COUNTED_AT_ONCE].view(np.uint8)).reshape(-1, BITS)
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.uint64)[0])


def connected_within(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code, the index of the first code it is connected to by steps of at most ``radius`` bits.

    The BK-tree is grown and searched together: each node splits the codes below it by their
    distance to it, and the searches that reach it go on to the children whose edge lies within
    ``radius`` of their own distance.
    """
    label = np.arange(len(codes))
    todo = [(label.copy(), label.copy())]
    while todo:
        below, searches = todo.pop()
        node, below = below[0], below[1:]
        away = np.bitwise_count(codes[searches] ^ codes[node]).astype(np.int16)
        met = np.unique(label[searches[away <= radius]])
        if met.size > 1:
            label[np.isin(label, met)] = met[0]
        if not below.size:
            continue
        edges = np.bitwise_count(codes[below] ^ codes[node]).astype(np.int16)
        for edge in np.unique(edges):
            follow = searches[np.abs(away - edge) <= radius]
            if follow.size > 1:
                todo.append((below[edges == edge], follow))
    return label


def near_fingerprints(codes: DataFrame, max_bits: int, block_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``codes`` (long column code) within ``max_bits`` bits.

    There are at most as many links as members in each shard; two fingerprints that are close but
    already connected through others get no link of their own.
    """
    bands = max_bits + 1
    edges = [round(BITS * i / bands) for i in range(bands + 1)]
    shards = F.array(
        *[
            F.xxhash64(F.lit(i), F.shiftrightunsigned("code", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)))
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
        ]
    )
    members = codes.select("code", F.explode(shards).alias("shard"))

    def connect(frames):
        for run in runs(frames, ["shard", "left", "right"]):
            own = run["code"]
            label = connected_within(own.view(np.uint64), max_bits)
            linked = label != np.arange(len(own))
            if linked.any():
                yield pd.DataFrame({"a": own[linked], "b": own[label[linked]]})

    return meetings(members, "shard", "code", block_rows).mapInPandas(connect, "a long, b long")


def simhash_components(
    docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, fingerprint (16 hex digits) and component_id, the smallest id in its component.

    Missing and blank texts have the fingerprint zero and link like any other. Repeated rows give
    repeated rows; a missing id is never a component's smallest unless the component has no other.
    """

    @pandas_udf("long")
    def code_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    coded = written(docs.select(F.col(id_col).alias("id"), code_of(F.col(text_col)).alias("code")), "fingerprints")
    classes = written(coded.groupBy("code").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(near_fingerprints(classes.select("code"), max_bits))
    rooted = classes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.select("code", "root").join(smallest, "root").select(F.col("code").alias("_code"), "component_id")
    return coded.join(labelled, F.col("code") == F.col("_code")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id") -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns.

    Rows that share an id stay or go together, except that exact repeats of a row are removed.
    """
    found = simhash_components(docs, words, max_bits, id_col)
    first = found.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(first, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates()
