import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from llm.samples import ODD_TEXTS, sentences, smallest_reachable

from marquee.llm.groups import meetings, runs
from marquee.llm.simhash import connected_within, drop_near_copies, fingerprint, simhash_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text, words):
    """The definition, bit by bit."""
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [*ODD_TEXTS, *sentences(1, 10)])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_bk_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.array([1 << int(b) for b in rng.integers(0, 64, 300)], dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[rng.integers(0, 40, 300)] ^ flips ^ flips[::-1]]))
    links = [(i, j) for i in range(len(codes)) for j in range(i) if int(codes[i] ^ codes[j]).bit_count() <= 3]
    expected = smallest_reachable(range(len(codes)), links)
    assert connected_within(codes, 3).tolist() == [expected[i] for i in range(len(codes))]


def near_copies():
    """Texts of which each comes in several versions, one word apart."""
    draw = random.Random(3)
    texts = []
    for text in sentences(4, 25, 400):
        parts = text.split()
        for _ in range(draw.randint(1, 6)):
            version = list(parts)
            version[draw.randrange(len(version))] = "changed"
            texts.append(" ".join(version))
    return texts


@pytest.mark.parametrize("block_rows", [2, 4096])
def test_components_match_brute_force(spark, monkeypatch, block_rows):
    texts = [*ODD_TEXTS, *near_copies(), *["the same text"] * 40]
    ids = list(range(1000, 1000 + len(texts)))
    random.Random(1).shuffle(ids)
    monkeypatch.setattr("marquee.llm.simhash.near_fingerprints.__defaults__", (block_rows,))
    found = simhash_components(spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)], SCHEMA)).collect()
    codes = {i: plain_fingerprint(t, 3) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and (codes[a] ^ codes[b]).bit_count() <= 3]
    assert len(links) > 100
    expected = smallest_reachable(ids, links)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{codes[i]:016x}", expected[i]) for i in ids}
    assert len(found) == len(ids)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x", 1), (3, "A b c  d", "y", 2), (3, "A b c  d", "y", 2), (9, "other text here", "z", 3), (None, "lone words only", "", 0)]
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]} and kept.count() == 3


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_pair_of_a_split_group_meets(spark):
    rows = spark.createDataFrame([(k, m) for k, n in ((1, 1), (2, 3), (3, 50)) for m in range(n)], "key int, member long")

    def pairs(frames):
        import pandas as pd

        for run in runs(frames, ["key", "left", "right"]):
            members = sorted(run["member"].tolist())
            found = [(int(run["key"][0]), a, b) for i, b in enumerate(members) for a in members[:i]]
            yield pd.DataFrame(found, columns=["key", "a", "b"])

    met = Counter(tuple(r)[0] for r in meetings(rows, "key", "member", 8).mapInPandas(pairs, "key int, a long, b long").distinct().collect())
    assert met == {2: 3, 3: 50 * 49 // 2}
