import hashlib
import os
from collections import defaultdict

import pytest
import sentencepiece
from llm.samples import ODD_TEXTS, sentences
from tokenizers import Tokenizer

from marquee.llm.alignment import align_tokenizers, byte_alphabet

DOCS = "doc_id long, text string, key string, n_a int"


def plainly(texts):
    """The measures of each text from tokens of whole texts, with all pairs of each group written out."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet, found, holds = byte_alphabet(), [], defaultdict(set)
    for number, text in enumerate(texts):
        data = (" " + (text or "")).encode()
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if b"".join(parts_a) != data or b"".join(parts_b) != data:
            found.append(None)
            continue
        ends_a = [sum(map(len, parts_a[: i + 1])) for i in range(len(parts_a))]
        ends_b = [sum(map(len, parts_b[: i + 1])) for i in range(len(parts_b))]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [
            ([i for i, e in zip(ids_a, ends_a) if start < e <= end], [i for i, e in zip(ids_b, ends_b) if start < e <= end])
            for start, end in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for left, right in groups for i in left for j in right]
        for link in links:
            holds[link].add(number)
        found.append((len(ids_a), len(ids_b), groups, links))
    highest = defaultdict(int)
    for (i, _), documents in holds.items():
        highest[i] = max(highest[i], len(documents))
    for one in found:
        if one is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = one
            text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            counts = [len(holds[link]) for link in links]
            best = sum(n == highest[i] for n, (i, _) in zip(counts, links))
            yield n_a, n_b, len(groups), len(links), best, sum(counts), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("chunk, kept, frequent", [(2_000_000, 32_000_000, 1000), (300, 2_000, 5)])
def test_measures_match_whole_texts(spark, monkeypatch, chunk, kept, frequent):
    monkeypatch.setattr("marquee.llm.alignment.CHUNK", chunk)
    monkeypatch.setattr("marquee.llm.alignment.KEPT_BYTES", kept)
    monkeypatch.setattr("marquee.llm.alignment.FREQUENT", frequent)
    # Made-up texts with what the tokenizers treat in special ways: their own marks for spaces and bytes among it.
    odd = [" ", "a ", "a\n b \n  c  ", "a▁b ▁▁ c", "<0x41> <s> </s>", "\x00 nul", "1 000,5 half ½ ﬁ", "wörter 漢字 漢字 🙂 ", "  two", "the the the"]
    texts = [*ODD_TEXTS, *odd, *sentences(2, 40), *["copied text, many times"] * 60, *[None, ""] * 20]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    assert len(found) == len(texts)
    for number, expected in enumerate(plainly(texts)):
        assert found[number] == expected, texts[number]


def test_odd_tables(spark):
    assert align_tokenizers(spark.createDataFrame([], DOCS)).collect() == []
    rows = align_tokenizers(spark.createDataFrame([(1, "one", None, 1), (1, "one", None, 1), (None, "one", None, 1)], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_best, r.count_sum) for r in rows) == [(0, 1, 1, 3), (1, 1, 1, 3), (1, 1, 1, 3)]
