import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from llm.samples import ODD_TEXTS, sentences

from marquee.llm import token_counts as counts
from marquee.llm.byte_bpe import PATTERN, ByteBpe, Merges, byte_bpe_round_trip
from marquee.llm.token_counts import count_in_chunks, count_tokens, token_counts
from marquee.llm.token_files import document_digests, write_token_files
from marquee.llm.tokenizer import encode_all, encode_words

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXTS = [*ODD_TEXTS, *sentences(7, 40), "\n".join(sentences(8, 30)), " mixed\n \n".join(t for t in ODD_TEXTS if t)]
PRESENT = [t or "" for t in TEXTS]
DOCS = "doc_id long, text string, n_tokens string, id int"


@pytest.mark.parametrize("file", FILES)
def test_counts_are_those_of_the_library(file):
    path = f"{FOLDER}/{file}"
    assert count_tokens(path, PRESENT) == [len(encode_all(path, [t])[0]) for t in PRESENT]


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("chunk, overlap", [(40, 3), (150, 20), (4000, 100)])
def test_spliced_chunks_count_like_the_whole(file, chunk, overlap):
    path = f"{FOLDER}/{file}"
    for text in PRESENT:
        assert count_in_chunks(path, text, chunk, overlap) == len(encode_all(path, [text])[0]), text[:60]


def test_plain_words_go_straight_to_the_merges(monkeypatch):
    """Made-up words; only those with something else than small letters and marks behind them are encoded as a text."""
    path, whole = f"{FOLDER}/word_bpe_49k.json", []
    plain = ["window", "größe,", "niño?!", "übrig$$$", "l'"]
    others = ["", "it's", "e\u0301t\u00e9", "x1", "a.b", "Été", "~", "слово"]
    monkeypatch.setattr("marquee.llm.tokenizer._encode_together", lambda path, words: whole.extend(words) or [b"".join(i.to_bytes(4, "little") for i in encode_all(path, [w.decode()])[0]) for w in words])
    found = encode_words(path, [w.encode() for w in plain + others])
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == encode_all(path, plain + others)
    assert whole == [w.encode() for w in others]


def test_counts_of_a_table(spark, monkeypatch):
    huge = " ".join(sentences(9, 400, 60))
    assert len(huge) > counts.HUGE
    texts = [*TEXTS, huge]
    path = f"{FOLDER}/word_bpe_49k.json"
    found = token_counts(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS), path).collect()
    expected = [len(encode_all(path, [t or ""])[0]) for t in texts]
    assert sorted(map(tuple, found)) == [(i, len((t or "").encode()), n, n > 2048) for i, (t, n) in enumerate(zip(texts, expected))]


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marquee.llm.token_files.SEQUENCES_A_BATCH", 2)
    path = f"{FOLDER}/word_bpe_49k.json"
    texts = [*TEXTS, " ".join(sentences(3, 900, 60))]
    ids = random.Random(0).sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], DOCS).repartition(4)
    files = write_token_files(docs, str(tmp_path), path)
    found = sorted(map(tuple, document_digests(spark, str(tmp_path), files).collect()))
    expected, start = [], 0
    for i, text in sorted(zip(ids, texts)):
        tokens = np.array([*encode_all(path, [text or ""])[0], 2], dtype="<u4")
        expected.append((i, start, len(tokens), zlib.crc32(tokens.tobytes())))
        start += len(tokens)
    assert found == expected
    with pa.memory_map(files.first()["file"]) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.schema.field("input_ids").type == pa.list_(pa.uint16(), 2048) and batch.schema.field("mask").type == pa.list_(pa.bool_(), 2048)


def test_token_files_of_an_empty_table(spark, tmp_path):
    files = write_token_files(spark.createDataFrame([], DOCS), str(tmp_path))
    assert document_digests(spark, str(tmp_path), files).collect() == []


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_bpe_is_that_of_the_library(file):
    bpe = ByteBpe.from_file(f"{FOLDER}/{file}")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text, ids in zip(PRESENT, bpe.encode(PRESENT)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode_ordinary(text), text[:60]
        assert bpe.decode(ids) == text.encode()


def test_merges_whose_pair_comes_later_than_their_result():
    """Made-up ranks where a merge can make a pair of a lower rank, which then goes first."""
    draw = random.Random(4)
    for _ in range(150):
        tokens = {bytes([b]): b for b in range(256)}
        more = {"".join(draw.choice("abc") for _ in range(draw.randint(2, 5))).encode() for _ in range(14)}
        for token in draw.sample(sorted(more), len(more)):
            tokens[token] = len(tokens)
        library = tiktoken.Encoding("test", pat_str=r"[^ ]+", mergeable_ranks=tokens, special_tokens={})
        words = ["".join(draw.choice("abc") for _ in range(draw.randint(1, 14))) for _ in range(20)]
        whole = [w.encode() for w in words]
        found = [[tokens[w]] if w in tokens else np.frombuffer(ids, dtype="<u4").tolist() for w, ids in zip(whole, Merges(tokens).replay(whole))]
        assert found == [library.encode_ordinary(w) for w in words]


def test_round_trip_of_a_table(spark):
    found = byte_bpe_round_trip(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], DOCS)).collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}
    assert byte_bpe_round_trip(spark.createDataFrame([], DOCS)).collect() == []


def test_texts_without_spaces_are_not_kept(monkeypatch):
    """Made-up texts of random Chinese characters, in which nearly every run between spaces is new and long."""
    monkeypatch.setattr("marquee.llm.byte_bpe.KEPT_BYTES", 20_000)
    monkeypatch.setattr("marquee.llm.byte_bpe.REPLAYED_BYTES", 5_000)
    monkeypatch.setattr("marquee.llm.byte_bpe.MERGED_TOGETHER", 10_000)
    draw = random.Random(6)
    texts = ["".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(draw.choice([5, 3000]))) + " 。" for _ in range(200)]
    bpe = ByteBpe.from_file(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in bpe.encode(texts)] == library.encode_ordinary_batch(texts)
    assert max(map(len, [*bpe.known, *bpe.before])) <= 64
    assert sum(len(p.encode()) + len(ids) for p, ids in [*bpe.known.items(), *bpe.before.items()]) < 60_000
