import os
import random
import zlib

import numpy as np
import pytest
from llm.samples import ODD_TEXTS, sentences

from marquee.llm import jobs
from marquee.llm.language import LanguageModel, fit_languages, only_letters, predicted_language, present, similarity, windows
from marquee.llm.quality import keep_good, score_quality, statistics

DOCS = "doc_id long, text string, lang string, score string"


def test_statistics_of_odd_texts_are_numbers():
    for text in [*ODD_TEXTS, "$" * 100_000]:
        assert all(abs(x) < 50 for x in statistics(text))


def test_quality_tells_junk_from_prose(spark):
    good = sentences(1, 150, 80)
    bad = [" ".join(f"{w}###" for w in t.split()) for t in sentences(2, 40, 80)] + [f"{t.split()[0]} " * 60 for t in sentences(3, 40)]
    rows = [(i, t, "x", "y") for i, t in enumerate([*good, *bad, *ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 230, 2)] + [(1, None), (None, 1)], "id long, good int")
    found = {r.id: r.score for r in score_quality(docs, labels).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == (i < 150) for i in range(1, 230, 2)]
    assert sum(right) >= 0.97 * len(right)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in found.items() if s >= 0.5}


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "a", "x", "y"), (2, None, "x", "y")], DOCS)
    none = spark.createDataFrame([], "id long, good int")
    assert keep_good(docs, none).count() == 2 and score_quality(docs.limit(0), none).collect() == []


def test_language_without_examples_or_letters(spark):
    docs = spark.createDataFrame([(1, "some words here", None, ""), (2, "123", "en", "")], DOCS)
    assert fit_languages(docs) is None and fit_languages(docs.limit(0)) is None
    assert {r.f.lang_pred for r in docs.select(predicted_language(None, docs.text).alias("f")).collect()} == {"und"}
    model = fit_languages(spark.createDataFrame([(1, "some words here", "en", ""), (2, "quelques mots ici", "fr", "")], DOCS))
    assert model.predict(["some words", "mots ici", None, "12 !"])["lang_pred"].tolist() == ["en", "fr", "und", "und"]


def test_languages_of_copied_texts_are_learnt(spark):
    rows = [(i, f"{'abcdefghijkl'[i % 12] * 5} words", f"l{i % 12:02}", "") for i in range(1200)]
    model = fit_languages(spark.createDataFrame(rows, DOCS), texts_a_language=5)
    assert model.languages == [f"l{i:02}" for i in range(12)] and len(model.landmarks) == 12


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_held_out_languages(spark, folder):
    found = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    right = [r.lang_pred == r.lang for r in found if r.held_out]
    assert sum(right) >= 0.98 * len(right) > 100


def test_held_out_quality(spark, folder):
    found = jobs.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.5) for r in found)
    right = [r.predicted == r.quality for r in found if r.held_out]
    assert sum(right) >= 0.97 * len(right) > 100


def test_long_texts_get_the_language_of_their_letters(spark):
    """Made-up languages of random characters from three ranges, each with thousands of characters."""
    draw = random.Random(2)
    starts = {"a": 0x4E00, "b": 0xAC00, "c": 0x20000}

    def text(lang, length):
        return "".join(" " if draw.random() < 0.1 else chr(starts[lang] + draw.randrange(2500)) for _ in range(length))

    rows = [(i, text("abc"[i % 3], draw.choice([50, 400, 3000, 30_000])), "abc"[i % 3], "") for i in range(120)]
    model = fit_languages(spark.createDataFrame(rows, DOCS))
    for length in (1000, 4000, 200_000):
        assert model.predict([text(lang, length) for lang in "abc"])["lang_pred"].tolist() == ["a", "b", "c"], length
    assert model.predict(["½ ²", "①②", "Ⅷ 7"])["lang_pred"].tolist() == ["und"] * 3


def test_scores_are_those_of_a_plain_kernel_regression():
    """With every text as a landmark, the approximated kernel is the kernel itself."""
    texts = [windows(t)[0] for t in sentences(6, 24, 12)]
    langs = ["x" if i % 3 else "y" for i in range(24)]
    grams = [set(np.flatnonzero(present(t))) for t in texts]
    kernel = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in grams] for a in grams])
    weight = np.array([1 / (2 * langs.count(lang)) for lang in langs])
    target = np.array([1.0 if lang == "x" else -1.0 for lang in langs])
    # Ridge regression in the kernel's own space, each text with the weight of its language.
    solved = np.linalg.solve(weight[:, None] * kernel + 1e-2 / 24 * np.eye(24), weight * target)
    model = LanguageModel.fit(np.stack([present(t) for t in texts]), langs)
    found = similarity(np.stack([present(t) for t in texts]).astype(np.float32), model.landmarks) @ model.weights
    assert found[:, 0] == pytest.approx(kernel @ solved, abs=0.02)


def test_only_letters_stay_of_a_text():
    """Fractions, digits of any script, signs and lone surrogates are no letters."""
    assert only_letters(" ½ «Ça  va», 3²٣_ok\ud800 слово\n") == "Ça va ok слово"
    assert [only_letters(t) for t in ("", " \n", "7", "a", "語")] == ["", "", "", "a", "語"]
    every = "".join(map(chr, range(0x30000)))
    assert only_letters(every).replace(" ", "") == "".join(filter(str.isalpha, every))
