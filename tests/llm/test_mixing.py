import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm.mixing import mix, mix_corpus, rake, tokens
from marquee.llm.tables import written

DOCS = "doc_id long, text string, lang string, source string, mix string"


def fitted(cells, targets, rounds=500):
    """Iterative proportional fitting, cell by cell."""
    weights = {c: float(n) for c, n in cells.items()}
    for _ in range(rounds):
        for place, shares in enumerate(targets):
            total = defaultdict(float)
            for c, w in weights.items():
                total[c[place]] += w
            weights = {c: w * shares[c[place]] / total[c[place]] if total[c[place]] else 0.0 for c, w in weights.items()}
    return weights


def test_weights_match_plain_fitting(spark):
    draw = random.Random(2)
    cells = {(s, t): draw.randint(1, 900) for s in "abcde" for t in "xyz" if (s, t) != ("a", "x")}
    shares = {"x": 0.5, "y": 0.3, "z": 0.2}
    sums = {s: sum(n for c, n in cells.items() if c[0] == s) ** 0.5 for s in "abcde"}
    expected = fitted(cells, [{s: v / sum(sums.values()) for s, v in sums.items()}, shares])
    table = spark.createDataFrame([(*c, n) for c, n in cells.items()], "s string, t string, tokens long")
    found = {(r.s, r.t): r.weight for r in rake(table, {"s": 0.5, "t": shares}, tolerance=1e-9, max_rounds=200).collect()}
    assert found.keys() == expected.keys()
    assert all(found[c] == pytest.approx(expected[c], abs=1e-6) for c in cells)


def test_values_without_a_target_share_the_rest(spark):
    table = spark.createDataFrame([("a", 10), ("b", 30), ("c", 60)], "s string, tokens long")
    assert {r.s: round(r.weight, 9) for r in rake(table, {"s": {"a": 0.4}}).collect()} == {"a": 0.4, "b": 0.2, "c": 0.4}
    assert {r.s: round(r.weight, 9) for r in rake(table, {"s": {"a": 1.0}}).collect()} == {"a": 1.0, "b": 0.0, "c": 0.0}


def test_sample_has_the_target_shares(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("ten words are in this text for each one document").alias("text"), F.when(F.col("id") % 10 < 8, "en").otherwise("fr").alias("lang")
    )
    found = mix(rows, {"lang": {"en": 0.5, "fr": 0.5}}, {"lang": F.col("lang")}).select("mix.*")
    assert {(r.lang, round(r.probability, 6)) for r in found.select("lang", "probability").distinct().collect()} == {("en", 0.25), ("fr", 1.0)}
    counts = {r.lang: r["count"] for r in found.filter("sampled").groupBy("lang").count().collect()}
    assert counts["fr"] == 4000 and abs(counts["en"] - 4000) < 250


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    text = F.lit("ten words are in this text for each one document")
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 10 < 7, "en").otherwise("fr").alias("lang"),
        F.concat(F.lit("s"), F.floor(F.sqrt(F.col("id") % 97))).alias("source"), F.lit("x").alias("mix"),
    )
    tiny = spark.createDataFrame([(-1, "five words and no more", "xx", "tiny", "x")], DOCS)
    found = written(mix_corpus(rows.unionByName(tiny)).select("doc_id", "mix.*"), "mixed")
    assert found.filter("sampled").count() == pytest.approx(0.75 * 20_000, rel=0.02)
    assert found.filter("doc_id = -1").first().probability == pytest.approx(1)
    assert found.agg(F.min("probability")).first()[0] > 0.3
    # Sources that are not kept whole have their target proportions: the power 0.8 of their tokens.
    sums = found.groupBy("source").agg(F.sum("tokens").alias("all"), F.sum(F.col("tokens") * F.col("probability")).alias("kept")).collect()
    ratios = [r.kept / r.all**0.8 for r in sums if r.kept < 0.999 * r.all]
    assert len(ratios) > 3 and max(ratios) == pytest.approx(min(ratios), rel=1e-3)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (None, "", "en", "s", "x"), (2, "Licensed under x", "en", "s", "x"), (2, "Licensed under x", "en", "s", "x"), (3, "a b", "fr", None, "x")]
    found = mix_corpus(spark.createDataFrame(rows, DOCS)).select("doc_id", "mix.*").collect()
    assert len(found) == len(rows) and all(0 <= r.probability <= 1 for r in found)
    assert {(r.doc_id, r.tokens, r.source, r.lang, r.topic) for r in found} == {
        (1, 0, "(none)", "(none)", "general"), (None, 0, "s", "en", "general"), (2, 3, "s", "en", "legal"), (3, 2, "(none)", "fr", "general")
    }
    assert mix_corpus(spark.createDataFrame([], DOCS)).collect() == []


def test_scripts_without_spaces_count_by_character(spark):
    texts = ["two words", "漢字とカナ", "漢字 and words", " \n", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(tokens(F.col("text")).alias("n")).collect()
    assert [r.n for r in found] == [2, 5, 4, 0, 0, 0]
