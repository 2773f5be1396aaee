"""Predicted ratings: how good they are, and that held-out ratings stay out of them."""

import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.plans.catalogue import Catalogue
from marquee.plans.predictions import predict_ratings

TITLES = "tconst string, titleType string, startYear int, runtimeMinutes int, genres array<string>"
RATINGS = "tconst string, averageRating decimal(3,1), numVotes int"
CREW = "tconst string, directors array<string>, writers array<string>"


def catalogue(spark, titles, ratings, crew):
    ratings = [(t, r and Decimal(r), v) for t, r, v in ratings]
    tables = [(titles, TITLES), (ratings, RATINGS), (crew, CREW), ([], "nconst string, primaryName string")]
    return Catalogue(*[spark.createDataFrame(rows, schema) for rows, schema in tables])


def test_better_than_the_mean_and_blind_to_held_out_ratings(spark, data_dir):
    tables = Catalogue.lenient(spark, f"{data_dir}/sf0.01")
    found = {r.tconst: r for r in predict_ratings(tables).collect()}
    learned = tables.title_ratings.distinct().filter("averageRating is not null and tconst not like '%0'").join(tables.title_basics.select("tconst"), "tconst", "left_semi")
    mean, lowest, highest = [float(v) for v in learned.agg(F.avg("averageRating"), F.min("averageRating"), F.max("averageRating")).first()]
    held_out = [r for r in found.values() if r.part == "holdout"]
    assert len(held_out) > 300 and all(r.actual is not None and r.tconst.endswith("0") for r in held_out)
    error = sum((r.predicted - float(r.actual)) ** 2 for r in held_out)
    assert error**0.5 < 0.9 * sum((mean - float(r.actual)) ** 2 for r in held_out) ** 0.5
    assert all(lowest <= r.predicted <= highest for r in found.values())
    assert all(r.part == "unrated" and r.actual is None for r in found.values() if r not in held_out)

    changed = F.when(F.col("tconst").endswith("0"), F.lit(1)).otherwise(F.col("averageRating")).cast("decimal(3,1)")
    rated = tables.title_ratings.withColumn("averageRating", F.when(F.col("averageRating").isNotNull(), changed)).withColumn("numVotes", F.lit(1))
    other = Catalogue(tables.title_basics, rated, tables.title_crew, tables.name_basics)
    again = {r.tconst: r for r in predict_ratings(other).collect()}
    assert again.keys() == found.keys() and {r.actual for r in again.values()} == {None, Decimal(1)}
    assert all(again[t].predicted == pytest.approx(found[t].predicted, abs=1e-9) for t in found)


def test_history_of_people_counts(spark):
    """Made-up titles of two directors, one with high and one with low ratings."""
    draw = random.Random(3)
    titles = [(f"t{i}1", "movie", 2000, 90, ["Drama"]) for i in range(60)] + [("a1", "movie", 2000, 90, ["Drama"]), ("b1", "movie", 2000, 90, ["Drama"]), ("c1", None, None, None, None)]
    ratings = [(f"t{i}1", str(round((8 if i % 2 else 4) + draw.random(), 1)), 5) for i in range(60)]
    crew = [(f"t{i}1", ["good" if i % 2 else "bad"], None) for i in range(60)] + [("a1", ["good"], None), ("b1", ["bad"], None)]
    found = {r.tconst: r.predicted for r in predict_ratings(catalogue(spark, titles + titles, ratings + ratings, crew + crew)).collect()}
    assert found.keys() == {"a1", "b1", "c1"}
    assert found["a1"] > 7.5 and found["b1"] < 5.5 and 4 <= found["c1"] <= 9


def test_little_to_learn_from(spark):
    titles = [("t1", "movie", 2000, None, []), ("t0", "movie", 2001, 1, None), ("t2", None, None, None, None)]
    one = catalogue(spark, titles, [("t1", "7.0", None), ("t0", "3.0", 9), ("t2", None, 4)], [])
    assert {tuple(r) for r in predict_ratings(one).collect()} == {("t0", "holdout", Decimal("3.0"), 7.0), ("t2", "unrated", None, 7.0)}
    none = replace(one, title_ratings=one.title_ratings.filter("tconst = 't0'"))
    assert {(r.tconst, r.predicted) for r in predict_ratings(none).collect()} == {("t0", None), ("t1", None), ("t2", None)}
