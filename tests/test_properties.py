"""Properties of the scores that hold whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import crew, genres
from marquee.plans.catalogue import Catalogue


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def catalogue(request, spark):
    path = f"{os.environ['TEST_DATA_DIR']}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return Catalogue.lenient(spark, path)


def test_weighted_mean_between_group_extremes(catalogue):
    rows = genres.rated_title_genres(catalogue.title_basics, catalogue.title_ratings)
    bounds = rows.groupBy("decade", "genre").agg(
        F.min("averageRating").cast("double").alias("lo"),
        F.max("averageRating").cast("double").alias("hi"),
        F.min("numVotes").alias("fewest_votes"),
    )
    scores = genres.genre_decade_scores(catalogue.title_basics, catalogue.title_ratings)
    joined = scores.join(bounds, ["decade", "genre"]).collect()
    checked = [r for r in joined if r.weighted_avg is not None and r.fewest_votes >= 0]
    assert checked
    # With non-negative weights a weighted mean cannot leave the range of its values.
    for r in checked:
        assert r.lo - 1e-9 <= r.weighted_avg <= r.hi + 1e-9, (r.decade, r.genre)


def test_director_mean_between_extremes(catalogue):
    credits = crew.qualifying_director_credits(catalogue.title_crew, catalogue.title_ratings)
    bounds = credits.groupBy("nconst").agg(
        F.min("averageRating").cast("double").alias("lo"), F.max("averageRating").cast("double").alias("hi")
    )
    stats = crew.director_rating_stats(catalogue.title_crew, catalogue.title_ratings).join(bounds, "nconst").collect()
    assert stats
    for r in stats:
        assert r.lo - 1e-9 <= r.avg_rating <= r.hi + 1e-9, r.nconst


def test_supported_scores_are_a_subset(catalogue):
    all_scores = {tuple(r) for r in genres.genre_decade_scores(catalogue.title_basics, catalogue.title_ratings).collect()}
    supported = {tuple(r) for r in genres.genre_decade_scores_supported(catalogue.title_basics, catalogue.title_ratings).collect()}
    assert supported <= all_scores
    assert all(r[2] >= 5 for r in supported)
