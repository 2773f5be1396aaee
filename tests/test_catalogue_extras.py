"""Answers worked out by hand over a small made-up catalogue."""

from decimal import Decimal

from marquee.plans.catalogue import Catalogue
from marquee.plans.genres import genre_growth_by_type, top_titles_by_genre
from marquee.plans.links import find_dangling_ids


def catalogue(spark):
    titles = [
        ("tt1", "movie", "A", 1995, ["Drama", "Drama", "Crime"]),
        ("tt1", "movie", "A", 1995, ["Drama", "Drama", "Crime"]),
        ("tt2", "movie", None, 2015, ["Drama"]),
        ("tt3", "tvSeries", "C", 2012, ["Drama"]),
        ("tt4", "short", "D", 2012, ["Drama"]),
        ("tt5", "movie", "E", 2005, ["Crime"]),
        ("tt6", "movie", "F", 2015, []),
    ]
    ratings = [("tt1", "8.0", 10_000), ("tt2", "8.0", 20_000), ("tt3", "9.0", 9_999), ("tt4", "8.0", 10_000), ("tt5", None, 50_000), ("tt9", "9.9", 50_000)]
    crew = [("tt1", ["nm1", "nm7", "nm7"], None), ("tt1", ["nm1", "nm7", "nm7"], None), ("tt2", ["nm7"], ["nm8"]), ("tt8", [], ["nm1"])]
    people = [("nm1", "Ada", ["tt1", "tt9", "tt9"]), ("nm2", None, None), ("nm3", "Bo", ["tt9"])]
    return Catalogue(
        spark.createDataFrame(titles, "tconst string, titleType string, primaryTitle string, startYear int, genres array<string>"),
        spark.createDataFrame([(t, r and Decimal(r), v) for t, r, v in ratings], "tconst string, averageRating decimal(3,1), numVotes int"),
        spark.createDataFrame(crew, "tconst string, directors array<string>, writers array<string>"),
        spark.createDataFrame(people, "nconst string, primaryName string, knownForTitles array<string>"),
    )


def test_growth_by_type(spark):
    found = genre_growth_by_type(catalogue(spark).title_basics).collect()
    assert sorted(map(tuple, found)) == [("movie", "Crime", 1, 0, -1), ("movie", "Drama", 1, 1, 0), ("tvSeries", "Drama", 0, 1, 1)]


def test_top_titles(spark):
    c = catalogue(spark)
    eight = Decimal("8.0")
    drama = [("Drama", 1, "tt2", None, eight, 20_000), ("Drama", 2, "tt1", "A", eight, 10_000), ("Drama", 3, "tt4", "D", eight, 10_000)]
    crime = [("Crime", 1, "tt1", "A", eight, 10_000)]
    assert sorted(map(tuple, top_titles_by_genre(c.title_basics, c.title_ratings).collect())) == crime + drama
    assert sorted(map(tuple, top_titles_by_genre(c.title_basics, c.title_ratings, k=2).collect())) == crime + drama[:2]


def test_dangling_ids(spark):
    assert sorted(map(tuple, find_dangling_ids(catalogue(spark)).collect())) == [
        ("name_basics", "knownForTitles", "tt9", 2),
        ("title_crew", "directors", "nm7", 2),
        ("title_crew", "tconst", "tt8", 1),
        ("title_crew", "writers", "nm8", 1),
        ("title_ratings", "tconst", "tt9", 1),
    ]
