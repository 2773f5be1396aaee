"""Streaks, series on air and the catalogue's subtotals over made-up titles, with answers worked out by hand."""

from decimal import Decimal

from marquee.plans.cube import catalogue_cube
from marquee.plans.timelines import career_streaks, series_on_air

TITLES = "tconst string, titleType string, startYear int, endYear int, genres array<string>"


def test_streaks(spark):
    years = {"t1": 2000, "t2": 2001, "t3": 2003, "t4": 2004, "t5": 2004, "t6": None, "t7": 2010}
    titles = spark.createDataFrame([(t, "movie", y, None, None) for t, y in years.items()] * 2, TITLES)
    crew = [(t, ["a", "a"], ["a"]) for t in years] + [("t1", ["a", "a"], ["a"]), ("t8", ["a"], ["d"])]
    crew += [("t9", None, ["c"]), ("t6", ["e"], None)]
    crew = spark.createDataFrame(crew, "tconst string, directors array<string>, writers array<string>")
    solo = spark.createDataFrame([("t7", ["b"], None)], crew.schema)
    names = spark.createDataFrame([("a", "Ann"), ("b", None)], "nconst string, primaryName string")
    # Both runs of a have two years, so the first counts; c, d and e have no title with a year.
    assert [tuple(r) for r in career_streaks(titles, crew, names).collect()] == [("a", "Ann", 2000, 2001, 2, 2)]
    assert [tuple(r) for r in career_streaks(titles, solo, names).collect()] == [("b", None, 2010, 2010, 1, 1)]


def test_series_on_air(spark):
    rows = [
        ("s1", "tvSeries", 2000, 2003, ["Drama", "Drama", "Crime"]),
        ("s2", "tvSeries", 2003, None, ["Drama"]),
        ("s3", "tvSeries", 2004, 2004, ["Drama"]),
        ("s4", "tvSeries", 2005, 2001, ["Drama", "Never"]),
        ("s5", "tvSeries", None, 2001, ["Drama"]),
        ("s6", "tvMiniSeries", 2003, None, ["Drama"]),
        ("s7", "tvSeries", 2003, None, None),
    ]
    found = series_on_air(spark.createDataFrame(rows + rows[:2], TITLES)).collect()
    assert sorted(map(tuple, found)) == [("Crime", 1, 2000), ("Drama", 2, 2003)]


def test_cube_tells_missing_values_from_subtotals(spark):
    rows = [("t1", "movie", 1999, None, ["Drama", "Crime", "Drama"]), ("t2", None, 1990, None, ["Drama"]), ("t3", "movie", None, None, [])]
    ratings = [("t1", Decimal("8.0"), 10), ("t2", Decimal("5.0"), 30), ("t3", None, 7), ("t9", Decimal("1.0"), 9)]
    ratings = spark.createDataFrame(ratings * 2, "tconst string, averageRating decimal(3,1), numVotes int")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in catalogue_cube(spark.createDataFrame(rows + rows, TITLES), ratings).collect()}
    assert found[False, False, False, None, None, None] == (3, 2, 40, 5.75)
    assert found[True, False, False, None, None, None] == (1, 1, 30, 5.0)
    assert found[True, False, False, "movie", None, None] == (2, 1, 10, 8.0)
    assert found[False, True, False, None, None, None] == (1, 0, 0, None)
    assert found[False, True, False, None, 1990, None] == (2, 2, 40, 5.75)
    assert found[False, False, True, None, None, "Drama"] == (2, 2, 40, 5.75)
    assert found[False, False, True, None, None, None] == (1, 0, 0, None)
    assert found[True, True, True, "movie", None, None] == (1, 0, 0, None)
    # 1 total, 2 types, 2 decades, 3 genres, 3 pairs of type and decade, 4 of type and genre, 3 of decade and genre, 4 of all.
    assert len(found) == 1 + 2 + 2 + 3 + 3 + 4 + 3 + 4
