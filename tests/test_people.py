"""Title sheets and collaborators over a small made-up catalogue, with answers worked out by hand."""

import pytest
from test_catalogue_extras import catalogue

from marquee.plans.people import closest_collaborators, title_sheet, with_names
from marquee.schemas import TITLE_RATINGS
from marquee.sources.loaders import load_files_by_header


def test_title_sheet(spark):
    rows = {r.tconst: r for r in title_sheet(catalogue(spark)).collect()}
    assert sorted(rows) == ["tt1", "tt2", "tt3", "tt4", "tt5", "tt6"]
    assert (rows["tt1"].directors, rows["tt1"].writers, rows["tt1"].numVotes) == (["Ada"], None, 10_000)
    assert (rows["tt2"].directors, rows["tt2"].writers) == ([], [])
    assert (rows["tt6"].directors, rows["tt6"].averageRating, rows["tt6"].genres) == (None, None, [])


def test_closest_collaborators(spark):
    crew = [("t1", ["b", "a", "a"], ["c"]), ("t1", ["b", "a", "a"], ["c"]), ("t2", ["a"], ["c", "a"]), ("t3", ["b"], None), ("t4", ["d"], ["d"])]
    crew = spark.createDataFrame(crew, "tconst string, directors array<string>, writers array<string>")
    names = spark.createDataFrame([("a", "Ann"), ("a", "Ann"), ("c", None)], "nconst string, primaryName string")
    found = sorted(map(tuple, closest_collaborators(crew, names).collect()))
    assert found == [("a", "Ann", "c", None, 2), ("b", None, "a", "Ann", 1), ("c", None, "a", "Ann", 2)]


def test_frequent_and_other_people_get_the_same_names(spark):
    rows = spark.createDataFrame([(p,) for p in "aaaabbbccd"], "who string")
    names = spark.createDataFrame([(p, p.upper()) for p in "abdda"] + [("c", None)], "nconst string, primaryName string")
    expected = sorted([(p, None if p == "c" else p.upper()) for p in "aaaabbbccd"], key=str)
    for frequent in (0, 1, 3, 100):
        assert sorted(map(tuple, with_names(rows, "who", names, "name", frequent).collect()), key=str) == expected


def test_ratings_by_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("tconst\taverageRating\tnumVotes\nt1\t7.25\t10\nt1\t7.25\t10\ntconst\taverageRating\tnumVotes\n")
    (tmp_path / "b.tsv").write_text("numVotes\tnote\taverageRating\ttconst\n20\t-\t\\N\tt2\nx\t-\t8.0\tt3\n")
    (tmp_path / "c.tsv").write_text("tconst\tnumVotes\nt4\t1\n")
    paths = [str(tmp_path / f) for f in ("a.tsv", "b.tsv", "c.tsv")]
    found = load_files_by_header(spark, paths[:2], TITLE_RATINGS).collect()
    assert sorted((r.tconst, r.averageRating and str(r.averageRating), r.numVotes) for r in found) == [("t1", "7.3", 10), ("t2", None, 20), ("t3", "8.0", None)]
    with pytest.raises(ValueError, match="averageRating"):
        load_files_by_header(spark, paths, TITLE_RATINGS)
