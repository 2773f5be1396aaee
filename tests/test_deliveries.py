"""Damaged lines of delivered files; all lines are made up for the tests."""

import pytest

from marquee.schemas import TITLE_CREW, TITLE_RATINGS
from marquee.sources.deliveries import ingest_files

HEADER = "tconst\taverageRating\tnumVotes"


def ingest(spark, tmp_path, ratings, **options):
    folder = tmp_path / "ratings"
    folder.mkdir()
    for name, lines in ratings.items():
        (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    (tmp_path / "crew.tsv").write_text("tconst\tdirectors\twriters\nt1\tn1\t\\N\nt2\tn1\n", encoding="utf-8")
    return ingest_files(spark, {TITLE_RATINGS: str(folder), TITLE_CREW: str(tmp_path / "crew.tsv")}, str(tmp_path / "out"), **options)


def test_lines_with_other_numbers_of_fields_are_set_aside_verbatim(spark, tmp_path):
    lines = [HEADER, "t1\t8.0\t10", "t1\t8.0\t10", HEADER, "t2\t7.0", "t2\t7.0", " t3 \t\"é\t7\tx", "t4\t\t", "t5\t8.25\t3", "t6", "", "t7\t9.0\t1\t", "tconst\tz"]
    found = ingest(spark, tmp_path, {"a.tsv": lines, "b.tsv": [HEADER, "t8\t1.0\t2"], "empty.tsv": []})
    rows = [
        ("title_crew", "t2", 2, 3, "t2\tn1"),
        ("title_ratings", "", 1, 3, ""),
        ("title_ratings", " t3 ", 4, 3, " t3 \t\"é\t7\tx"),
        ("title_ratings", "t2", 2, 3, "t2\t7.0"),
        ("title_ratings", "t6", 1, 3, "t6"),
        ("title_ratings", "t7", 4, 3, "t7\t9.0\t1\t"),
    ]
    assert sorted(map(tuple, found.set_aside.collect())) == rows
    ratings = found.tables[TITLE_RATINGS]
    assert sorted((r.tconst, str(r.averageRating), r.numVotes) for r in ratings.typed.collect()) == [("t1", "8.0", 10), ("t8", "1.0", 2)]
    assert sorted((r.tconst, [p.problem for p in r.problems]) for r in ratings.rejected.collect()) == [("t4", ["required", "required"]), ("t5", ["bad_number"])]
    # All of it is on disk for later use.
    read = spark.read.parquet
    assert read(f"{tmp_path}/out/title_ratings_lines_set_aside").count() == 5 and read(ratings.typed_path).count() == read(ratings.rejected_path).count() == 2


@pytest.mark.parametrize("line, message", [("t2\t7.0", "2 fields instead of 3: t2"), ("t2\tbad\t1", "averageRating is bad_number")])
def test_the_first_bad_line_can_stop_the_job(spark, tmp_path, line, message):
    with pytest.raises(Exception, match=message):
        ingest(spark, tmp_path, {"a.tsv": [HEADER, "t1\t8.0\t10", line]}, fail_fast=True)


def test_each_file_has_its_own_number_of_fields(spark, tmp_path):
    """A file of another layout is not cut to the table's columns but stops the job."""
    with pytest.raises(Exception, match="unexpected header line"):
        ingest(spark, tmp_path, {"a.tsv": [HEADER, "t1\t8.0\t10"], "b.tsv": [HEADER + "\tnote", "t2\t8.0\t10\tx"]})
