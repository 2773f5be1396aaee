"""Input that must not get lost or mixed up on the way in; all lines are made up for the tests."""

import pytest

from marquee import jobs
from marquee.operators.aggregates import approx_distinct
from marquee.schemas import RAW_COLUMNS, TITLE_RATINGS
from marquee.sources.loaders import load_all_strict, load_table_strict
from marquee.streaming.ingest import stream_table

TITLES = ["tt1\tmovie\tA\tA\t0\t1995\t\\N\t90\tDrama", "tt2\tmovie\tB\tB\t0\t2015\t\\N\t90\tHorror"]
PEOPLE = ["nm1\tAda\t1950\t\\N\tdirector\ttt1", "nm2\tBo\t1960\t\\N\twriter\ttt2"]
CREW = ["tt1\tnm1\t\\N", "tt2\tnm1\tnm1"]
RATINGS = ["tt1\t8.9\t20000", "tt2\t7.1\t50"]
FILES = {"title.basics": TITLES, "title.ratings": RATINGS, "title.crew": CREW, "name.basics": PEOPLE}
TABLE_OF = {"title.basics": "title_basics", "title.ratings": "title_ratings", "title.crew": "title_crew", "name.basics": "name_basics"}


def catalogue(folder, **changed):
    folder.mkdir(exist_ok=True)
    for name, lines in FILES.items():
        table = TABLE_OF[name]
        lines = ["\t".join(RAW_COLUMNS[table]), *changed.get(table, lines)]
        (folder / f"{name}.tsv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_line_with_too_many_fields_is_set_aside(spark, tmp_path):
    folder = catalogue(tmp_path / "c", title_ratings=[*RATINGS, "tt3\t8.0\t100\textra\tmore"])
    load = load_table_strict(spark, folder, TITLE_RATINGS)
    assert sorted(r.tconst for r in load.typed.collect()) == ["tt1", "tt2"]
    [row] = load.rejected.collect()
    assert (row.tconst, row.extra_fields, [p.problem for p in row.problems]) == ("tt3", "extra\tmore", ["too_many_fields"])


def test_row_without_a_key_is_set_aside(spark, tmp_path):
    rows = [("tt1", "8.0", "10"), (None, "7.0", "10"), ("tconst", "averageRating", "numVotes")]
    spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string").write.parquet(f"{tmp_path}/title_ratings.parquet")
    load = load_table_strict(spark, str(tmp_path), TITLE_RATINGS)
    assert [r.tconst for r in load.typed.collect()] == ["tt1"]
    assert [[(p.column_name, p.problem) for p in r.problems] for r in load.rejected.collect()] == [[("tconst", "absent")]]


def test_columns_in_another_order_stop_the_job(spark, tmp_path):
    (tmp_path / "title.ratings.tsv").write_text("tconst\tnumVotes\taverageRating\ntt1\t50\t8.0\n")
    with pytest.raises(Exception, match="unexpected header line"):
        jobs.load_title_ratings_lenient(spark, str(tmp_path)).collect()


def test_report_has_a_row_for_an_empty_table(spark, tmp_path):
    report = load_all_strict(spark, catalogue(tmp_path / "c", title_ratings=[])).report.collect()
    assert {tuple(r) for r in report} == {
        ("title_basics", 3, 1, 2, 0), ("title_ratings", 1, 1, 0, 0), ("title_crew", 3, 1, 2, 0), ("name_basics", 3, 1, 2, 0)
    }


def test_answers_follow_the_tables(spark, tmp_path):
    folder = catalogue(tmp_path / "c")

    def growth():
        return {r.item: r.value for r in jobs.catalogue_report(spark, folder).collect() if r.question == "genre_growth"}

    def busiest():
        return [tuple(r) for r in jobs.prolific_crew(spark, folder).collect()]

    assert growth() == {"Drama": -1.0, "Horror": 1.0} and busiest() == [(1, "nm1", "Ada", 2)]
    catalogue(tmp_path / "c", title_basics=[TITLES[1].replace("Horror", "Comedy")], title_crew=["tt2\tnm2\t\\N"])
    assert growth() == {"Comedy": 1.0} and busiest() == [(1, "nm2", "Bo", 1)]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_rejected_title_changes_the_strict_report(spark, tmp_path):
    # The bad year is no number: lenient reading keeps the title without a year, strict reading drops the row.
    bad = [TITLES[0].replace("1995", "199x"), TITLES[1].replace("\t90\t", "\tninety\t")]
    folder = catalogue(tmp_path / "c", title_basics=bad)

    def growth(report):
        return {r.item: r.value for r in report(spark, folder).collect() if r.question == "genre_growth"}

    assert growth(jobs.catalogue_report) == {"Horror": 1.0}
    assert growth(jobs.catalogue_report_strict) == {}


def test_estimates_of_small_groups_are_close(spark):
    rows = spark.range(30_000).selectExpr("id % 2000 as k", "concat('tt', id) as v")
    found = approx_distinct(rows, ["k"], "v").collect()
    assert len(found) == 2000 and all(abs(r.n - 15) <= 0.05 * 15 for r in found)


def test_stream_reads_lines_as_the_loaders_do(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    (source / "a.tsv").write_text("tconst\taverageRating\tnumVotes\n" + "\n".join(RATINGS) + "\n")
    query = stream_table(spark, str(source), TITLE_RATINGS).writeStream.format("memory").queryName("ratings").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.numVotes for r in spark.table("ratings").collect()) == [50, 20000]
