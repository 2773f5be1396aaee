"""The headline questions on the hand-sized catalogue, against answers worked out by hand."""

import pytest
from fixture import raw_rows

from marquee import jobs
from marquee.plans import crew, genres
from marquee.plans.catalogue import Catalogue
from marquee.plans.report import catalogue_report
from marquee.schemas import TABLES, raw_schema


@pytest.fixture(scope="module", params=[1, 3], ids=["once", "with-copies"])
def catalogue_dir(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp(f"fixture{request.param}")
    for table, rows in raw_rows(copies=request.param).items():
        spark.createDataFrame(rows, raw_schema(table)).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_genre_growth(spark, catalogue_dir):
    rows = [tuple(r) for r in jobs.genre_growth(spark, catalogue_dir).orderBy("rank").collect()]
    assert rows == [(1, "Action", 4), (2, "Comedy", 2), (3, "Drama", 2), (4, "Sci-Fi", 2), (5, "Horror", 1)]


def test_genre_growth_k6_has_negative(spark, catalogue_dir):
    titles = Catalogue.lenient(spark, catalogue_dir).title_basics
    rows = [tuple(r) for r in genres.genre_growth(titles, k=6).orderBy("rank").collect()]
    assert rows[-1] == (6, "Western", -1)


def test_swapping_periods_negates_growth(spark, catalogue_dir):
    titles = Catalogue.lenient(spark, catalogue_dir).title_basics
    forward = {r.genre: (r.before, r.after, r.growth) for r in genres.genre_growth_all(titles).collect()}
    swapped = genres.genre_growth_all(titles, before=(2010, 2020), after=(1990, 2000)).collect()
    assert {r.genre: (r.after, r.before, -r.growth) for r in swapped} == forward


def test_top_genres_by_decade(spark, catalogue_dir):
    rows = [(r.decade, r.rank, r.genre, round(r.weighted_avg, 6))
            for r in jobs.top_genres_by_decade(spark, catalogue_dir).orderBy("decade", "rank").collect()]
    assert rows == [(2010, 1, "Comedy", 8.967213), (2010, 2, "Sci-Fi", 8.962622), (2010, 3, "Action", 8.807689)]


def test_top_genres_by_decade_keeps_ties(spark, catalogue_dir):
    rows = {(r.decade, r.genre, r.rank, round(r.weighted_avg, 6))
            for r in jobs.top_genres_by_decade_with_ties(spark, catalogue_dir).collect()}
    assert rows == {(2010, "Comedy", 1, 8.967213), (2010, "Sci-Fi", 2, 8.962622),
                    (2010, "Action", 3, 8.807689), (2010, "Drama", 3, 8.807689)}


def test_nested_form(spark, catalogue_dir):
    rows = jobs.top_genres_by_decade_nested(spark, catalogue_dir).collect()
    assert len(rows) == 1 and rows[0].decade == 2010
    assert [g.genre for g in rows[0].genres] == ["Comedy", "Sci-Fi", "Action"]


def test_top_directors(spark, catalogue_dir):
    rows = [(r.rank, r.nconst, r.name, round(r.avg_rating, 6))
            for r in jobs.top_directors(spark, catalogue_dir).orderBy("rank").collect()]
    # n3 is listed twice on t07 and both credits count; n4 has no name, n9 no row.
    assert rows == [(1, "n2", "Bo Kim", 9.2), (2, "n3", "Cy Ôno", 9.0), (3, "n1", "Ann Lee", 8.933333)]


def test_prolific_crew(spark, catalogue_dir):
    rows = [(r.rank, r.nconst, r.contributions) for r in jobs.prolific_crew(spark, catalogue_dir).orderBy("rank").collect()]
    assert rows == [(1, "n3", 4), (2, "n5", 3), (3, "n1", 2), (4, "n6", 2), (5, "n2", 1)]


def test_director_also_writer_changes_nothing(spark, catalogue_dir):
    from pyspark.sql import functions as F

    from marquee.functions.lists import empty_if_null

    c = Catalogue.lenient(spark, catalogue_dir)
    more = c.title_crew.withColumn(
        "writers", F.concat(empty_if_null(F.col("writers")), F.slice(empty_if_null(F.col("directors")), 1, 1))
    )
    base = sorted(tuple(r) for r in crew.crew_contributions(c.title_crew, c.title_basics).collect())
    again = sorted(tuple(r) for r in crew.crew_contributions(more, c.title_basics).collect())
    assert base == again


def test_report_is_union_of_the_four(spark, catalogue_dir):
    c = Catalogue.load_once(spark, catalogue_dir)
    try:
        rows = catalogue_report(c).collect()
    finally:
        c.release()
    by_question = {}
    for r in rows:
        by_question.setdefault(r.question, []).append(r)
    assert {q: len(v) for q, v in by_question.items()} == {
        "genre_growth": 5, "top_genres_by_decade": 3, "top_directors": 3, "prolific_crew": 5}
    top = [r for r in by_question["top_directors"] if r.rank == 1][0]
    assert (top.item, top.label, round(top.value, 6), top.decade) == ("n2", "Bo Kim", 9.2, None)


def test_strict_report_matches_lenient(spark, catalogue_dir):
    strict = {(r.question, r.decade, r.rank, r.item, r.label, round(r.value, 9))
              for r in jobs.catalogue_report_strict(spark, catalogue_dir).collect()}
    lenient = {(r.question, r.decade, r.rank, r.item, r.label, round(r.value, 9))
               for r in jobs.catalogue_report(spark, catalogue_dir).collect()}
    assert strict == lenient


def test_tsv_input_gives_same_answers(spark, catalogue_dir, tmp_path):
    from marquee.schemas import TSV_FILE_NAMES

    for table in TABLES:
        rows = spark.read.parquet(f"{catalogue_dir}/{table}.parquet").collect()
        with open(tmp_path / TSV_FILE_NAMES[table], "w", encoding="utf-8") as f:
            for r in rows:
                f.write("\t".join("\\N" if v is None else v for v in r) + "\n")
    for job in (jobs.genre_growth, jobs.top_genres_by_decade, jobs.top_directors, jobs.prolific_crew):
        a = sorted(tuple(r) for r in job(spark, catalogue_dir).collect())
        b = sorted(tuple(r) for r in job(spark, str(tmp_path)).collect())
        assert a == b, job.__name__
