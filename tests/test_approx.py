"""Approximate jobs against exact brute-force answers computed in DuckDB."""

import math
import os

import pytest
from compare import duckdb_catalogue

from marquee import jobs

LENIENT_TITLES = """
    SELECT DISTINCT tconst,
        CASE WHEN regexp_full_match(startYear, '-?[0-9]{1,9}') THEN CAST(startYear AS INTEGER) END AS y,
        CASE WHEN genres IN ('', '\\N') THEN NULL
             ELSE list_filter(string_split(genres, ','), lambda x: x <> '') END AS genres
    FROM title_basics WHERE tconst <> 'tconst'
"""
LENIENT_CREW = """
    SELECT DISTINCT tconst,
        CASE WHEN directors IN ('', '\\N') THEN NULL
             ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS d,
        CASE WHEN writers IN ('', '\\N') THEN NULL
             ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS w
    FROM title_crew WHERE tconst <> 'tconst'
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = f"{os.environ['TEST_DATA_DIR']}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def test_genre_title_counts_within_5_percent(spark, folder):
    exact = dict(duckdb_catalogue(folder).sql(
        f"SELECT genre, count(DISTINCT tconst) FROM (SELECT tconst, unnest(genres) AS genre FROM ({LENIENT_TITLES})) GROUP BY genre"
    ).fetchall())
    got = {r.genre: r.titles for r in jobs.approx_genre_title_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n, genre


def test_contributors_by_window(spark, folder):
    con = duckdb_catalogue(folder)
    periods = {"1995-2000": (1995, 2000), "2005-2010": (2005, 2010), "2015-2020": (2015, 2020)}
    got = {r.period: (r.titles, r.people) for r in jobs.approx_contributors_by_window(spark, folder).collect()}
    assert set(got) == set(periods)
    for label, (lo, hi) in periods.items():
        titles, people = con.sql(f"""
            WITH t AS ({LENIENT_TITLES}), c AS ({LENIENT_CREW}),
            k AS (SELECT c.* FROM c JOIN t USING (tconst) WHERE t.y BETWEEN {lo} AND {hi})
            SELECT (SELECT count(DISTINCT tconst) FROM k),
                   (SELECT count(DISTINCT p) FROM (SELECT unnest(list_concat(coalesce(d, []::VARCHAR[]), coalesce(w, []::VARCHAR[]))) AS p FROM k))
        """).fetchall()[0]
        assert got[label][0] == titles
        assert abs(got[label][1] - people) <= 0.05 * people


def test_rating_quartiles_rank_error(spark, folder):
    con = duckdb_catalogue(folder)
    per_decade = {}
    for decade, rating in con.sql(f"""
        WITH t AS ({LENIENT_TITLES}),
        r AS (SELECT DISTINCT tconst,
                CASE WHEN regexp_full_match(averageRating, '[0-9]+([.][0-9]+)?')
                          AND TRY_CAST(averageRating AS DECIMAL(38, 18)) < 99.95
                     THEN CAST(round(TRY_CAST(averageRating AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS rating
              FROM title_ratings WHERE tconst <> 'tconst')
        SELECT t.y - ((t.y % 10) + 10) % 10, r.rating FROM t JOIN r USING (tconst)
        WHERE t.y IS NOT NULL AND r.rating IS NOT NULL
    """).fetchall():
        per_decade.setdefault(decade, []).append(rating)
    rows = {r.decade: r for r in jobs.rating_quantiles_by_decade(spark, folder).collect()}
    assert set(rows) == set(per_decade)
    for decade, values in per_decade.items():
        values.sort()
        n = len(values)
        row = rows[decade]
        assert row.n == n and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in values
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            tolerance = 0.01 * n
            assert lo - tolerance <= target <= hi + tolerance, (decade, q)
