"""Physical plans: no Python evaluation, no cartesian products, pruning and pushdown reach the scan."""

import os

import pytest

from marquee import jobs


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = ["genre_growth", "top_genres_by_decade", "top_directors", "prolific_crew", "crew_member_pairs",
            "rating_stats_by_genre", "approx_genre_title_counts", "validate_rows", "check_unique_keys"]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cartesian(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, folder):
    df = jobs.filter_year_range(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tconst:string,startYear:string>" in plan
    assert "PushedFilters" in plan and "Not(EqualNullSafe(tconst,tconst))" in plan


def test_global_top_k_is_not_a_full_sort(spark, folder):
    plan = _plan(jobs.prolific_crew(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.top_genres_by_decade(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in jobs.top_genres_by_decade(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
