"""Both sides of every size check give the same rows: broadcast below the bound, shuffle above it."""

import os

import pytest

from marquee.plans import crew
from marquee.plans.catalogue import Catalogue
from marquee.plans.report import catalogue_report
from marquee.schemas import TITLE_CREW
from marquee.sources.loaders import duplicate_keys
from marquee.sources.raw import read_table


@pytest.fixture(scope="module")
def folder():
    base = os.environ["TEST_DATA_DIR"]
    return f"{base}/odd" if os.path.isdir(f"{base}/odd") else f"{base}/sf0.01"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_qualifying_credits_broadcast_or_shuffle(spark, folder):
    c = Catalogue.lenient(spark, folder)
    broadcast = crew.qualifying_director_credits(c.title_crew, c.title_ratings)
    shuffled = crew.qualifying_director_credits(c.title_crew, c.title_ratings, max_broadcast_rows=0)
    assert "BroadcastExchange" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert _rows(broadcast) == _rows(shuffled)


def test_duplicate_keys_counts_copies_and_versions(spark):
    rows = [("tt1", "nm1", None)] * 500 + [("tt2", "nm1", None), ("tt2", None, "nm1"), ("tt2", None, "nm1"), ("tt3", "nm1", "")]
    raw = spark.createDataFrame(rows, "tconst string, directors string, writers string").repartition(4)
    assert _rows(duplicate_keys(raw, TITLE_CREW)) == [("title_crew", "tt1", 500, 1), ("title_crew", "tt2", 3, 2)]


@pytest.mark.parametrize("how", ["write", "persist", "checkpoint"])
def test_report_over_tables_loaded_once(spark, folder, how):
    once = Catalogue.load_once(spark, folder, how=how)
    try:
        reused = _rows(catalogue_report(once))
    finally:
        once.release()
    fresh = Catalogue.lenient(spark, folder)
    parts = catalogue_report(fresh)
    assert reused == _rows(parts)
