"""Every analysis with reference SQL gives the same rows as that SQL run in DuckDB."""

import os

import pytest
from compare import diff, duck_rows, duckdb_catalogue, spark_rows

from marquee import jobs
from marquee.plans.sql import available, reference_sql

# These read stand-in files written from the tables; they are compared elsewhere.
FILE_JOBS = {"scan_tsv", "scan_tsv_gzip"}
NAMES = [n for n in available() if n not in FILE_JOBS]


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [f"{base}/sf0.01", f"{base}/odd"] if os.path.isdir(f"{base}/odd") else [f"{base}/sf0.01"]


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_catalogue(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    columns, expected = duck_rows(duck, reference_sql(name))
    assert df.columns == list(columns)
    problem = diff(spark_rows(df), expected)
    assert not problem, problem
