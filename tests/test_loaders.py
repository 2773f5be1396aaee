"""Strict and lenient loading, quarantine, fail-fast mode and TSV reading."""

import gzip

import pytest
from marquee.schemas import RAW_COLUMNS, TITLE_BASICS, TITLE_RATINGS, raw_schema
from marquee.sources.loaders import load_strict, parse_lenient, validation_report, write_strict
from marquee.sources.raw import drop_header_lines, read_raw
from marquee.sources.tsv import scan_tsv

N = "\\N"

# Invented ratings rows covering every rule.
RATINGS = [
    ("tconst", "averageRating", "numVotes"),
    ("tt1", "7.3", "120"),
    ("tt1", "7.3", "120"),
    ("tt2", "8.55", "10"),
    ("tt3", "11.0", "-3"),
    ("tt4", "nan", "5"),
    ("tt5", N, "7"),
    ("tt6", "6.0", "1,204"),
    ("tt7", "6.0", None),
    ("tt8", "", "12k"),
]


def test_strict_ratings(spark, tmp_path):
    raw = drop_header_lines(spark.createDataFrame(RATINGS, raw_schema(TITLE_RATINGS)), TITLE_RATINGS)
    load = write_strict(load_strict(raw, TITLE_RATINGS), str(tmp_path / "out"))
    typed = sorted((r.tconst, str(r.averageRating), r.numVotes) for r in load.typed.collect())
    assert typed == [("tt1", "7.3", 120), ("tt3", "11.0", -3)]
    rejected = {r.tconst: sorted((p.column_name, p.problem) for p in r.problems) for r in load.rejected.collect()}
    assert rejected == {
        "tt2": [("averageRating", "bad_number")],
        "tt4": [("averageRating", "bad_number")],
        "tt5": [("averageRating", "required")],
        "tt6": [("numVotes", "bad_number")],
        "tt7": [("numVotes", "absent")],
        "tt8": [("averageRating", "required"), ("numVotes", "bad_number")],
    }
    assert spark.read.parquet(load.rejected_path).count() == 6


def test_fail_fast_stops_the_job(spark):
    raw = drop_header_lines(spark.createDataFrame(RATINGS, raw_schema(TITLE_RATINGS)), TITLE_RATINGS)
    with pytest.raises(Exception, match="invalid title_ratings row"):
        load_strict(raw, TITLE_RATINGS, fail_fast=True).typed.collect()


def test_lenient_ratings_keep_every_row(spark):
    raw = drop_header_lines(spark.createDataFrame(RATINGS, raw_schema(TITLE_RATINGS)), TITLE_RATINGS)
    got = sorted(
        (r.tconst, None if r.averageRating is None else str(r.averageRating), r.numVotes)
        for r in parse_lenient(raw, TITLE_RATINGS).distinct().collect()
    )
    assert got == [("tt1", "7.3", 120), ("tt2", "8.6", 10), ("tt3", "11.0", -3), ("tt4", None, 5),
                   ("tt5", None, 7), ("tt6", "6.0", None), ("tt7", "6.0", None), ("tt8", None, None)]


def test_validation_report_one_row_per_field(spark):
    raw = drop_header_lines(spark.createDataFrame(RATINGS, raw_schema(TITLE_RATINGS)), TITLE_RATINGS)
    rows = sorted(tuple(r) for r in validation_report(raw, TITLE_RATINGS).collect())
    assert ("title_ratings", "tt8", "averageRating", "", "required") in rows
    assert ("title_ratings", "tt7", "numVotes", None, "absent") in rows
    assert len(rows) == 7


# Invented title lines: quotes, a short line, an extra field, a header copy, spaces and non-Latin text.
LINES = [
    "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
    'tt01\tmovie\t"Open\t"Both"\t0\t1999\t\\N\t90\tDrama',
    "tt02\tshort\t Spaced \tキノ\t0\t2001\t\t\\N\t,Comedy,",
    "tt03\tmovie\tCut",
    "tt04\tmovie\tLong\tLong\t0\t2000\t\\N\t5\tDrama\textra",
    "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
]


@pytest.mark.parametrize("compressed", [False, True])
def test_scan_tsv(spark, tmp_path, compressed):
    text = "\n".join(LINES) + "\n"
    path = tmp_path / ("t.tsv.gz" if compressed else "t.tsv")
    if compressed:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        path.write_text(text, encoding="utf-8")
    rows = {r.tconst: r for r in scan_tsv(spark, str(path), RAW_COLUMNS[TITLE_BASICS]).collect()}
    assert set(rows) == {"tt01", "tt02", "tt03", "tt04"}
    assert rows["tt01"].primaryTitle == '"Open' and rows["tt01"].originalTitle == '"Both"'
    assert rows["tt01"].endYear is None and rows["tt01"].genres == "Drama"
    assert rows["tt02"].primaryTitle == " Spaced " and rows["tt02"].originalTitle == "キノ"
    assert rows["tt02"].endYear is None and rows["tt02"].genres == ",Comedy,"
    assert rows["tt03"].originalTitle is None and rows["tt03"].genres is None
    assert rows["tt04"].genres == "Drama"


def test_text_reader_keeps_fields_exactly(spark, tmp_path):
    path = tmp_path / "title.basics.tsv"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    raw = read_raw(spark, str(path), TITLE_BASICS)
    rows = {r.tconst: r for r in drop_header_lines(raw, TITLE_BASICS).collect()}
    assert rows["tt02"].endYear == "" and rows["tt01"].endYear == "\\N"
    assert rows["tt03"].originalTitle is None
    problems = {
        (r.key, r.column_name, r.problem)
        for r in validation_report(drop_header_lines(raw, TITLE_BASICS), TITLE_BASICS).collect()
    }
    assert ("tt03", "originalTitle", "absent") in problems
    assert not any(k == "tt01" for k, _, _ in problems)
    typed = {r.tconst: r for r in parse_lenient(drop_header_lines(raw, TITLE_BASICS), TITLE_BASICS).collect()}
    assert typed["tt02"].genres == ["Comedy"] and typed["tt02"].startYear == 2001
    assert typed["tt01"].runtimeMinutes == 90 and typed["tt03"].genres is None


def test_missing_file_fails(spark, tmp_path):
    from marquee.sources.raw import table_path

    with pytest.raises(FileNotFoundError):
        table_path(spark, str(tmp_path), TITLE_BASICS)
