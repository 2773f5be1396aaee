"""Field parsing against a plain-Python statement of the reading rules."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import (
    decade,
    integer_field,
    is_valid_integer,
    is_valid_rating,
    lenient_rating,
    list_field,
    strict_rating,
    text_field,
    union_lists,
)


def py_int(s):
    return int(s) if s is not None and re.fullmatch(r"-?[0-9]{1,9}", s) else None


def py_rating(s):
    if s is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", s):
        return None
    v = Decimal(s).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return v if v < 100 else None


def py_strict_rating(s):
    return Decimal(s) if s is not None and re.fullmatch(r"[0-9]{1,2}(\.[0-9])?", s) else None


def py_list(s):
    if s is None or s in ("", "\\N"):
        return None
    return [t for t in s.split(",") if t != ""]


CASES = [
    None, "", "\\N", "0", "-0", "7", "42", "-3", "123456789", "1234567890", "-123456789", "+5", " 5", "5 ",
    "1,204", "12k", "abc", "19??", "2O14", "1.9e3", "c. 1950", "8.5", "8.55", "8.45", "8.449", "9.95", "99.94",
    "99.95", "100", "11.0", "nan", "00012.3", ".5", "5.", "0.05", "7.15", "10.0", "3\n", "٣",
]


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_integer_and_rating_rules(spark):
    rows = _column(spark, CASES).select(
        "s",
        integer_field(F.col("s")).alias("i"),
        lenient_rating(F.col("s")).alias("r"),
        strict_rating(F.col("s")).alias("sr"),
        is_valid_integer(F.col("s")).alias("vi"),
        is_valid_rating(F.col("s")).alias("vr"),
        text_field(F.col("s")).alias("t"),
    ).collect()
    for r in rows:
        assert r.i == py_int(r.s), r.s
        assert r.r == py_rating(r.s), r.s
        assert r.sr == py_strict_rating(r.s), r.s
        assert r.t == (None if r.s in (None, "", "\\N") else r.s)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.from_regex(r"[0-9]{1,4}(\.[0-9]{1,4})?", fullmatch=True), min_size=1, max_size=30))
def test_rating_rounding_property(spark, values):
    rows = _column(spark, values).select("s", lenient_rating(F.col("s")).alias("r")).collect()
    for r in rows:
        assert r.r == py_rating(r.s)


def test_lists(spark):
    values = [None, "", "\\N", ",", "a", "a,,b,", "Drama,Drama", " Drama,drama", ",,x"]
    rows = _column(spark, values).select("s", list_field(F.col("s")).alias("l")).collect()
    for r in rows:
        assert r.l == py_list(r.s), r.s


def test_union_keeps_first_appearance(spark):
    df = spark.createDataFrame(
        [(["b", "a", "b"], ["c", "a"]), (None, ["x", "x"]), (None, None), ([], ["y"])],
        "d array<string>, w array<string>",
    )
    got = [r.m for r in df.select(union_lists(F.col("d"), F.col("w")).alias("m")).collect()]
    assert got == [["b", "a", "c"], ["x"], [], ["y"]]


def test_decade_rounds_down(spark):
    df = spark.createDataFrame([(1999,), (2030,), (1900,), (-5,), (None,)], "y int")
    assert [r.d for r in df.select(decade(F.col("y")).alias("d")).collect()] == [1990, 2030, 1900, -10, None]
