"""Tab-separated catalogue files.

The files have a header line, a tab between fields, ``\\N`` for null, no
quoting and no escaping: a double quote is an ordinary character. Gzipped
files are read directly; a gzip file cannot be split, so large inputs should be
delivered as many files (or with a splittable codec).

Two readers are offered:

* :func:`scan_tsv` uses Spark's CSV reader with quotes off, an explicit
  all-text schema and the header names checked against it. Empty and ``\\N``
  fields read as null.
* :func:`read_tsv_fields` reads lines as text and splits them on tabs, which
  keeps every field exactly as written (an empty field stays empty, ``\\N``
  stays ``\\N``) and tells a short line (null fields) from empty fields. The
  loaders use it so that strict validation sees the raw text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# What a line has beyond its last column.
EXTRA_FIELDS = "extra_fields"


def tsv_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def is_header_row(columns: Sequence[str]) -> Column:
    """True for a row whose every field equals the column name (a header copy)."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).eqNullSafe(F.lit(c))
    return condition


def scan_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read tab-separated text into text columns named by ``columns``.

    The first line of each file is the header and its names must equal
    ``columns``. Every later line equal to the header is dropped as well. Lines
    too short give null fields; extra fields are dropped; an empty or ``\\N``
    field is null; all other text is kept verbatim, quotes and spaces included.
    """
    df = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "\\N")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .schema(tsv_schema(columns))
        .csv(path)
    )
    return df.filter(~is_header_row(columns))


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fields of text lines (column ``value``) in text columns, kept exactly.

    Fields beyond the line's end are null. Fields beyond the last column are put into
    ``extra_fields``, with their tabs. A header line whose names stand in another order, or
    with other names beside the first column's, stops the job, as its columns would be mixed up.
    """
    fields = F.split(F.col("value"), "\t", -1)
    n = F.size(fields)
    key = columns[0]
    other_header = F.col("value").contains(key) & F.array_contains(fields, key)
    other_header = other_header & (F.col("value") != "\t".join(columns))
    message = F.concat(F.lit("unexpected header line: "), F.col("value"))
    checked = lines.filter(F.when(other_header, F.raise_error(message)).isNull())
    extra = F.when(n > len(columns), F.array_join(F.slice(fields, len(columns) + 1, F.greatest(n, F.lit(1))), "\t"))
    return checked.select(*[F.when(n > i, fields[i]).alias(c) for i, c in enumerate(columns)], extra.alias(EXTRA_FIELDS))


def read_tsv_fields(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Lines of tab-separated files as :func:`split_lines` gives them.

    Header lines are kept: they are rows whose key equals its name.
    """
    return split_lines(spark.read.text(path), columns)


def read_tsv_by_header(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Text columns of files whose columns stand in different orders, each found by its name in the file's header line.

    A path may be a folder of files with the same header. Other columns are left out; a header without one of
    ``columns`` is an error. Empty fields are null.
    """
    parts = []
    for path in paths:
        df = spark.read.csv(path, sep="\t", header=True, enforceSchema=False, quote="", escape="")
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
        parts.append(df.select(*columns))
    return reduce(DataFrame.unionByName, parts)
