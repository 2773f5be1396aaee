"""Loading delivered text files whose lines may be damaged.

A line that lost a line break or a tab has too few or too many fields, and its values may stand in the wrong columns.
Each file's own first line tells how many fields its lines must have. Lines with another number are never padded or
shortened but set aside word for word, so that they can be mended and delivered again. All others are loaded by the strict rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.dedupe import distinct_rows
from marquee.schemas import KEY_COLUMN, RAW_COLUMNS
from marquee.sources.loaders import StrictLoad, load_strict, write_strict
from marquee.sources.raw import drop_header_lines
from marquee.sources.storage import new_run_dir
from marquee.sources.tsv import split_lines

FILE = "_file"


@dataclass
class Delivery:
    """What became of a delivery: the strict load of each table, and the lines set aside.

    ``set_aside`` has one row for each different line: table_name, key (its first field), fields (their number),
    expected (the number in the file's first line) and line.
    """

    tables: dict[str, StrictLoad]
    set_aside: DataFrame


def _fields() -> Column:
    return F.split(F.col("value"), "\t", -1)


def counted_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value, key, fields, expected) for each line of the files at ``path``.

    A file's first line is the first that the task with its beginning reads. There is one row for each file to look it up.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias("_start"))
    first = lines.filter("_start = 0").groupBy(FILE).agg(F.first("value").alias("value"))
    expected = first.select(FILE, F.size(_fields()).alias("expected"))
    return lines.join(F.broadcast(expected), FILE).select("value", _fields()[0].alias("key"), F.size(_fields()).alias("fields"), "expected")


def ingest_files(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str | None = None, fail_fast: bool = False
) -> Delivery:
    """Load tab-separated files into typed tables, setting damaged lines and invalid rows aside.

    ``paths`` names a file or folder for each table. Under ``output_dir``, by default a fresh folder in the session's shared
    folder, each table gets its typed rows, the rows that break a strict rule, and the lines with a wrong number of fields. With
    ``fail_fast``, the first such row or line stops the job instead. Empty files give empty tables.
    """
    out = output_dir or new_run_dir(spark, "delivery")
    tables, aside = {}, []
    for table, path in paths.items():
        lines = counted_lines(spark, path)
        whole = F.col("fields") == F.col("expected")
        # A damaged copy of the header line holds no data and is skipped like the others.
        damaged = ~whole & (F.col("key") != KEY_COLUMN[table])
        if fail_fast and (bad := lines.filter(damaged).first()):
            raise ValueError(f"{table} line has {bad.fields} fields instead of {bad.expected}: {bad.value}")
        # Splitting stops at header lines in another order. The condition keeps Spark from checking damaged ones before they are left out.
        rows = split_lines(lines.filter(whole).select(F.when(whole, F.col("value")).alias("value")), RAW_COLUMNS[table])
        tables[table] = write_strict(load_strict(drop_header_lines(rows, table), table, fail_fast=fail_fast), out)
        bad = lines.filter(damaged).select(F.lit(table).alias("table_name"), "key", "fields", "expected", F.col("value").alias("line"))
        folder = f"{out}/{table}_lines_set_aside"
        distinct_rows(bad).write.mode("errorifexists").parquet(folder)
        aside.append(spark.read.schema(bad.schema).parquet(folder))
    return Delivery(tables, reduce(DataFrame.unionByName, aside))
