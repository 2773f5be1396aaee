"""Parsing raw catalogue tables into typed tables.

Two reading modes exist:

* **Lenient** (what the analyses use): every data row is kept; a missing or
  unparseable integer is null; a rating of the form ``digits[.digits]`` is
  rounded half up to one decimal (null at 100 or more); lists are split on
  commas with empty tokens dropped.
* **Strict**: a row is valid only when no field is absent (line too short),
  every required field is present and every number field that is present is
  well formed. Invalid rows are set aside in a quarantine table together with
  every rule they break, or, in fail-fast mode, the job stops at the first one.

Parsing is a projection of built-in expressions, so when a query needs only a
few columns Catalyst prunes the others all the way down to the scan. Removing
copies of rows is left to the caller (see ``marquee.operators.dedupe``) so
that filters can run before the shuffle that removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    integer_field,
    is_missing,
    is_present,
    is_valid_integer,
    is_valid_rating,
    lenient_rating,
    list_field,
    strict_rating,
    text_field,
)
from marquee.operators.dedupe import distinct_rows
from marquee.schemas import (
    INTEGER_COLUMNS,
    KEY_COLUMN,
    LIST_COLUMNS,
    RATING_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    TABLES,
)
from marquee.sources.raw import drop_header_lines, read_raw, read_table, table_path
from marquee.sources.storage import new_run_dir
from marquee.sources.tsv import EXTRA_FIELDS, read_tsv_by_header

# Problem labels reported for a field that breaks a strict rule.
ABSENT = "absent"
REQUIRED = "required"
BAD_NUMBER = "bad_number"
TOO_MANY = "too_many_fields"


# ---------------------------------------------------------------------------
# Field parsing


def _parsed(table: str, column: str, strict: bool) -> Column:
    c = F.col(column)
    if column in INTEGER_COLUMNS[table]:
        return integer_field(c)
    if column in RATING_COLUMNS[table]:
        return strict_rating(c) if strict else lenient_rating(c)
    if column in LIST_COLUMNS[table]:
        return list_field(c)
    return text_field(c)


def parse_lenient(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns of a raw table under lenient reading; one output row per input row."""
    return raw.select(*[_parsed(table, c, strict=False).alias(c) for c in RAW_COLUMNS[table]])


def parse_strict(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns of rows already known to be strictly valid."""
    return raw.select(*[_parsed(table, c, strict=True).alias(c) for c in RAW_COLUMNS[table]])


# ---------------------------------------------------------------------------
# Strict validation


def field_problem(table: str, column: str) -> Column:
    """The rule a field breaks under strict reading, or null when it is fine."""
    c = F.col(column)
    problem = F.when(c.isNull(), F.lit(ABSENT))
    if column in REQUIRED_COLUMNS[table]:
        problem = problem.when(is_missing(c), F.lit(REQUIRED))
    if column in INTEGER_COLUMNS[table]:
        problem = problem.when(is_present(c) & ~is_valid_integer(c), F.lit(BAD_NUMBER))
    if column in RATING_COLUMNS[table]:
        problem = problem.when(is_present(c) & ~is_valid_rating(c), F.lit(BAD_NUMBER))
    return problem


def row_problems(table: str) -> Column:
    """Array of ``struct(column_name, value, problem)``, one per offending field; empty when valid."""
    entries = []
    for column in RAW_COLUMNS[table]:
        problem = field_problem(table, column)
        entry = F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            problem.alias("problem"),
        )
        entries.append(F.when(problem.isNotNull(), entry))
    extra = F.col(EXTRA_FIELDS)
    too_many = F.struct(
        F.lit(EXTRA_FIELDS).alias("column_name"), extra.alias("value"), F.lit(TOO_MANY).alias("problem")
    )
    entries.append(F.when(extra.isNotNull(), too_many))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def with_problems(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows with their ``problems`` array."""
    if EXTRA_FIELDS not in raw.columns:
        raw = raw.withColumn(EXTRA_FIELDS, F.lit(None).cast("string"))
    return raw.withColumn("problems", row_problems(table))


def fail_on_first_problem(checked: DataFrame, table: str) -> DataFrame:
    """Stop the job at the first invalid row; the filter cannot be pruned away."""
    key = KEY_COLUMN[table]
    first = F.col("problems")[0]
    message = F.concat(
        F.lit(f"invalid {table} row "),
        F.coalesce(F.col(key), F.lit("<null>")),
        F.lit(": "),
        first["column_name"],
        F.lit(" is "),
        first["problem"],
    )
    guard = F.when(F.size("problems") > 0, F.raise_error(message))
    return checked.filter(guard.isNull())


def validation_report(raw_data: DataFrame, table: str) -> DataFrame:
    """One row per offending field of distinct data rows (header lines already removed).

    Only rows with a problem reach the shuffle that removes copies.
    """
    key = KEY_COLUMN[table]
    bad = with_problems(raw_data, table).filter(F.size("problems") > 0)
    bad = distinct_rows(bad)
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("key"),
        F.explode("problems").alias("p"),
    ).select("table_name", "key", "p.column_name", "p.value", "p.problem")


# ---------------------------------------------------------------------------
# Loading


@dataclass
class StrictLoad:
    """Result of a strict load: the typed rows and the quarantined rows."""

    table: str
    checked: DataFrame
    typed: DataFrame
    rejected: DataFrame
    typed_path: str | None = None
    rejected_path: str | None = None


def _split_checked(checked: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    valid = checked.filter(F.size("problems") == 0).drop("problems")
    typed = parse_strict(valid, table)
    rejected = checked.filter(F.size("problems") > 0).select(F.lit(table).alias("table_name"), "*")
    return typed, rejected


def load_strict(raw_data: DataFrame, table: str, fail_fast: bool = False) -> StrictLoad:
    """Split distinct data rows into typed valid rows and rejected rows (lazy).

    ``rejected`` keeps the raw fields and a ``problems`` array naming every
    broken rule. With ``fail_fast`` any invalid row makes the job fail instead.
    """
    checked = with_problems(raw_data, table)
    if fail_fast:
        checked = fail_on_first_problem(checked, table)
    checked = distinct_rows(checked)
    typed, rejected = _split_checked(checked, table)
    return StrictLoad(table, checked, typed, rejected)


def write_strict(load: StrictLoad, output_dir: str) -> StrictLoad:
    """Write the checked rows under ``output_dir`` once: typed valid rows and raw invalid rows, in a folder each."""
    table, path = load.table, f"{output_dir}/{load.table}"
    valid = F.size("problems") == 0
    typed = F.struct(*[_parsed(table, c, strict=True).alias(c) for c in RAW_COLUMNS[table]])
    rejected = F.struct(F.lit(table).alias("table_name"), *RAW_COLUMNS[table], EXTRA_FIELDS, "problems")
    rows = load.checked.select(
        valid.alias("valid"), F.when(valid, typed).alias("typed"), F.when(~valid, rejected).alias("rejected")
    )
    rows.write.mode("errorifexists").partitionBy("valid").parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return StrictLoad(
        table,
        load.checked,
        written.filter("valid").select("typed.*"),
        written.filter("not valid").select("rejected.*"),
        f"{path}/valid=true",
        f"{path}/valid=false",
    )


def load_table_strict(
    spark: SparkSession,
    catalogue_dir: str,
    table: str,
    output_dir: str | None = None,
    fail_fast: bool = False,
) -> StrictLoad:
    """Strictly load one table of a catalogue folder and write typed and quarantine tables.

    ``output_dir`` defaults to a fresh folder under the session's shared
    checkpoint folder. The returned DataFrames read the written tables.
    """
    raw = read_table(spark, catalogue_dir, table)
    out = output_dir or new_run_dir(spark, "load")
    return write_strict(load_strict(raw, table, fail_fast=fail_fast), out)


def load_table_lenient(spark: SparkSession, catalogue_dir: str, table: str) -> DataFrame:
    """Leniently parsed table with one row per distinct data row."""
    raw = read_table(spark, catalogue_dir, table)
    return distinct_rows(parse_lenient(raw, table))


def load_files_by_header(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Leniently parsed rows of files that have the table's columns in any order, one row per distinct data row."""
    raw = read_tsv_by_header(spark, paths, RAW_COLUMNS[table])
    return distinct_rows(parse_lenient(drop_header_lines(raw, table), table))


# ---------------------------------------------------------------------------
# Load report over all four tables


@dataclass
class CatalogueLoad:
    """The four strictly loaded tables and a per-table count report."""

    tables: dict[str, StrictLoad]
    report: DataFrame


def load_all_strict(
    spark: SparkSession,
    catalogue_dir: str,
    output_dir: str | None = None,
    fail_fast: bool = False,
) -> CatalogueLoad:
    """Strictly load the four tables, write them and their quarantines, and count rows.

    The report has one row per table: ``rows_read`` (all rows, header lines and
    copies included), ``header_lines``, ``rows_loaded`` (distinct valid rows) and
    ``rows_rejected`` (distinct invalid rows). The written typed tables stay
    available in ``tables`` for the analyses that follow.
    """
    out = output_dir or new_run_dir(spark, "load")
    loads: dict[str, StrictLoad] = {}
    counts = ("rows_read", "header_lines", "rows_loaded", "rows_rejected")
    # A row of zeros for each table, so that empty ones are reported, too.
    parts = [spark.createDataFrame([(t, 0, 0, 0, 0) for t in TABLES], ["table_name", *counts])]
    for table in TABLES:
        key = KEY_COLUMN[table]
        raw = read_raw(spark, table_path(spark, catalogue_dir, table), table)
        data = drop_header_lines(raw, table)
        load = write_strict(load_strict(data, table, fail_fast=fail_fast), out)
        loads[table] = load
        zero = F.lit(0).cast("bigint")
        parts.append(
            raw.select(
                F.lit(table).alias("table_name"),
                F.lit(1).cast("bigint").alias("rows_read"),
                F.when(F.col(key) == F.lit(key), 1).otherwise(0).cast("bigint").alias("header_lines"),
                zero.alias("rows_loaded"),
                zero.alias("rows_rejected"),
            )
        )
        parts.append(
            load.typed.select(
                F.lit(table).alias("table_name"),
                zero.alias("rows_read"),
                zero.alias("header_lines"),
                F.lit(1).cast("bigint").alias("rows_loaded"),
                zero.alias("rows_rejected"),
            )
        )
        parts.append(
            load.rejected.select(
                F.lit(table).alias("table_name"),
                zero.alias("rows_read"),
                zero.alias("header_lines"),
                zero.alias("rows_loaded"),
                F.lit(1).cast("bigint").alias("rows_rejected"),
            )
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    report = union.groupBy("table_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    return CatalogueLoad(loads, report)


# ---------------------------------------------------------------------------
# Key uniqueness


def duplicate_keys(raw_data: DataFrame, table: str) -> DataFrame:
    """Keys occurring in two or more data rows, with ``copies`` and distinct ``versions``.

    Rows are counted by key and a digest of their content, then by key. Both counts are combined before
    they are shuffled, so a key that holds a third of the table costs a row for each version and task.
    """
    key = KEY_COLUMN[table]
    content = F.sha2(F.to_json(F.struct(*RAW_COLUMNS[table])), 256)
    versions = raw_data.groupBy(key, content.alias("content")).agg(F.count(F.lit(1)).alias("n"))
    copies = versions.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return copies.filter("copies >= 2").select(F.lit(table).alias("table_name"), F.col(key).alias("key"), "copies", "versions")
