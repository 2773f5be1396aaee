"""Bringing a stored catalogue up to date with a complete new delivery."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import text_field
from marquee.operators.dedupe import distinct_by_key
from marquee.schemas import KEY_COLUMN, RAW_COLUMNS, TABLES
from marquee.sources.raw import read_table
from marquee.sources.storage import materialize, new_run_dir


@dataclass
class Refresh:
    """The refreshed catalogue's folder, the folder with the history of its old records, and the report of changes."""

    catalogue_dir: str
    history_dir: str
    changes: DataFrame


def match_records(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """(key, old, new) for each record of ``table``, with null for a side that lacks it.

    Both sides are shuffled by key once, which removes copies and joins them.
    """

    def records(rows: DataFrame, side: str) -> DataFrame:
        return distinct_by_key(rows.select(F.col(KEY_COLUMN[table]).alias("key"), F.struct(*RAW_COLUMNS[table]).alias(side)), "key")

    return records(old, "old").join(records(new, "new"), "key", "full")


def differences(both: DataFrame, table: str) -> DataFrame:
    """Matched records of ``table`` that differ: table_name, key, change, changed_columns and the ``old`` record.

    Fields are compared as exact text, but null, empty and the null marker are the same.
    """

    def differs(column: str) -> Column:
        return ~text_field(F.col("old")[column]).eqNullSafe(text_field(F.col("new")[column]))

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in RAW_COLUMNS[table][1:]]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    found = both.select(F.lit(table).alias("table_name"), "key", change.alias("change"), changed.alias("columns"), "old").filter("change is not null")
    return found.select(
        "table_name", "key", "change", F.when(F.col("change") == "changed", F.col("columns")).alias("changed_columns"), "old"
    )


def refresh_catalogue(spark: SparkSession, stored_dir: str, delivery_dir: str, output_dir: str | None = None) -> Refresh:
    """Write the catalogue as it is after the delivery in ``delivery_dir``, and report what changed.

    The stored catalogue stays as it is. ``output_dir``, by default a fresh folder in the session's shared folder, gets the
    four refreshed tables, to be read like any catalogue and refreshed again, and under ``history`` the old form of each
    record that was changed or removed. ``changes`` has one row for each record that differs.
    """
    out = output_dir or new_run_dir(spark, "catalogue")
    parts = []
    for table in TABLES:
        # Kept until both the refreshed table and the history are written from it.
        both = materialize(match_records(read_table(spark, stored_dir, table), read_table(spark, delivery_dir, table), table))
        both.filter("new is not null").select("new.*").write.mode("errorifexists").parquet(f"{out}/{table}.parquet")
        found = differences(both, table)
        found.write.mode("errorifexists").parquet(f"{out}/history/{table}")
        both.unpersist()
        parts.append(spark.read.schema(found.schema).parquet(f"{out}/history/{table}").drop("old"))
    return Refresh(out, f"{out}/history", reduce(DataFrame.unionByName, parts))
