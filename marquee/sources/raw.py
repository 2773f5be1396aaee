"""Reading raw catalogue tables as text.

A catalogue folder holds the four tables either as Parquet with all-text
columns (``title_basics.parquet`` ...) or as the published tab-separated files
(``title.basics.tsv`` or ``title.basics.tsv.gz``). Both are read with an
explicit all-text schema; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import is_header
from marquee.schemas import KEY_COLUMN, RAW_COLUMNS, TSV_FILE_NAMES, raw_schema
from marquee.sources.tsv import EXTRA_FIELDS, read_tsv_fields


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def table_path(spark: SparkSession, catalogue_dir: str, table: str) -> str:
    """Location of a table in a catalogue folder: Parquet first, then TSV, then gzipped TSV."""
    base = catalogue_dir.rstrip("/")
    candidates = [
        f"{base}/{table}.parquet",
        f"{base}/{TSV_FILE_NAMES[table]}",
        f"{base}/{TSV_FILE_NAMES[table]}.gz",
    ]
    for path in candidates:
        if _exists(spark, path):
            return path
    raise FileNotFoundError(f"no {table} table in {catalogue_dir}")


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All-text rows of a table file, header lines and copies included, with what a line has too many in ``extra_fields``."""
    name = os.path.basename(path.rstrip("/"))
    if ".tsv" in name or ".txt" in name:
        return read_tsv_fields(spark, path, RAW_COLUMNS[table])
    return spark.read.schema(raw_schema(table)).parquet(path).withColumn(EXTRA_FIELDS, F.lit(None).cast("string"))


def drop_header_lines(raw: DataFrame, table: str) -> DataFrame:
    """Remove copies of the header line, recognised by the key column holding its own name."""
    key = KEY_COLUMN[table]
    return raw.filter(~is_header(F.col(key), key))


def read_table(spark: SparkSession, catalogue_dir: str, table: str) -> DataFrame:
    """Data rows of a table in a catalogue folder, as text; copies are still present."""
    return drop_header_lines(read_raw(spark, table_path(spark, catalogue_dir, table), table), table)
