"""Incremental ingest of newly delivered catalogue files.

Catalogue dumps arrive as tab-separated files dropped into a folder. This
module turns such a folder into a Structured Streaming source: each new file
is split into fields, copies of the header line are dropped, and the rows are
parsed leniently into the typed table, then appended to a Parquet table with
Spark's exactly-once file sink. The checkpoint location must be a shared
folder; a restarted query resumes from it after a failure.

Copies of rows are kept: the analyses remove them by key anyway, and keeping
every key in streaming state to remove them here would grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import RAW_COLUMNS
from marquee.sources.loaders import parse_lenient
from marquee.sources.raw import drop_header_lines
from marquee.sources.tsv import split_lines


def stream_table(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of leniently parsed rows from files arriving in ``source_dir``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = split_lines(reader.load(source_dir), RAW_COLUMNS[table])
    return parse_lenient(drop_header_lines(raw, table), table)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table: str,
    sink_dir: str,
    checkpoint_location: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start appending parsed rows of newly arrived files to the Parquet table at ``sink_dir``.

    ``available_now`` processes what is there and stops; otherwise the query
    checks for new files every ``processing_time``.
    """
    writer = (
        stream_table(spark, source_dir, table)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
