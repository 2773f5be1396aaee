"""Streaming ingest gives the same typed rows as a batch lenient load of the same files."""

from marquee.schemas import TITLE_RATINGS
from marquee.sources.loaders import parse_lenient
from marquee.sources.raw import drop_header_lines, read_raw
from marquee.streaming.ingest import start_ingest

# Invented deliveries: a header line in each, a repeated row, odd ratings and a short line.
FIRST = ["tconst\taverageRating\tnumVotes", "tt1\t7.3\t120", "tt2\t8.55\t10", "tt3\tnan\t5"]
SECOND = ["tconst\taverageRating\tnumVotes", "tt1\t7.3\t120", "tt4\t\\N\t7", "tt5\t6.0"]


def test_stream_matches_batch(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    (source / "part1.tsv").write_text("\n".join(FIRST) + "\n", encoding="utf-8")
    (source / "part2.tsv").write_text("\n".join(SECOND) + "\n", encoding="utf-8")
    query = start_ingest(
        spark, str(source), TITLE_RATINGS, str(tmp_path / "table"), str(tmp_path / "checkpoint"), available_now=True
    )
    query.awaitTermination(120)
    streamed = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "table")).collect())
    raw = read_raw(spark, str(source / "*.tsv"), TITLE_RATINGS)
    batch = sorted(tuple(r) for r in parse_lenient(drop_header_lines(raw, TITLE_RATINGS), TITLE_RATINGS).collect())
    assert streamed == batch
    assert len(streamed) == 6
