"""The four catalogue tables, loaded once for several analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.dedupe import distinct_by_key
from marquee.schemas import KEY_COLUMN, NAME_BASICS, TITLE_BASICS, TITLE_CREW, TITLE_RATINGS
from marquee.sources.loaders import load_all_strict, parse_lenient
from marquee.sources.raw import read_table
from marquee.sources.storage import materialize

# Columns the four headline questions read from each table.
QUESTION_COLUMNS = {
    TITLE_BASICS: ("tconst", "titleType", "startYear", "genres"),
    TITLE_RATINGS: ("tconst", "averageRating", "numVotes"),
    TITLE_CREW: ("tconst", "directors", "writers"),
    NAME_BASICS: ("nconst", "primaryName"),
}


@dataclass
class Catalogue:
    """Typed catalogue tables.

    ``unique_keys`` is true when each table already holds one row per key, so
    analyses can skip removing copies.
    """

    title_basics: DataFrame
    title_ratings: DataFrame
    title_crew: DataFrame
    name_basics: DataFrame
    unique_keys: bool = False

    @classmethod
    def lenient(cls, spark: SparkSession, catalogue_dir: str) -> Catalogue:
        """Leniently parsed tables, each read lazily on first use; copies still present."""
        return LazyCatalogue(spark, catalogue_dir)

    @classmethod
    def load_once(
        cls,
        spark: SparkSession,
        catalogue_dir: str,
        mode: str = "lenient",
        columns: dict[str, tuple[str, ...]] | None = None,
        how: str = "write",
    ) -> Catalogue:
        """Load each table once, keep only ``columns``, remove copies and keep the result for reuse.

        ``mode="lenient"`` parses leniently and materializes the pruned,
        de-duplicated tables (``how``: write, persist or checkpoint). ``mode="strict"``
        runs the strict loaders, which write typed and quarantine tables under
        the shared checkpoint folder; the analyses then read the typed tables.
        """
        columns = columns or QUESTION_COLUMNS
        if mode == "lenient":
            tables = {}
            for table, cols in columns.items():
                parsed = parse_lenient(read_table(spark, catalogue_dir, table), table).select(*cols)
                tables[table] = materialize(distinct_by_key(parsed, KEY_COLUMN[table]), how)
        elif mode == "strict":
            load = load_all_strict(spark, catalogue_dir)
            tables = {t: load.tables[t].typed.select(*cols) for t, cols in columns.items()}
        else:
            raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
        return cls(
            tables[TITLE_BASICS], tables[TITLE_RATINGS], tables[TITLE_CREW], tables[NAME_BASICS], unique_keys=True
        )

    def release(self) -> None:
        """Drop the copies that :meth:`load_once` cached with ``how="persist"``."""
        for df in (self.title_basics, self.title_ratings, self.title_crew, self.name_basics):
            df.unpersist()


class LazyCatalogue(Catalogue):
    """A lenient catalogue that opens a table only when an analysis asks for it."""

    def __init__(self, spark: SparkSession, catalogue_dir: str):
        self._spark = spark
        self._dir = catalogue_dir
        self._tables: dict[str, DataFrame] = {}
        self.unique_keys = False

    def _get(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = parse_lenient(read_table(self._spark, self._dir, table), table)
        return self._tables[table]

    title_basics = property(lambda self: self._get(TITLE_BASICS))
    title_ratings = property(lambda self: self._get(TITLE_RATINGS))
    title_crew = property(lambda self: self._get(TITLE_CREW))
    name_basics = property(lambda self: self._get(NAME_BASICS))
