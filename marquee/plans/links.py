"""Links between the catalogue's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.dedupe import distinct_rows
from marquee.plans.catalogue import Catalogue
from marquee.schemas import NAME_BASICS, TITLE_CREW, TITLE_RATINGS


def find_dangling_ids(catalogue: Catalogue) -> DataFrame:
    """Ids that a table mentions although the table describing them has no such row.

    ``mentions`` counts the distinct rows that mention an id in a column. Mentions are counted before they
    are joined, so an id that a tenth of the table mentions is one row there.
    """
    titles = catalogue.title_basics.select(F.col("tconst").alias("id"))
    people = catalogue.name_basics.select(F.col("nconst").alias("id"))
    ratings, crew, names = catalogue.title_ratings, catalogue.title_crew, catalogue.name_basics
    mentions = [
        (TITLE_RATINGS, "tconst", ratings, F.array("tconst"), titles),
        (TITLE_CREW, "tconst", crew, F.array("tconst"), titles),
        (TITLE_CREW, "directors", crew, F.col("directors"), people),
        (TITLE_CREW, "writers", crew, F.col("writers"), people),
        (NAME_BASICS, "knownForTitles", names, F.col("knownForTitles"), titles),
    ]
    found = []
    for table, column, rows, ids, described in mentions:
        key = rows.columns[0]
        listed = distinct_rows(rows.select(F.col(key).alias("row"), ids.alias("ids")))
        counts = listed.select(F.explode(F.array_distinct("ids")).alias("id")).groupBy("id").agg(F.count("*").alias("mentions"))
        missing = counts.join(described, "id", "left_anti")
        found.append(missing.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "id", "mentions"))
    return reduce(DataFrame.unionByName, found)
