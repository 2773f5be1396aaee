"""The application's full run: the four headline questions in one result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.catalogue import Catalogue
from marquee.plans.crew import prolific_crew, top_directors
from marquee.plans.genres import genre_growth, top_genres_by_decade

REPORT_COLUMNS = ("question", "decade", "rank", "item", "label", "value")


def _shape(df: DataFrame, question: str, decade, item: str, label, value: str) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        (decade if decade is not None else F.lit(None)).cast("int").alias("decade"),
        F.col("rank").cast("int").alias("rank"),
        F.col(item).alias("item"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def catalogue_report(catalogue: Catalogue) -> DataFrame:
    """Union of genre growth, top genres by decade, top directors and prolific crew.

    Columns: question (the analysis name), decade (top genres only), rank,
    item (genre or person id), label (person name), value (the analysis's score
    as a double). Load the catalogue with :meth:`Catalogue.load_once` so each
    table is read once for all four questions.
    """
    u = catalogue.unique_keys
    t, r, c, n = catalogue.title_basics, catalogue.title_ratings, catalogue.title_crew, catalogue.name_basics
    parts = [
        _shape(genre_growth(t, unique_keys=u), "genre_growth", None, "genre", None, "growth"),
        _shape(
            top_genres_by_decade(t, r, unique_keys=u),
            "top_genres_by_decade",
            F.col("decade"),
            "genre",
            None,
            "weighted_avg",
        ),
        _shape(top_directors(n, r, c, unique_keys=u), "top_directors", None, "nconst", F.col("name"), "avg_rating"),
        _shape(prolific_crew(t, n, c, unique_keys=u), "prolific_crew", None, "nconst", F.col("name"), "contributions"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
