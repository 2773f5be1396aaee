"""Estimating the ratings of titles from their crew and facts.

People and genres have a rating history: the ratings of their titles, as differences from the mean. Histories
are combined with plain facts by a ridge regression, whose sums Spark adds up over all learned titles.

A title must not see its own rating in its people's history while the regression is learned. Learned titles are
therefore dealt to folds, and a title's history comes from the other folds only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import empty_if_null
from marquee.operators.dedupe import unique
from marquee.plans.catalogue import Catalogue
from marquee.sources.storage import materialize

FOLDS = 5
# A history counts as if so many titles of average rating were part of it, which keeps short ones modest.
WEIGHT_OF_MEAN = 3.0
# The fold of titles that nothing is learned from; their history comes from all folds.
NOT_LEARNED = -1
ROLES = ("directors", "writers", "genres", "kind")


def _history(titles: DataFrame, role: str) -> DataFrame:
    """Per title, the mean difference from the average rating that the entries of its list ``role`` have elsewhere.

    Ratings are added up by entry and fold before they are shuffled, so a person with a tenth of all titles
    costs a few rows for each task. The sums of all folds are kept in one row an entry.
    """
    entries = titles.select("tconst", "fold", "difference", F.explode(F.array_distinct(role)).alias("entry"))
    learned = entries.filter(F.col("fold") != NOT_LEARNED).groupBy("entry", "fold").agg(
        F.sum("difference").alias("sum"), F.count(F.lit(1)).alias("n")
    )
    by_fold = learned.groupBy("entry").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("fold", F.struct("sum", "n")))).alias("folds")
    )
    own = F.col("folds")[F.col("fold")]
    n = F.col("n") - F.coalesce(own["n"], F.lit(0))
    difference = (F.col("sum") - F.coalesce(own["sum"], F.lit(0.0))) / (n + WEIGHT_OF_MEAN)
    seen = entries.select("tconst", "fold", "entry").join(by_fold, "entry").filter(n > 0)
    return seen.groupBy("tconst").agg(F.avg(difference).alias(role), F.log1p(F.sum(n)).alias(f"{role}_known"))


def _facts(titles: DataFrame) -> list[Column]:
    """Numbers about a title that need no ratings; what is missing is 0 and has a column that says so."""
    year, minutes = F.col("startYear"), F.col("runtimeMinutes")
    return [
        F.coalesce((F.least(F.greatest(year, F.lit(1870)), F.lit(2040)) - 1970) / 50, F.lit(0.0)).alias("year"),
        year.isNull().cast("double").alias("no_year"),
        F.coalesce(F.log1p(F.greatest(minutes, F.lit(0))) - 4, F.lit(0.0)).alias("minutes"),
        minutes.isNull().cast("double").alias("no_minutes"),
        F.log1p(F.size(empty_if_null(F.col("directors"))) + F.size(empty_if_null(F.col("writers")))).alias("people"),
    ]


def predict_ratings(catalogue: Catalogue, holdout: Column | None = None, regularisation: float = 0.01) -> DataFrame:
    """Predicted ratings of all unrated titles, and of rated ones held out to show how good predictions are.

    ``holdout`` picks titles by their columns, by default those whose id ends in 0. Their ratings are used for the
    column ``actual`` alone. Predictions lie between the lowest and highest learned rating. Titles without a crew row, or whose
    people and genres have no history, are predicted from what is left. If nothing is rated but held-out titles,
    there is nothing to learn from and predictions are null.
    """
    unique_keys = catalogue.unique_keys
    holdout = F.col("tconst").endswith("0") if holdout is None else holdout
    facts = catalogue.title_basics.select("tconst", "titleType", "startYear", "runtimeMinutes", "genres")
    ratings = catalogue.title_ratings.filter(F.col("averageRating").isNotNull()).select("tconst", "averageRating")
    crew = catalogue.title_crew.select("tconst", "directors", "writers")
    titles = unique(facts, "tconst", unique_keys).join(unique(ratings, "tconst", unique_keys), "tconst", "left")
    titles = titles.join(unique(crew, "tconst", unique_keys), "tconst", "left")
    part = F.when(F.col("averageRating").isNull(), "unrated").when(holdout, "holdout").otherwise("learned")
    titles = materialize(titles.withColumn("part", part), "write")

    known = titles.filter("part = 'learned'")
    mean, lowest, highest = known.agg(*[f(F.col("averageRating").cast("double")) for f in (F.avg, F.min, F.max)]).first()
    if mean is None:
        return _result(titles.withColumn("prediction", F.lit(None).cast("double")), lowest, highest)
    learned = F.col("part") == "learned"
    titles = titles.select(
        "tconst",
        "part",
        "averageRating",
        F.when(learned, F.pmod(F.xxhash64("tconst"), F.lit(FOLDS))).otherwise(NOT_LEARNED).cast("int").alias("fold"),
        F.when(learned, F.col("averageRating").cast("double") - mean).alias("difference"),
        "directors",
        "writers",
        "genres",
        F.array(F.coalesce("titleType", F.lit(""))).alias("kind"),
        *_facts(titles),
    )
    described = titles.drop(*ROLES)
    for role in ROLES:
        described = described.join(_history(titles, role), "tconst", "left")
    inputs = [c for c in described.columns if c not in ("tconst", "part", "averageRating", "fold", "difference")]
    described = materialize(described.fillna(0.0, inputs), "write")
    return _result(_regression(described, inputs, regularisation), lowest, highest, mean)


def _regression(described: DataFrame, inputs: Sequence[str], regularisation: float) -> DataFrame:
    """``described`` with a prediction of ``difference``, fitted to the rows of the part learned from."""
    rows = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(described)
    ridge = LinearRegression(featuresCol="inputs", labelCol="difference", regParam=regularisation, solver="normal")
    return ridge.fit(rows.filter("part = 'learned'")).transform(rows)


def _result(rows: DataFrame, lowest: float | None, highest: float | None, mean: float = 0.0) -> DataFrame:
    predicted = F.least(F.greatest(F.col("prediction") + mean, F.lit(lowest)), F.lit(highest)).cast("double")
    return rows.filter("part != 'learned'").select(
        "tconst", "part", F.when(F.col("part") == "holdout", F.col("averageRating")).alias("actual"), predicted.alias("predicted")
    )
