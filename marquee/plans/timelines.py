"""Runs of years: people's longest streaks of new titles, and how many series are on air at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.dedupe import distinct_rows, unique
from marquee.operators.joins import attach_names
from marquee.plans.crew import crew_member_pairs


def career_streaks(titles: DataFrame, crew: DataFrame, names: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Each person's longest run of consecutive years with a new title; the earliest of several that are equally long.

    Titles are counted by person and year before they are put in order, so a person behind a large part of all
    titles has one row for each year there.
    """
    years = unique(titles.filter(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst", unique_keys)
    made = crew_member_pairs(crew, unique_keys).join(years, "tconst")
    active = made.groupBy("nconst", "startYear").agg(F.count(F.lit(1)).alias("titles"))
    # Within a run of consecutive years, the year and its number in the person's list grow together.
    in_order = Window.partitionBy("nconst").orderBy("startYear")
    runs = active.withColumn("run", F.col("startYear") - F.row_number().over(in_order)).groupBy("nconst", "run")
    streaks = runs.agg(
        F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"), F.sum("titles").alias("titles")
    ).withColumn("years", F.col("last_year") - F.col("first_year") + 1)
    order = F.struct(F.col("years"), -F.col("first_year"))
    longest = streaks.groupBy("nconst").agg(F.max_by(F.struct("first_year", "last_year", "years", "titles"), order).alias("longest"))
    return attach_names(longest.select("nconst", "longest.*"), names).select(
        "nconst", "name", "first_year", "last_year", "years", "titles"
    )


def series_on_air(titles: DataFrame, title_type: str = "tvSeries", unique_keys: bool = False) -> DataFrame:
    """Per genre, the largest number of series on air in one year, and the first year with that number.

    A series begins in its start year and ends after its end year, or never without one. Beginnings and ends are
    added up by genre and year, and their running sum is the number on air.
    """
    series = titles.filter((F.col("titleType") == title_type) & F.col("startYear").isNotNull()).select(
        "tconst", "startYear", "endYear", F.array_distinct("genres").alias("genres")
    )
    series = unique(series, "tconst", unique_keys, joined=False).filter("endYear is null or endYear >= startYear")
    begins = F.struct(F.col("startYear").alias("year"), F.lit(1).alias("change"))
    ends = F.when(F.col("endYear").isNotNull(), F.struct((F.col("endYear") + 1).alias("year"), F.lit(-1).alias("change")))
    events = series.select(F.explode("genres").alias("genre"), F.array_compact(F.array(begins, ends)).alias("events"))
    changes = events.select("genre", F.inline("events")).groupBy("genre", "year").agg(F.sum("change").alias("change"))
    on_air = changes.withColumn("series", F.sum("change").over(Window.partitionBy("genre").orderBy("year")))
    peak = on_air.groupBy("genre").agg(F.max_by(F.struct("series", "year"), F.struct("series", -F.col("year"))).alias("peak"))
    return peak.select("genre", "peak.series", F.col("peak.year").alias("peak_year"))
