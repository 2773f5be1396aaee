"""Crew analyses: credits, top-rated directors and prolific directors and writers.

The crew table is the largest and the most skewed (one person directs about a
tenth of all titles). Grouping by person therefore always goes through
map-side partial aggregation, joins are on the title id (which has no hot
values), and names are attached only after aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import union_lists
from marquee.functions.years import Period, in_any_period, period_label, period_labels
from marquee.operators.aggregates import count_by_key, mean_by_key
from marquee.operators.dedupe import distinct_by_key, distinct_rows, unique
from marquee.operators.generators import explode_list, explode_with_position
from marquee.operators.joins import BROADCAST_ROW_LIMIT, join_names, row_count_at_most
from marquee.operators.ranking import top_k
from marquee.plans.titles import MIN_VOTES, RATING_ABOVE, WINDOWS, qualifying_ratings
from marquee.sources.storage import materialize

# Defaults of the director question: at least 3 qualifying credits, best 10.
MIN_CREDITS = 3
TOP_PEOPLE = 10


# ---------------------------------------------------------------------------
# Credits


def _credits(crew: DataFrame, role: str, unique_keys: bool) -> DataFrame:
    rows = unique(crew.filter(F.col(role).isNotNull()).select("tconst", role), "tconst", unique_keys, joined=False)
    return explode_with_position(rows, role, "nconst", "tconst")


def director_credits(crew: DataFrame, unique_keys: bool = False) -> DataFrame:
    """One row per director entry: tconst, 1-based position, nconst; repeats kept."""
    return _credits(crew, "directors", unique_keys)


def writer_credits(crew: DataFrame, unique_keys: bool = False) -> DataFrame:
    """One row per writer entry: tconst, 1-based position, nconst; repeats kept."""
    return _credits(crew, "writers", unique_keys)


def filter_credited_titles(crew: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Crew rows naming at least one director or writer."""
    kept = crew.filter(F.col("directors").isNotNull() | F.col("writers").isNotNull()).select(
        "tconst", "directors", "writers"
    )
    return unique(kept, "tconst", unique_keys, joined=False)


def title_crew_members(crew: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Per title, the distinct union of directors and writers in order of first appearance."""
    rows = unique(crew.select("tconst", "directors", "writers"), "tconst", unique_keys, joined=False)
    return rows.select("tconst", union_lists(F.col("directors"), F.col("writers")).alias("members"))


def crew_member_pairs(crew: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Distinct (tconst, nconst) pairs of people directing or writing a title.

    Repeats are removed inside each row, so the only shuffle is the one that
    removes copies of crew rows.
    """
    return explode_list(title_crew_members(crew, unique_keys), "members", "nconst", "tconst")


def director_credit_counts(crew: DataFrame, names: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Director entries per named person (repeats on a title count each time)."""
    counts = count_by_key(director_credits(crew, unique_keys), "nconst", as_name="credits")
    return join_names(counts, names).select("nconst", "name", "credits")


# ---------------------------------------------------------------------------
# Directors of highly rated titles


def qualifying_director_credits(
    crew: DataFrame,
    ratings: DataFrame,
    min_votes: int = MIN_VOTES,
    rating_above: float = RATING_ABOVE,
    unique_keys: bool = False,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Director entries of qualifying titles with the title's rating and votes.

    Qualifying ratings are few, so when their count is proven below
    ``max_broadcast_rows`` they are broadcast and the crew table is joined
    where it lies; copies are then removed from the small joined result only.
    Otherwise both sides are de-duplicated on the title id and joined by a
    shuffle that the de-duplication already performed.
    """
    qualifying = qualifying_ratings(ratings, min_votes, rating_above)
    directed = crew.filter(F.col("directors").isNotNull()).select("tconst", "directors")
    if unique_keys:
        joined = directed.join(qualifying, "tconst")
    elif row_count_at_most(qualifying, max_broadcast_rows):
        joined = directed.join(F.broadcast(distinct_rows(qualifying)), "tconst")
        joined = distinct_rows(joined)
    else:
        joined = distinct_by_key(directed, "tconst").join(distinct_by_key(qualifying, "tconst"), "tconst")
    exploded = joined.select(
        "tconst", "averageRating", "numVotes", F.posexplode("directors").alias("pos", "nconst")
    )
    return exploded.select(
        "tconst", (F.col("pos") + 1).cast("int").alias("position"), "nconst", "averageRating", "numVotes"
    )


def director_rating_stats(
    crew: DataFrame,
    ratings: DataFrame,
    min_votes: int = MIN_VOTES,
    rating_above: float = RATING_ABOVE,
    unique_keys: bool = False,
) -> DataFrame:
    """Per director: qualifying credits and the unweighted mean rating over them."""
    credits = qualifying_director_credits(crew, ratings, min_votes, rating_above, unique_keys)
    return mean_by_key(credits, ["nconst"], "averageRating").select("nconst", "credits", "avg_rating")


def top_directors(
    names: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    min_votes: int = MIN_VOTES,
    rating_above: float = RATING_ABOVE,
    min_titles: int = MIN_CREDITS,
    k: int = TOP_PEOPLE,
    unique_keys: bool = False,
) -> DataFrame:
    """The k named directors with the best mean rating over at least ``min_titles`` qualifying credits.

    Order: avg_rating descending, name ascending, nconst ascending. People
    without a name drop out before the cut. Columns: rank, nconst, name, avg_rating.
    """
    stats = director_rating_stats(crew, ratings, min_votes, rating_above, unique_keys)
    supported = materialize(stats.filter(F.col("credits") >= min_titles), "write")
    if row_count_at_most(supported, BROADCAST_ROW_LIMIT):
        supported = F.broadcast(supported)
    named = join_names(supported, names)
    ranked = top_k(named, [F.desc("avg_rating"), F.asc("name"), F.asc("nconst")], k)
    return ranked.select("rank", "nconst", "name", "avg_rating")


# ---------------------------------------------------------------------------
# Prolific directors and writers


def window_crew(
    crew: DataFrame, titles: DataFrame, periods: Sequence[Period] = WINDOWS, unique_keys: bool = False
) -> DataFrame:
    """Crew rows of titles starting in any of the periods; crew without a title drops out.

    A semi join never multiplies rows, so copies on the titles side need no
    removal; crew copies are removed by a shuffle on the title id that the
    join then reuses.
    """
    keys = titles.filter(in_any_period(F.col("startYear"), periods)).select("tconst")
    rows = unique(crew.select("tconst", "directors", "writers"), "tconst", unique_keys)
    return rows.join(keys, "tconst", "left_semi")


def crew_contributions(
    crew: DataFrame, titles: DataFrame, periods: Sequence[Period] = WINDOWS, unique_keys: bool = False
) -> DataFrame:
    """Per person, the number of distinct titles directed or written within the periods."""
    credited = crew.filter(F.col("directors").isNotNull() | F.col("writers").isNotNull())
    members = window_crew(credited, titles, periods, unique_keys).select(
        "tconst", union_lists(F.col("directors"), F.col("writers")).alias("members")
    )
    return count_by_key(explode_list(members, "members", "nconst"), "nconst", as_name="contributions")


def prolific_crew(
    titles: DataFrame,
    names: DataFrame,
    crew: DataFrame,
    periods: Sequence[Period] = WINDOWS,
    k: int = TOP_PEOPLE,
    unique_keys: bool = False,
) -> DataFrame:
    """The k named people with the most distinct titles directed or written in the periods.

    Order: contributions descending, name ascending, nconst ascending.
    Columns: rank, nconst, name, contributions.
    """
    counts = crew_contributions(crew, titles, periods, unique_keys)
    named = join_names(counts, names)
    ranked = top_k(named, [F.desc("contributions"), F.asc("name"), F.asc("nconst")], k)
    return ranked.select("rank", "nconst", "name", "contributions")


def approx_contributors_by_window(
    crew: DataFrame,
    titles: DataFrame,
    periods: Sequence[Period] = WINDOWS,
    lg_size: int = 14,
    unique_keys: bool = False,
) -> DataFrame:
    """Per period: exact number of titles with a crew row and an estimate of distinct people.

    Distinct people are estimated with HyperLogLog sketches merged across
    partitions; a title in two overlapping periods counts in both. Every period
    gets a row, with zeros when it has no titles.
    """
    spark: SparkSession = titles.sparkSession
    labelled = titles.select("tconst", period_labels(F.col("startYear"), periods).alias("periods")).filter(
        F.size("periods") > 0
    )
    labelled = unique(labelled, "tconst", unique_keys)
    rows = unique(crew.select("tconst", "directors", "writers"), "tconst", unique_keys)
    joined = labelled.join(rows, "tconst").select(
        F.explode("periods").alias("period"), union_lists(F.col("directors"), F.col("writers")).alias("members")
    )
    people = joined.select("period", F.posexplode_outer("members").alias("pos", "nconst"))
    stats = people.groupBy("period").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("titles"),
        F.hll_sketch_estimate(F.hll_sketch_agg("nconst", F.lit(lg_size))).alias("people"),
    )
    labels = spark.createDataFrame([(period_label(p),) for p in periods], "period string").distinct()
    return (
        labels.join(stats, "period", "left")
        .select(
            "period",
            F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles"),
            F.coalesce(F.col("people"), F.lit(0)).cast("bigint").alias("people"),
        )
    )
