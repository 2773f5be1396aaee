"""Genre analyses: growth between two periods and vote-weighted scores per decade.

Every function takes leniently parsed tables (see
``marquee.sources.loaders.parse_lenient``). Unless ``unique_keys`` says the
tables already hold one row per key, copies are removed after the row filters
and column pruning, so only the rows a question needs are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import is_non_empty
from marquee.functions.ratios import tenths
from marquee.functions.years import Period, decade, in_period
from marquee.operators.aggregates import approx_distinct, approx_quartiles, period_delta, summary_stats, weighted_mean
from marquee.operators.dedupe import unique
from marquee.operators.generators import explode_distinct
from marquee.operators.ranking import collect_ranked, number_rows, top_k, top_n_per_group, top_n_with_ties

# Defaults of the growth question: movies and TV series, 1990-2000 against 2010-2020.
GROWTH_TYPES = ("movie", "tvSeries")
GROWTH_BEFORE = (1990, 2000)
GROWTH_AFTER = (2010, 2020)

# Defaults of the decade question: start years 1900-2029, ten-year buckets,
# at least 5 rated titles per group, best 3 genres per decade.
DECADE_YEARS = (1900, 2029)
DECADE_WIDTH = 10
MIN_TITLES = 5
TOP_PER_DECADE = 3


# ---------------------------------------------------------------------------
# Growth between two periods


def _growth_titles(
    titles: DataFrame, title_types: Sequence[str], before: Period, after: Period, unique_keys: bool
) -> DataFrame:
    """Titles of the types with genres that start in either period."""
    year = F.col("startYear")
    kept = titles.filter(
        F.col("titleType").isin(list(title_types))
        & is_non_empty(F.col("genres"))
        & (in_period(year, before) | in_period(year, after))
    ).select("tconst", "titleType", "startYear", "genres")
    return unique(kept, "tconst", unique_keys, joined=False)


def genre_growth_all(
    titles: DataFrame,
    title_types: Sequence[str] = GROWTH_TYPES,
    before: Period = GROWTH_BEFORE,
    after: Period = GROWTH_AFTER,
    unique_keys: bool = False,
) -> DataFrame:
    """Per genre: titles in each period and growth = after - before.

    Titles of the listed types with a non-empty genre list and a start year in
    either period count once per distinct genre. Columns: genre, before, after,
    growth.
    """
    kept = _growth_titles(titles, title_types, before, after, unique_keys)
    per_genre = explode_distinct(kept, "genres", "genre", "startYear")
    return period_delta(per_genre, "genre", "startYear", before, after).select("genre", "before", "after", "growth")


def genre_growth_by_type(
    titles: DataFrame,
    title_types: Sequence[str] = GROWTH_TYPES,
    before: Period = GROWTH_BEFORE,
    after: Period = GROWTH_AFTER,
    unique_keys: bool = False,
) -> DataFrame:
    """:func:`genre_growth_all` for each title type by itself. Columns: titleType, genre, before, after, growth."""
    kept = _growth_titles(titles, title_types, before, after, unique_keys)
    per_genre = explode_distinct(kept, "genres", "genre", "titleType", "startYear")
    counts = period_delta(per_genre, ["titleType", "genre"], "startYear", before, after)
    return counts.select("titleType", "genre", "before", "after", "growth")


def genre_growth(
    titles: DataFrame,
    title_types: Sequence[str] = GROWTH_TYPES,
    before: Period = GROWTH_BEFORE,
    after: Period = GROWTH_AFTER,
    k: int = 5,
    unique_keys: bool = False,
) -> DataFrame:
    """The k genres that grew most, growth descending then genre ascending.

    Columns: rank, genre, growth.
    """
    growth = genre_growth_all(titles, title_types, before, after, unique_keys)
    ranked = top_k(growth, [F.desc("growth"), F.asc("genre")], k)
    return ranked.select("rank", "genre", "growth")


# ---------------------------------------------------------------------------
# Vote-weighted scores per decade


def rated_title_genres(
    titles: DataFrame,
    ratings: DataFrame,
    years: Period = DECADE_YEARS,
    width: int = DECADE_WIDTH,
    unique_keys: bool = False,
) -> DataFrame:
    """One row per (rated title, distinct genre) with its decade, rating and votes."""
    kept = titles.filter(in_period(F.col("startYear"), years) & is_non_empty(F.col("genres"))).select(
        "tconst", "startYear", "genres"
    )
    rated = ratings.filter(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()).select(
        "tconst", "averageRating", "numVotes"
    )
    joined = unique(kept, "tconst", unique_keys).join(unique(rated, "tconst", unique_keys), "tconst")
    return explode_distinct(
        joined,
        "genres",
        "genre",
        decade(F.col("startYear"), width).cast("int").alias("decade"),
        "averageRating",
        "numVotes",
    )


def genre_decade_scores(
    titles: DataFrame,
    ratings: DataFrame,
    years: Period = DECADE_YEARS,
    width: int = DECADE_WIDTH,
    unique_keys: bool = False,
) -> DataFrame:
    """Per (decade, genre): rated titles, total votes and vote-weighted mean rating.

    Columns: decade, genre, titles, total_votes, weighted_avg (null when the
    total of votes is 0).
    """
    rows = rated_title_genres(titles, ratings, years, width, unique_keys)
    scores = weighted_mean(rows, ["decade", "genre"], "averageRating", "numVotes")
    return scores.select("decade", "genre", "titles", "total_votes", "weighted_avg")


def genre_decade_scores_supported(
    titles: DataFrame,
    ratings: DataFrame,
    min_titles: int = MIN_TITLES,
    years: Period = DECADE_YEARS,
    width: int = DECADE_WIDTH,
    unique_keys: bool = False,
) -> DataFrame:
    """The decade-genre scores of groups with at least ``min_titles`` rated titles."""
    scores = genre_decade_scores(titles, ratings, years, width, unique_keys)
    return scores.filter(F.col("titles") >= min_titles)


def score_order() -> list:
    """Score descending (null scores last), then genre ascending."""
    return [F.desc_nulls_last("weighted_avg"), F.asc("genre")]


def top_genres_by_decade(
    titles: DataFrame,
    ratings: DataFrame,
    k: int = TOP_PER_DECADE,
    min_titles: int = MIN_TITLES,
    years: Period = DECADE_YEARS,
    width: int = DECADE_WIDTH,
    ties: str = "break",
    unique_keys: bool = False,
) -> DataFrame:
    """Best k genres of each decade by vote-weighted rating.

    ``ties="break"`` keeps exactly k rows per decade (genre ascending breaks
    ties); columns decade, rank, genre, weighted_avg. ``ties="keep"`` keeps every
    genre whose rank (1 + genres strictly ahead) is at most k; columns decade,
    genre, rank, weighted_avg.
    """
    supported = genre_decade_scores_supported(titles, ratings, min_titles, years, width, unique_keys)
    if ties == "break":
        best = top_n_per_group(supported, ["decade"], score_order(), k)
        return best.select("decade", "rank", "genre", "weighted_avg")
    if ties == "keep":
        best = top_n_with_ties(supported, ["decade"], [F.desc_nulls_last("weighted_avg")], k)
        return best.select("decade", "genre", "rank", "weighted_avg")
    raise ValueError(f"ties must be 'break' or 'keep', not {ties!r}")


def top_genres_by_decade_nested(
    titles: DataFrame,
    ratings: DataFrame,
    k: int = TOP_PER_DECADE,
    min_titles: int = MIN_TITLES,
    years: Period = DECADE_YEARS,
    width: int = DECADE_WIDTH,
    unique_keys: bool = False,
) -> DataFrame:
    """One row per decade with its best genres as an ordered list of (genre, weighted_avg)."""
    best = top_genres_by_decade(titles, ratings, k, min_titles, years, width, "break", unique_keys)
    return collect_ranked(best, ["decade"], "rank", ["genre", "weighted_avg"], "genres")


def sort_genre_scores(
    titles: DataFrame,
    ratings: DataFrame,
    min_titles: int = MIN_TITLES,
    years: Period = DECADE_YEARS,
    width: int = DECADE_WIDTH,
    unique_keys: bool = False,
) -> DataFrame:
    """Supported decade-genre scores numbered in the order decade ascending, score descending.

    The result has at most one row per (decade, genre), so the numbering pass
    works on a small, bounded table.
    """
    supported = genre_decade_scores_supported(titles, ratings, min_titles, years, width, unique_keys)
    ordered = number_rows(supported, [F.asc("decade"), *score_order()])
    return ordered.select("position", "decade", "genre", "weighted_avg")


# ---------------------------------------------------------------------------
# Genre statistics


def title_genres(titles: DataFrame, unique_keys: bool = False) -> DataFrame:
    """One row per distinct genre token of each title."""
    kept = titles.filter(F.col("genres").isNotNull()).select("tconst", "genres")
    return explode_distinct(unique(kept, "tconst", unique_keys, joined=False), "genres", "genre", "tconst")


def rating_stats_by_genre(titles: DataFrame, ratings: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Per genre: rated titles, mean, median and both standard deviations of the rating."""
    kept = unique(titles.filter(F.col("genres").isNotNull()).select("tconst", "genres"), "tconst", unique_keys)
    rated = unique(
        ratings.filter(F.col("averageRating").isNotNull()).select("tconst", "averageRating"), "tconst", unique_keys
    )
    rows = explode_distinct(kept.join(rated, "tconst"), "genres", "genre", "averageRating")
    stats = summary_stats(rows, ["genre"], tenths(F.col("averageRating")), scale=10)
    return stats.select("genre", "titles", "mean", "median", "stddev_pop", "stddev_samp")


def approx_genre_title_counts(titles: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per genre, an estimate of the distinct titles carrying it (copies need no removal)."""
    kept = titles.filter(F.col("genres").isNotNull()).select("tconst", "genres")
    rows = explode_distinct(kept, "genres", "genre", "tconst")
    return approx_distinct(rows, ["genre"], "tconst", lg_size, as_name="titles")


def rating_quantiles_by_decade(
    titles: DataFrame,
    ratings: DataFrame,
    width: int = DECADE_WIDTH,
    accuracy: int = 10000,
    unique_keys: bool = False,
) -> DataFrame:
    """Per start decade: exact count and approximate quartiles of the rating of rated titles."""
    kept = unique(titles.filter(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst", unique_keys)
    rated = unique(
        ratings.filter(F.col("averageRating").isNotNull()).select("tconst", "averageRating"), "tconst", unique_keys
    )
    rows = kept.join(rated, "tconst").select(
        decade(F.col("startYear"), width).cast("int").alias("decade"), "averageRating"
    )
    return approx_quartiles(rows, ["decade"], "averageRating", accuracy)


def top_titles_by_genre(
    titles: DataFrame, ratings: DataFrame, min_votes: int = 10_000, k: int = 10, unique_keys: bool = False
) -> DataFrame:
    """The k best-rated titles of each genre among titles with at least ``min_votes`` votes.

    Order: averageRating and numVotes descending, tconst ascending. A title stands under each of its
    genres. Columns: genre, rank, tconst, primaryTitle, averageRating, numVotes.
    """
    kept = titles.filter(is_non_empty(F.col("genres"))).select("tconst", "primaryTitle", "genres")
    rated = ratings.filter(F.col("averageRating").isNotNull() & (F.col("numVotes") >= min_votes))
    rated = rated.select("tconst", "averageRating", "numVotes")
    joined = unique(kept, "tconst", unique_keys).join(unique(rated, "tconst", unique_keys), "tconst")
    rows = explode_distinct(joined, "genres", "genre", "tconst", "primaryTitle", "averageRating", "numVotes")
    best = top_n_per_group(rows, ["genre"], [F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst")], k)
    return best.select("genre", "rank", "tconst", "primaryTitle", "averageRating", "numVotes")
