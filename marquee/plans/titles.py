"""Title filters, rated titles and per-type or per-year counts.

Functions take leniently parsed tables; copies are removed after filtering
unless ``unique_keys`` says there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.years import Period, decade, in_any_period, in_period
from marquee.operators.aggregates import count_by_key, summary_stats
from marquee.operators.dedupe import unique
from marquee.operators.filters import filter_thresholds

# Default windows of the crew questions.
WINDOWS = ((1995, 2000), (2005, 2010), (2015, 2020))
# Default thresholds of a qualifying rating: at least 10,000 votes and above 8.5.
MIN_VOTES = 10000
RATING_ABOVE = 8.5


def filter_title_types(
    titles: DataFrame, title_types: Sequence[str] = ("movie", "tvSeries"), unique_keys: bool = False
) -> DataFrame:
    """Titles whose type equals one of ``title_types`` exactly."""
    kept = titles.filter(F.col("titleType").isin(list(title_types))).select("tconst", "titleType")
    return unique(kept, "tconst", unique_keys, joined=False)


def filter_titles_with_genres(titles: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Titles with a genres value, and the parsed genre list."""
    kept = titles.filter(F.col("genres").isNotNull()).select("tconst", "genres")
    return unique(kept, "tconst", unique_keys, joined=False)


def filter_year_range(titles: DataFrame, lo: int = 1900, hi: int = 2029, unique_keys: bool = False) -> DataFrame:
    """Titles with ``lo <= startYear <= hi``."""
    kept = titles.filter(in_period(F.col("startYear"), (lo, hi))).select("tconst", "startYear")
    return unique(kept, "tconst", unique_keys, joined=False)


def filter_year_windows(
    titles: DataFrame, periods: Sequence[Period] = WINDOWS, unique_keys: bool = False
) -> DataFrame:
    """Titles whose start year lies in at least one of the inclusive periods."""
    kept = titles.filter(in_any_period(F.col("startYear"), periods)).select("tconst", "startYear")
    return unique(kept, "tconst", unique_keys, joined=False)


def qualifying_ratings(ratings: DataFrame, min_votes: int = MIN_VOTES, rating_above: float = RATING_ABOVE) -> DataFrame:
    """Ratings rows passing the thresholds; copies are not removed here."""
    return filter_thresholds(ratings, min_votes=min_votes, rating_above=rating_above).select(
        "tconst", "averageRating", "numVotes"
    )


def filter_qualifying_ratings(
    ratings: DataFrame, min_votes: int = MIN_VOTES, rating_above: float = RATING_ABOVE, unique_keys: bool = False
) -> DataFrame:
    """Ratings with ``numVotes >= min_votes`` and ``averageRating > rating_above``."""
    return unique(qualifying_ratings(ratings, min_votes, rating_above), "tconst", unique_keys, joined=False)


def rated_titles(titles: DataFrame, ratings: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Titles present in both tables with their rating; columns tconst, titleType, startYear, averageRating, numVotes."""
    t = unique(titles.select("tconst", "titleType", "startYear"), "tconst", unique_keys)
    r = unique(ratings.select("tconst", "averageRating", "numVotes"), "tconst", unique_keys)
    return t.join(r, "tconst").select("tconst", "titleType", "startYear", "averageRating", "numVotes")


def titles_by_decade(titles: DataFrame, width: int = 10, unique_keys: bool = False) -> DataFrame:
    """Number of titles per start decade; titles without a start year are left out."""
    kept = unique(
        titles.filter(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst", unique_keys, joined=False
    )
    rows = kept.select(decade(F.col("startYear"), width).cast("int").alias("decade"))
    return count_by_key(rows, "decade", as_name="titles")


def titles_by_type_and_year(titles: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Number of titles per (titleType, startYear); a missing type or year is its own group."""
    kept = unique(titles.select("tconst", "titleType", "startYear"), "tconst", unique_keys, joined=False)
    return count_by_key(kept, "titleType", "startYear", as_name="titles")


def runtime_stats_by_type(titles: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Per title type: count, mean, median and both standard deviations of the runtime."""
    kept = titles.filter(F.col("runtimeMinutes").isNotNull() & F.col("titleType").isNotNull()).select(
        "tconst", "titleType", "runtimeMinutes"
    )
    stats = summary_stats(unique(kept, "tconst", unique_keys, joined=False), ["titleType"], F.col("runtimeMinutes"), scale=1)
    return stats.select("titleType", "titles", "mean", "median", "stddev_pop", "stddev_samp")
