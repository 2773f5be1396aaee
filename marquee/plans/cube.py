"""The catalogue summed up by title type, decade and genre at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import empty_if_null
from marquee.functions.ratios import exact_ratio, tenths, weighted_sum
from marquee.functions.years import decade
from marquee.operators.dedupe import unique


def catalogue_cube(titles: DataFrame, ratings: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Titles, rated titles, votes and weighted rating for every choice of type, decade and genre, with all subtotals.

    ``by_type``, ``by_decade`` and ``by_genre`` say what a row is split by. Null stands for a missing value in a column that
    is split by, and for all values in the others. A title with several genres counts once where rows aren't split by genre, so
    it has one more row for those. The finest groups are added up first, and subtotals are made from their few rows.
    """
    titles = titles.select("tconst", "titleType", decade(F.col("startYear")).alias("decade"), F.array_distinct("genres").alias("genres"))
    rated = ratings.filter(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    joined = unique(titles, "tconst", unique_keys).join(
        unique(rated.select("tconst", "averageRating", "numVotes"), "tconst", unique_keys), "tconst", "left"
    )
    genres = empty_if_null(F.col("genres"))
    genres = F.when(F.size(genres) == 0, F.array(F.lit(None).cast("string"))).otherwise(genres)
    split = F.transform(genres, lambda g: F.struct(F.lit(True).alias("by_genre"), g.alias("genre")))
    whole = F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(None).cast("string").alias("genre")))
    rows = joined.select("titleType", "decade", "averageRating", "numVotes", F.inline(F.concat(whole, split)))
    finest = rows.groupBy("by_genre", "genre", "titleType", "decade").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("numVotes").alias("rated"),
        F.sum(F.col("numVotes").cast("bigint")).alias("votes"),
        weighted_sum(tenths(F.col("averageRating")), F.col("numVotes")).alias("weighted"),
    )
    genre = ["by_genre", "genre"]
    sets = [[*genre, "titleType", "decade"], [*genre, "titleType"], [*genre, "decade"], genre]
    cube = finest.groupingSets(sets, *genre, "titleType", "decade").agg(
        (F.grouping("titleType") == 0).alias("by_type"),
        (F.grouping("decade") == 0).alias("by_decade"),
        F.sum("titles").alias("titles"),
        F.sum("rated").alias("rated"),
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"),
        F.sum("weighted").alias("weighted"),
    )
    average = exact_ratio(F.col("weighted"), F.col("votes"), scale=10).alias("weighted_avg")
    return cube.select("by_type", "by_decade", "by_genre", "titleType", "decade", "genre", "titles", "rated", "votes", average)
