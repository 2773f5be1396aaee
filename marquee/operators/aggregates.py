"""Grouped aggregates.

Every aggregate here is decomposable: Spark computes a partial result on the
map side before the shuffle, so a key holding a large share of the rows costs
one partial row per map task rather than all of its rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ratios import SUM_TYPE, exact_ratio, tenths, weighted_sum
from marquee.functions.years import Period, in_period


def count_by_key(df: DataFrame, *keys: str, as_name: str = "count") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(as_name))


def period_delta(
    df: DataFrame,
    key: str | Sequence[str],
    year: str,
    before: Period,
    after: Period,
) -> DataFrame:
    """Per key, rows in each period and their difference (after minus before).

    Each period is counted with its own predicate in one aggregate, so
    overlapping periods are handled and no pivot or second shuffle is needed.
    """
    y = F.col(year)
    return (
        df.groupBy(*([key] if isinstance(key, str) else key))
        .agg(
            F.count_if(in_period(y, before)).alias("before"),
            F.count_if(in_period(y, after)).alias("after"),
        )
        .withColumn("growth", F.col("after") - F.col("before"))
    )


def weighted_mean(
    df: DataFrame,
    keys: Sequence[str],
    rating: str,
    weight: str,
    count_as: str = "titles",
    weight_as: str = "total_votes",
    mean_as: str = "weighted_avg",
) -> DataFrame:
    """Per group: row count, total weight and ``sum(rating * weight) / sum(weight)``.

    ``rating`` is a decimal(3,1) column. Sums are exact; the mean is one final
    division, null when the total weight is 0.
    """
    r = tenths(F.col(rating))
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(count_as),
            F.sum(F.col(weight).cast("bigint")).alias(weight_as),
            weighted_sum(r, F.col(weight)).alias("_weighted"),
        )
        .withColumn(mean_as, exact_ratio(F.col("_weighted"), F.col(weight_as), scale=10))
        .drop("_weighted")
    )


def mean_by_key(
    df: DataFrame,
    keys: Sequence[str],
    rating: str,
    count_as: str = "credits",
    mean_as: str = "avg_rating",
) -> DataFrame:
    """Per group: row count and unweighted mean of a decimal(3,1) rating, exactly."""
    r = tenths(F.col(rating))
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_as), F.sum(r.cast("bigint")).alias("_total"))
        .withColumn(mean_as, exact_ratio(F.col("_total"), F.col(count_as), scale=10))
        .drop("_total")
    )


def summary_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    scale: int = 1,
    count_as: str = "titles",
) -> DataFrame:
    """Per group: count, mean, median and population and sample standard deviation.

    ``value`` must be an integer column; ``scale`` divides it back (10 for
    ratings given in tenths). Count, sum and sum of squares are exact, so mean
    and variances are single final divisions. The median is Spark's exact
    percentile, whose aggregation buffer holds one counter per distinct value
    (a few hundred for ratings or runtimes) rather than the values themselves,
    and which interpolates the two middle values of an even count.
    """
    v = value.cast("bigint")
    n = F.col(count_as)
    s1 = F.col("_s1").cast("double")
    # n * sum(v^2) - sum(v)^2, computed exactly in decimal before the division.
    spread = (F.col(count_as).cast(SUM_TYPE) * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    k = float(scale)
    out = (
        df.filter(value.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(count_as),
            F.sum(v.cast(SUM_TYPE)).alias("_s1"),
            F.sum((v * v).cast(SUM_TYPE)).alias("_s2"),
            F.percentile(v, 0.5).alias("_median"),
        )
        .withColumn("mean", F.try_divide(s1, n.cast("double") * k))
        .withColumn("median", F.col("_median") / k)
        .withColumn("stddev_pop", F.sqrt(F.try_divide(spread, n.cast("double") * n.cast("double") * k * k)))
        .withColumn(
            "stddev_samp",
            F.when(n > 1, F.sqrt(F.try_divide(spread, n.cast("double") * (n - 1).cast("double") * k * k))),
        )
    )
    return out.drop("_s1", "_s2", "_median")


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, lg_size: int = 14, as_name: str = "n") -> DataFrame:
    """Per group, a HyperLogLog estimate of the number of distinct values, nearly exact for small groups.

    Only fixed-size sketches cross the shuffle, and copies of a row do not need
    to be removed first. With 2^14 places (``lg_size``) the standard error is under 1%.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(lg_size))).alias(as_name))


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000, count_as: str = "n"
) -> DataFrame:
    """Per group: exact count and approximate 25th, 50th and 75th percentiles.

    Uses mergeable Greenwald-Khanna sketches; the rank error is at most
    ``n / accuracy`` and every returned value occurs in the group.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_as), q.alias("_q"))
        .select(
            *keys,
            count_as,
            F.col("_q")[0].cast("double").alias("p25"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p75"),
        )
    )
