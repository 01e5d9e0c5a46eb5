"""Approximate reports. Each scans the listings once and shuffles fixed-size sketches instead of raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from platemart.functions.listing import cost
from platemart.functions.predicates import all_not_null
from platemart.functions.text import normalised, token_set
from platemart.session import shuffle_partitions
from platemart.sources.data_folder import read_listings

# 2^14 hashes per sketch: exact up to 16,384 values, with a standard error of 0.8% above that.
_DISTINCT_SKETCH_BITS = 14
# Limits the quantile rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
# Counters per sketch. Keeps the error in each dish's count below 0.05% of total mentions.
_TRACKED_DISHES = 10_000


def estimate_city_sizes(listings: DataFrame) -> DataFrame:
    """Return the exact listing count and approximate distinct counts of outlets and phone strings per city.

    Theta sketches retain the smallest hashes, so duplicates and partitioning do not affect the estimates.
    """

    # Hash first to support composite keys and empty strings, which the sketch would reject or ignore.
    def hash_columns(*columns: str) -> Column:
        return when(all_not_null(*columns), xxhash64(*map(normalised, columns)))

    def approx_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, _DISTINCT_SKETCH_BITS))

    return (
        listings.filter(isnotnull("listed_in_city"))
        .select(
            "listed_in_city",
            hash_columns("name", "address").alias("outlet"),
            hash_columns("phone").alias("phone"),
        )
        .groupBy(col("listed_in_city").alias("city"))
        .agg(
            count("*").alias("listings"),
            approx_distinct("outlet").alias("restaurants"),
            approx_distinct("phone").alias("phones"),
        )
    )


def estimate_price_points(listings: DataFrame) -> DataFrame:
    """Count listings with a cost (commas stripped) and estimate the p10, p50 and p90 cost per cuisine."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "cost", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        listings.filter(all_not_null("approx_cost", "cuisines"))
        .select(cost(strip_commas=True).alias("cost"), "cuisines")
        .select("cost", explode(token_set("cuisines")).alias("cuisine"))
        .groupBy("cuisine")
        .agg(
            count("cost").alias("listings"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
        .filter(col("listings") > 0)
    )


def estimate_popular_dishes(
    listings: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the dishes whose estimated count is at least ``min_share`` of all mentions, with the exact total.

    The default threshold is midway between 0.4% and 0.5%, so all dishes above that range are included and all below
    it are excluded. Mentions are sketched per slice and the counts summed, so no single task merges every sketch.
    """
    slice_counts = (
        listings.select(explode(token_set("dish_liked")).alias("dish"))
        .withColumn(
            "slice", spark_partition_id() % shuffle_partitions(listings.sparkSession)
        )
        .groupBy("slice")
        .agg(
            expr(f"approx_top_k(dish, {_TRACKED_DISHES}, {_TRACKED_DISHES})").alias(
                "counters"
            ),
            struct(
                lit(None).cast("string").alias("item"), count("*").alias("count")
            ).alias("all_dishes"),
        )
    )
    # The null-dish row holds the total. At most 1 / min_share dishes can qualify, so the global window stays small.
    top_dishes = (
        slice_counts.select(inline(array_append("counters", col("all_dishes"))))
        .groupBy(col("item").alias("dish"))
        .agg(F.sum("count").alias("mentions"))
        .orderBy(desc("mentions"))
        .limit(math.ceil(2 / min_share))
        .withColumn("total_mentions", F.max("mentions").over(Window.partitionBy()))
    )
    return top_dishes.filter(
        isnotnull("dish") & (col("mentions") >= col("total_mentions") * min_share)
    )


def approx_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct restaurant and phone counts per city, alongside the exact listing count."""
    return estimate_city_sizes(read_listings(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th cost percentiles for each cuisine."""
    return estimate_price_points(read_listings(spark, data_dir))


def approx_popular_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently liked dishes (heavy hitters), with approximate counts."""
    return estimate_popular_dishes(read_listings(spark, data_dir))
