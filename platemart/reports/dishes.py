"""Reports on dish popularity and co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, posexplode, try_divide

from platemart.functions.listing import OUTLET_HASH_COLUMNS, outlet_hash
from platemart.functions.predicates import all_not_null
from platemart.functions.text import normalised, token_set
from platemart.operators.itemsets import frequent_itemsets
from platemart.operators.ranking import top_per_group
from platemart.sources.data_folder import read_listings
from platemart.sources.scratch import materialize


def popularity_shift(
    listings: DataFrame, first: str = "buffet", second: str = "delivery", k: int = 5
) -> DataFrame:
    """Return the ``k`` dishes whose share differs most between two normalised listing types.

    Shares are relative to the listings of each type that have at least one liked dish.
    """
    mentions = (
        listings.select(normalised("listed_in_type").alias("type"), "dish_liked")
        .filter(col("type").isin(first, second))
        .select("type", posexplode(token_set("dish_liked")).alias("index", "dish"))
    )
    is_first_type = col("type") == first
    is_first_dish = col("index") == 0
    counts = materialize(
        mentions.groupBy("dish").agg(
            count_if(is_first_type).alias("first"),
            count_if(~is_first_type).alias("second"),
            count_if(is_first_type & is_first_dish).alias("first_lists"),
            count_if(~is_first_type & is_first_dish).alias("second_lists"),
        )
    )
    totals = counts.agg(F.sum("first_lists"), F.sum("second_lists")).first()
    first_total, second_total = (lit(total or None).cast("bigint") for total in totals)

    # Compare shares by integer cross-multiplication so floating-point error cannot break ties.
    diff = (
        col("first").cast("decimal(19,0)") * second_total
        - col("second").cast("decimal(19,0)") * first_total
    )
    ranked = top_per_group(
        counts.filter(diff.isNotNull()), [], [F.abs(diff).desc(), "dish"], k
    )
    first_share = col("first") / first_total
    second_share = col("second") / second_total
    return ranked.select(
        "place",
        "dish",
        first_share.alias(f"{first}_share"),
        second_share.alias(f"{second}_share"),
        (first_share - second_share).alias("shift"),
    )


def dishes_liked_together(
    listings: DataFrame, min_outlets: int = 5, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find frequent itemsets of liked dishes, of any size, that meet both ``min_outlets`` and ``min_support``.

    Support is relative to the outlets that have at least one liked dish.
    """
    outlet_dishes = materialize(
        listings.filter(all_not_null("name", "address", "dish_liked"))
        .select(*outlet_hash(), "dish_liked")
        .distinct()
        .select(*OUTLET_HASH_COLUMNS, explode(token_set("dish_liked")).alias("dish"))
        .distinct()
    )
    outlet_count = outlet_dishes.select(*OUTLET_HASH_COLUMNS).distinct().count()
    min_count = max(min_outlets, math.ceil(outlet_count * min_support))
    itemsets = frequent_itemsets(
        outlet_dishes, OUTLET_HASH_COLUMNS, "dish", min_count
    ).toDF("dishes", "set_size", "restaurants")
    return itemsets.withColumn("support", try_divide("restaurants", lit(outlet_count)))


def dish_popularity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dishes whose popularity differs most between buffet and delivery listings."""
    return popularity_shift(read_listings(spark, data_dir))


def frequent_dish_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of dishes liked together at five or more restaurants, with support of at least 1/500."""
    return dishes_liked_together(read_listings(spark, data_dir))
