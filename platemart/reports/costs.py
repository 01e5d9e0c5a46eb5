"""Reports on the cost for two. Means are exact decimals with two places; the queries return them as doubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    sort_array,
    trim,
    try_element_at,
)

from platemart.functions.listing import cost
from platemart.functions.numbers import rounded_mean
from platemart.functions.predicates import all_not_null
from platemart.functions.text import normalised, split_list, token_set
from platemart.operators.columns import cast_decimals_to_double
from platemart.operators.ranking import asc_nulls_last
from platemart.sources.data_folder import read_listings

# Normalised names of the two regional cuisines with dedicated reports.
NORTH_INDIAN = "north indian"
SOUTH_INDIAN = "south indian"


def mean_cost_by_type(df: DataFrame, *, strip_commas: bool = False) -> DataFrame:
    """Return the mean cost per raw listing type, omitting types with no parseable cost.

    Without ``strip_commas``, costs such as ``1,200`` are excluded, which biases the means low.
    """
    return (
        df.select(
            col("listed_in_type").alias("restaurant_type"),
            cost(strip_commas=strip_commas).alias("cost"),
        )
        .groupBy("restaurant_type")
        .agg(rounded_mean(col("cost")).alias("avg_cost_for_two"))
        .filter(isnotnull("avg_cost_for_two"))
    )


def mean_cost_by_cuisine(df: DataFrame) -> DataFrame:
    """Return the mean cost (commas stripped) per trimmed, case-sensitive cuisine token, cheapest first."""
    grouped = _explode_cuisine_costs(df).groupBy(trim("token").alias("cuisine"))
    return grouped.agg(rounded_mean(col("cost")).alias("avg_cost")).orderBy(
        asc_nulls_last("avg_cost")
    )


def mean_cost_by_raw_token(df: DataFrame) -> DataFrame:
    """Like :func:`mean_cost_by_cuisine`, but unsorted and grouped before trimming.

    A cuisine can therefore appear twice: once for lists where it comes first, and once where it has a leading space.
    """
    means_df = (
        _explode_cuisine_costs(df)
        .groupBy("token")
        .agg(rounded_mean(col("cost")).alias("avg_cost"))
    )
    return means_df.select(trim("token").alias("cuisine"), "avg_cost")


def mean_cost_of_single_cuisines(
    df: DataFrame,
    cuisines: Sequence[str] = (NORTH_INDIAN, SOUTH_INDIAN),
    *,
    strip_commas: bool = False,
) -> DataFrame:
    """Return the mean cost per raw cuisine list, for listings whose entire normalised list is in ``cuisines``."""
    return (
        df.filter(normalised("cuisines").isin(*cuisines))
        .select("cuisines", cost(strip_commas=strip_commas).alias("cost"))
        .groupBy("cuisines")
        .agg(rounded_mean(col("cost")).alias("avg_cost_for_two"))
    )


def regional_dish_costs(df: DataFrame) -> DataFrame:
    """Return the listing count and mean cost (commas stripped) per ``offer`` and liked dish, for restaurants that
    serve only North Indian food (``north``), only South Indian food (``south``) or exactly those two (``both``).
    """
    offers = {
        NORTH_INDIAN: "north",
        SOUTH_INDIAN: "south",
        f"{NORTH_INDIAN},{SOUTH_INDIAN}": "both",
    }
    offer_by_cuisines = create_map(
        *(lit(text) for pair in offers.items() for text in pair)
    )
    offer = try_element_at(
        offer_by_cuisines, array_join(sort_array(token_set("cuisines")), ",")
    )
    return (
        df.filter(all_not_null("cuisines", "dish_liked"))
        .select(
            offer.alias("offer"), cost(strip_commas=True).alias("cost"), "dish_liked"
        )
        .filter(isnotnull("offer"))
        .withColumn("dish", explode(token_set("dish_liked")))
        .groupBy("offer", "dish")
        .agg(count("*").alias("listings"), rounded_mean(col("cost")).alias("avg_cost"))
    )


def avg_cost_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cost for two per listing type, cheapest first."""
    means_df = mean_cost_by_type(read_listings(spark, data_dir))
    return cast_decimals_to_double(means_df).orderBy(asc_nulls_last("avg_cost_for_two"))


def budget_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cuisines by mean cost for two, cheapest first."""
    return cast_decimals_to_double(mean_cost_by_cuisine(read_listings(spark, data_dir)))


def budget_cuisines_raw_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cost per untrimmed cuisine token, as shown in the combined report and the export bundle."""
    return cast_decimals_to_double(
        mean_cost_by_raw_token(read_listings(spark, data_dir))
    )


def single_cuisine_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cost of listings that offer only North Indian or only South Indian food."""
    return cast_decimals_to_double(
        mean_cost_of_single_cuisines(read_listings(spark, data_dir))
    )


def north_south_dish_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cost per liked dish for listings that serve only North Indian food, South Indian food or both."""
    return cast_decimals_to_double(regional_dish_costs(read_listings(spark, data_dir)))


def _explode_cuisine_costs(df: DataFrame) -> DataFrame:
    costs_df = df.filter(all_not_null("approx_cost", "cuisines"))
    costs_df = costs_df.select("cuisines", cost(strip_commas=True).alias("cost"))
    return costs_df.select(explode(split_list("cuisines")).alias("token"), "cost")
