"""Summary statistics for sanity-checking a load against the previous one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from platemart.functions.listing import SERVICE_FLAGS, cost, measures, rating, votes
from platemart.functions.numbers import rounded_mean
from platemart.functions.timestamps import DEFAULT_AS_OF, RECENT_MONTHS, is_recent
from platemart.model import LISTINGS, MEASURES, RESTAURANT, STAR_TABLES
from platemart.operators.columns import cast_decimals_to_double, union_all
from platemart.sources.data_folder import DataFolder, read_listings


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the landing table and in each stored star schema table."""
    data = DataFolder(spark, data_dir)
    return union_all(
        data.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in (LISTINGS, *STAR_TABLES)
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of raw values in the two service flags."""
    return read_listings(spark, data_dir).select(*SERVICE_FLAGS).distinct()


def readable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total listing count and the counts of parseable costs, ratings and votes."""
    valid_counts = [
        count_if(isnotnull(measure)).alias(f"with_{measure}") for measure in MEASURES
    ]
    return (
        read_listings(spark, data_dir)
        .select(measures())
        .agg(count("*").alias("listings"), *valid_counts)
    )


def listings_by_city_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by raw city and type to reveal gaps in a crawl."""
    listings = read_listings(spark, data_dir)
    return listings.groupBy("listed_in_city", "listed_in_type").agg(
        count("*").alias("listings")
    )


def mean_votes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vote count per listing type, to two decimal places; null if a type has no parseable votes."""
    votes_df = read_listings(spark, data_dir).select(
        "listed_in_type", votes().alias("votes")
    )
    return cast_decimals_to_double(
        votes_df.groupBy("listed_in_type").agg(
            rounded_mean(col("votes")).alias("avg_votes")
        )
    )


def cost_bias_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean cost, to two decimal places, in warehouse mode and including costs such as ``1,200``."""
    parse_modes = {"avg_cost": False, "avg_cost_with_thousands": True}
    costs_df = read_listings(spark, data_dir).select(
        "listed_in_city",
        *(cost(strip_commas=strip).alias(name) for name, strip in parse_modes.items()),
    )
    means_df = costs_df.groupBy("listed_in_city").agg(
        *(rounded_mean(col(name)).alias(name) for name in parse_modes)
    )
    return cast_decimals_to_double(means_df)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by whole-star rating, rounded as in the fact table; null means unrated."""
    rating_col = rating(places=0).alias("rating")
    return (
        read_listings(spark, data_dir)
        .groupBy(rating_col)
        .agg(count("*").alias("listings"))
    )


def recent_loads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Count the restaurant dimension members added per load timestamp in the last three months."""
    members = DataFolder(spark, data_dir).read(RESTAURANT.table)
    recent_members = members.filter(is_recent(col("created_at"), RECENT_MONTHS, as_of))
    return recent_members.groupBy("created_at").agg(count("*").alias("members"))
