"""Row-level drill-downs that use the same filters as the audits and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, explode, isnotnull

from platemart.functions.listing import (
    SERVICE_FLAGS,
    cost,
    is_phone_missing,
    offers_any_service,
    votes,
)
from platemart.functions.predicates import all_not_null
from platemart.functions.text import normalised, split_list
from platemart.model import DIMENSIONS, FACT, MEASURES, RESTAURANT
from platemart.operators.joins import skew_join
from platemart.operators.ranking import asc_nulls_last, desc_nulls_first
from platemart.reports.costs import NORTH_INDIAN, SOUTH_INDIAN
from platemart.sources.data_folder import DataFolder, read_listings


def browse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table unchanged."""
    return read_listings(spark, data_dir)


def listing_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's name, location and URL, omitting the large review and menu columns."""
    renames = {"location": "neighbourhood", "listed_in_city": "city"}
    return (
        read_listings(spark, data_dir)
        .select("name", "address", *renames, "url")
        .withColumnsRenamed(renames)
    )


def listings_with_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a null join key, which a strict load always drops."""
    key_cols = [dim.attributes[column] for dim in DIMENSIONS for column in dim.match_on]
    return (
        read_listings(spark, data_dir).filter(~all_not_null(*key_cols)).select(key_cols)
    )


def service_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that the service reports count as taking online orders or bookings."""
    return (
        read_listings(spark, data_dir)
        .filter(offers_any_service())
        .select("name", "url", *SERVICE_FLAGS)
    )


def listings_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose phone number is null, blank or a placeholder."""
    return (
        read_listings(spark, data_dir)
        .filter(is_phone_missing())
        .select("name", "url", "phone")
    )


def single_cuisine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that offer only North Indian or only South Indian food."""
    is_regional = normalised("cuisines").isin(NORTH_INDIAN, SOUTH_INDIAN)
    return (
        read_listings(spark, data_dir)
        .filter(is_regional)
        .select("name", "url", "cuisines", "approx_cost")
    )


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose cost parses in warehouse mode and so contributes to the mean cost per type."""
    has_cost = cost(strip_commas=False).isNotNull()
    return (
        read_listings(spark, data_dir)
        .filter(has_cost)
        .select("name", "url", "listed_in_type", "approx_cost")
    )


def liked_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing's dish list into one row per raw entry."""
    return read_listings(spark, data_dir).select(
        "url", explode(split_list("dish_liked")).alias("dish")
    )


def most_voted_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` listings by votes. Vote outliers affect the ranking in the top-rated report."""
    votes_df = read_listings(spark, data_dir).select(
        "name", "url", votes().alias("votes")
    )
    return votes_df.orderBy(
        desc_nulls_last("votes"), asc_nulls_last("name"), asc_nulls_last("url")
    ).limit(k)


def facts_with_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts that join to the restaurant dimension, with the restaurant's name and address."""
    data = DataFolder(spark, data_dir)
    members = data.read(RESTAURANT.table).select(RESTAURANT.id, "name", "address")
    return skew_join(data.read(FACT), members, [RESTAURANT.id]).select(
        "fact_id", "name", "address", *MEASURES
    )


def facts_by_merit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated facts sorted as in the top-rated report: descending by rating, then votes (nulls first)."""
    rated_facts = DataFolder(spark, data_dir).read(FACT).filter(isnotnull("rating"))
    return rated_facts.orderBy(
        desc_nulls_first("rating"), desc_nulls_first("votes"), asc_nulls_last("fact_id")
    )
