"""Reports on online ordering, table booking and missing phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
)

from platemart.functions.listing import (
    OUTLET_HASH_COLUMNS,
    parse_flag,
    is_phone_missing,
    offers_any_service,
    offers_both_services,
    outlet_hash,
)
from platemart.functions.text import normalised
from platemart.sources.data_folder import read_listings

# Scorecard grain labels, indexed by Spark's grouping_id for a cube over city and type.
_GRAINS = ["city_type", "city", "type", "all"]


def count_service_listings(listings: DataFrame) -> DataFrame:
    """Return a single row counting listings with online ordering or table booking, and those of them with no phone."""
    return listings.filter(offers_any_service()).agg(
        count("*").alias("total_delivery_restaurants"),
        count_if(is_phone_missing()).alias("missing_phone_count"),
    )


def listings_with_both_services(listings: DataFrame) -> DataFrame:
    """Filter to listings with both online ordering and table booking, without normalising or deduplicating."""
    columns = [
        "name",
        "address",
        "online_order",
        "book_table",
        "cuisines",
        "approx_cost",
    ]
    return listings.filter(offers_both_services()).select(columns)


def service_scorecard(listings: DataFrame) -> DataFrame:
    """Count listings, outlets, services and missing phones by normalised city and type, with subtotals and a total.

    ``grain`` distinguishes subtotal nulls from nulls in the data. Listings are pre-aggregated per outlet to reduce
    the number of rows the cube expands.
    """
    online = parse_flag("online_order")
    conditions = {
        "online": online,
        "offline": ~online,
        "bookable": parse_flag("book_table"),
        "online_missing_phone": online & is_phone_missing(),
        "offline_missing_phone": ~online & is_phone_missing(),
    }
    per_outlet = listings.groupBy(
        normalised("listed_in_city").alias("city"),
        normalised("listed_in_type").alias("listing_type"),
        *outlet_hash(),
    ).agg(
        count("*").alias("listings"),
        *(count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    totals = per_outlet.cube("city", "listing_type").agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        F.sum("listings").alias("listings"),
        count_distinct(*OUTLET_HASH_COLUMNS).alias("restaurants"),
        *(F.sum(name).alias(name) for name in conditions),
    )
    return totals.select(
        "grain", "city", "listing_type", "listings", "restaurants", *conditions
    )


def service_phone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with online ordering or table booking, and how many of those have no phone number."""
    return count_service_listings(read_listings(spark, data_dir))


def service_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with online ordering or table booking."""
    return service_phone_summary(spark, data_dir).select("total_delivery_restaurants")


def service_missing_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with online ordering or table booking but no phone number."""
    summary = service_phone_summary(spark, data_dir)
    return summary.select(
        col("missing_phone_count").alias("delivery_with_missing_phone")
    )


def both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that offer both online ordering and table booking."""
    return listings_with_both_services(read_listings(spark, data_dir))


def city_type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurants, services and missing phones by city and type, with subtotals and a grand total."""
    return service_scorecard(read_listings(spark, data_dir))
