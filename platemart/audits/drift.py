"""Drift detection between the current crawl and the stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, when

from platemart.functions.predicates import all_not_null, any_of
from platemart.functions.text import normalised
from platemart.model import CUISINE, LISTINGS, LOCATION, RESTAURANT, RESTAURANT_DETAILS
from platemart.operators.anti_joins import not_exists, not_in
from platemart.operators.columns import union_all
from platemart.sources.data_folder import DataFolder


def compare_restaurants(listings: DataFrame, members: DataFrame) -> DataFrame:
    """Return match keys whose versions (normalised address and flags) differ between listings and dimension members.

    ``change_kind`` is ``added`` or ``removed`` if the key exists on only one side, otherwise ``changed``.
    ``new_versions`` counts versions found only in the listings, ``old_versions`` those found only in the dimension.
    """
    detail_cols = [normalised(column).alias(column) for column in RESTAURANT_DETAILS]
    combined_df = union_all(
        df.filter(all_not_null(*RESTAURANT.match_on)).select(
            *RESTAURANT.member_key(), *detail_cols, lit(is_listing).alias("is_listing")
        )
        for df, is_listing in ((listings, True), (members, False))
    )
    versions_df = combined_df.groupBy(*RESTAURANT.key, *RESTAURANT_DETAILS).agg(
        bool_or("is_listing").alias("listed"),
        bool_or(~col("is_listing")).alias("stored"),
    )
    change_kind = (
        when(~bool_or("stored"), "added")
        .when(~bool_or("listed"), "removed")
        .otherwise("changed")
    )
    return (
        versions_df.groupBy(*RESTAURANT.key)
        .agg(
            change_kind.alias("change_kind"),
            count_if(~col("stored")).alias("new_versions"),
            count_if(~col("listed")).alias("old_versions"),
        )
        .filter(col("new_versions") + col("old_versions") > 0)
    )


def restaurant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants added, removed or changed in the current listings relative to the stored dimension."""
    data = DataFolder(spark, data_dir)
    return compare_restaurants(data.read(LISTINGS), data.read(RESTAURANT.table))


def delisted_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored name and URL pairs that match no current listing, with their dimension member counts."""
    data = DataFolder(spark, data_dir)
    stored_df = (
        data.read(RESTAURANT.table)
        .groupBy(*RESTAURANT.match_on)
        .agg(count("*").alias("members"))
    )
    return not_exists(
        stored_df,
        RESTAURANT.member_key(),
        data.read(LISTINGS),
        RESTAURANT.listing_key(),
    )


def delisted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored phone numbers absent from the current listings' non-null phones, using ``NOT IN`` semantics."""
    data = DataFolder(spark, data_dir)
    stored_df = data.read(LOCATION.table).select("phone").distinct()
    listings = data.read(LISTINGS).filter(isnotnull("phone"))
    return not_in(stored_df, LOCATION.member_key(), listings, LOCATION.listing_key())


def delisted_cuisine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored (dish list, cuisine list) pairs absent from the current listings, using ``NOT IN`` semantics.

    Listings where both values are null are ignored.
    """
    data = DataFolder(spark, data_dir)
    stored_df = data.read(CUISINE.table).select(*CUISINE.attributes).distinct()
    listings = data.read(LISTINGS).filter(
        any_of(map(isnotnull, CUISINE.attributes.values()))
    )
    return not_in(
        stored_df,
        [col(column) for column in CUISINE.attributes],
        listings,
        CUISINE.listing_attributes(),
    )
