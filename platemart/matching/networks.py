"""Connected components of urls and outlets that are linked, directly or transitively, by shared values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
)

from platemart.functions.listing import OUTLET_KEY_COLUMNS, outlet_key
from platemart.functions.predicates import all_not_null
from platemart.functions.text import empty_to_null, normalised, split_list
from platemart.operators.components import group_by_shared_links
from platemart.operators.joins import skew_join
from platemart.sources.data_folder import read_listings

_MIN_PHONE_DIGITS = 7


def group_urls(listings: DataFrame) -> DataFrame:
    """Return each normalised url with its group's minimum url and size.

    Urls are linked if they occur with the same normalised name and address. Empty strings are treated as null.
    """
    url, name, address = (
        empty_to_null(normalised(column)) for column in ("url", "name", "address")
    )
    # The length prefix prevents collisions between name/address pairs. If either is null, a url links to itself.
    link_key = coalesce(
        concat(length(name).cast("string"), lit(":"), name, address),
        concat(lit(":"), url),
    )
    url_links = listings.filter(url.isNotNull()).select(
        url.alias("url_key"), link_key.alias("place")
    )
    urls = group_by_shared_links(url_links, ["url_key"], "place")
    with_totals = _with_group_totals(
        urls, F.min("url_key").alias("group_url"), count("*").alias("group_size")
    )
    return with_totals.select("url_key", "group_url", "group_size")


def phone_networks(listings: DataFrame) -> DataFrame:
    """Return each outlet that has a phone number, with its network's minimum phone number and size.

    Each line of ``phone`` is stripped to its digits and counts as a number if at least seven remain. Outlets are
    linked if they share a number.
    """
    digits_by_line = split_list(regexp_replace("phone", r"[^0-9\n]+", ""), "\n")
    phone_numbers = (
        listings.filter(all_not_null("name", "address", "phone"))
        .select(*outlet_key(), explode(digits_by_line).alias("number"))
        .filter(length("number") >= _MIN_PHONE_DIGITS)
    )
    outlets = group_by_shared_links(phone_numbers, OUTLET_KEY_COLUMNS, "number")
    with_totals = _with_group_totals(
        outlets, F.min("first_link").alias("network"), count("*").alias("network_size")
    )
    return with_totals.select(*OUTLET_KEY_COLUMNS, "network", "network_size")


def resolve_restaurant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing urls by restaurant, following shared names and addresses transitively across spelling variants."""
    return group_urls(read_listings(spark, data_dir))


def shared_phone_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants that are connected by shared phone numbers, and so probably have the same operator."""
    return phone_networks(read_listings(spark, data_dir))


def _with_group_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-group aggregates with a join, since a window would put the largest group in one task."""
    return skew_join(members, members.groupBy("group").agg(*aggregates), ["group"])
