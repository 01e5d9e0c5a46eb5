"""Column expressions for parsing a listing's text columns.

Cost and rating each have two parsing modes. Warehouse mode, used for the fact table and the standard
reports, parses a cost such as ``1,200`` as null and rounds ratings to whole stars. The ``careful`` mode strips
thousands separators and keeps one decimal place in ratings. Each job specifies which mode it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from platemart.functions.digests import hash_128
from platemart.functions.numbers import parse_decimal, parse_integer
from platemart.functions.predicates import all_not_null, all_of, any_of
from platemart.functions.text import (
    substring_before,
    is_missing,
    normalised,
    without_commas,
)

SERVICE_FLAGS = ("online_order", "book_table")
# LIKE pattern for the placeholder that marks a missing phone number.
PHONE_PLACEHOLDER = "%not%available%"
# Composite key that identifies a physical restaurant across listings.
OUTLET_KEY_COLUMNS = ("name_key", "address_key")
OUTLET_HASH_COLUMNS = ("outlet_high", "outlet_low")


def outlet_key() -> list[Column]:
    """Return the normalised name and address, aliased to ``OUTLET_KEY_COLUMNS``."""
    return [
        normalised("name").alias("name_key"),
        normalised("address").alias("address_key"),
    ]


def outlet_hash() -> list[Column]:
    """Return the outlet key's hash, aliased to ``OUTLET_HASH_COLUMNS``; null if the name or address is null."""
    hash_parts = zip(
        hash_128(normalised("name"), normalised("address")), OUTLET_HASH_COLUMNS
    )
    return [
        when(all_not_null("name", "address"), part).alias(name)
        for part, name in hash_parts
    ]


def cost(*, strip_commas: bool) -> Column:
    """Parse the cost for two as a bigint. Without ``strip_commas``, ``1,200`` parses as null."""
    return parse_integer(
        without_commas("approx_cost") if strip_commas else col("approx_cost")
    )


def extract_rating_text(rate: Column | str = "rate") -> Column:
    """Extract the text before the slash from a rating such as ``4.1/5``."""
    return substring_before(rate, "/")


def rating(*, places: int) -> Column:
    """Parse the rating as a double rounded to ``places`` decimals; null for values such as ``NEW`` or ``-``."""
    parsed = (
        parse_decimal(extract_rating_text(), places)
        if places
        else parse_integer(extract_rating_text())
    )
    return parsed.cast("double")


def votes() -> Column:
    """Parse the vote count as a bigint."""
    return parse_integer(col("votes"))


def measures(*, careful: bool = False) -> list[Column]:
    """Return the three fact measures, parsed in warehouse mode unless ``careful`` is set."""
    return [
        cost(strip_commas=careful).alias("cost_for_two"),
        rating(places=1 if careful else 0).alias("rating"),
        votes().alias("votes"),
    ]


def parse_flag(column: str) -> Column:
    """Parse ``yes``/``no`` as a boolean, ignoring case and surrounding spaces; null for any other value."""
    text = normalised(column)
    return when(text == "yes", True).when(text == "no", False)


def offers_any_service() -> Column:
    """Check whether the listing takes online orders or bookings. Flags are not trimmed: `` Yes`` does not match."""
    return any_of(lower(column) == "yes" for column in SERVICE_FLAGS)


def offers_both_services() -> Column:
    """Check whether the listing takes both online orders and bookings, ignoring case and surrounding spaces."""
    return all_of(normalised(column) == "yes" for column in SERVICE_FLAGS)


def is_phone_missing() -> Column:
    """Check whether the phone number is null, blank or a placeholder."""
    return is_missing("phone", PHONE_PLACEHOLDER)
