"""Build a typed copy of the landing table so downstream reports do not have to reparse its string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, when
from pyspark.sql.types import ArrayType, BooleanType

from platemart.functions.listing import (
    SERVICE_FLAGS,
    parse_flag,
    is_phone_missing,
    measures,
)
from platemart.functions.text import token_list
from platemart.model import BIGINT, DOUBLE, RESTAURANT, TEXT, Table
from platemart.sources.data_folder import open_warehouse, read_listings

TYPED_LISTINGS = Table(
    "listings_typed",
    {
        "name_key": TEXT,
        "url_key": TEXT,
        "online_order": BooleanType(),
        "book_table": BooleanType(),
        "rating": DOUBLE,
        "votes": BIGINT,
        "cost_for_two": BIGINT,
        "phone": TEXT,
        "cuisines": ArrayType(TEXT),
        "listed_in_type": TEXT,
        "listed_in_city": TEXT,
    },
)


def build_typed_listings(listings_df: DataFrame) -> DataFrame:
    """Return one typed row per listing, parsing measures with ``careful=True`` and nulling placeholder phones."""
    return listings_df.select(
        *RESTAURANT.listing_key(),
        *(parse_flag(column).alias(column) for column in SERVICE_FLAGS),
        *measures(careful=True),
        when(~is_phone_missing(), trim("phone")).alias("phone"),
        token_list("cuisines").alias("cuisines"),
        trim("listed_in_type").alias("listed_in_type"),
        trim("listed_in_city").alias("listed_in_city"),
    ).select(TYPED_LISTINGS.columns)


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace the typed listings table: boolean flags, numeric measures and a cuisine array."""
    with open_warehouse(spark, output_dir).change() as change:
        return change.replace(
            TYPED_LISTINGS, build_typed_listings(read_listings(spark, data_dir))
        )
