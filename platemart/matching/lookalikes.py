"""Similarity search over restaurants, by name or by liked dishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from platemart.functions.listing import OUTLET_KEY_COLUMNS, outlet_key
from platemart.functions.predicates import all_not_null
from platemart.functions.text import normalised, token_set
from platemart.operators.edit_distance import find_close_pairs
from platemart.operators.set_similarity import nearest_sets
from platemart.sources.data_folder import read_listings


def find_misspelled_names(listings: DataFrame) -> DataFrame:
    """Return all pairs of normalised, non-empty names at the same non-empty address with edit distance 1 or 2."""
    outlets = listings.select(outlet_key()).filter(
        (col("name_key") != "") & (col("address_key") != "")
    )
    return find_close_pairs(outlets, "address_key", "name_key").toDF(
        "address_key", "name_a", "name_b", "distance"
    )


def find_closest_competitors(
    listings: DataFrame, k: int = 5, min_similarity: float = 0.25
) -> DataFrame:
    """For each outlet, return the ``k`` most similar outlets in its neighbourhood that have a different name.

    Outlets are ranked by the Jaccard similarity of their liked dishes. The search is exact for a neighbourhood of any
    size; ties at the cutoff are broken arbitrarily.
    """
    liked_dishes = (
        listings.filter(all_not_null("location", "name", "address", "dish_liked"))
        .select(
            normalised("location").alias("location_key"), *outlet_key(), "dish_liked"
        )
        .distinct()
        .withColumn("dish", explode(token_set("dish_liked")))
    )
    return nearest_sets(
        liked_dishes,
        group="location_key",
        owner=OUTLET_KEY_COLUMNS,
        family="name_key",
        element="dish",
        k=k,
        min_similarity=min_similarity,
    )


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate restaurant names at the same address: probable misspellings that exact lookups miss."""
    return find_misspelled_names(read_listings(spark, data_dir))


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's five closest competitors in its neighbourhood, by similarity of liked dishes."""
    return find_closest_competitors(read_listings(spark, data_dir))
