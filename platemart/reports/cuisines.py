"""Reports on cuisine distribution and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from platemart.functions.listing import OUTLET_HASH_COLUMNS, outlet_hash
from platemart.functions.predicates import all_not_null
from platemart.functions.text import normalised, split_list, token_set
from platemart.model import CUISINE, FACT, LOCATION, RESTAURANT, TYPE, TableSource
from platemart.operators.joins import join_lookups
from platemart.operators.ranking import asc_nulls_last, desc_nulls_first, top_per_group
from platemart.sources.data_folder import DataFolder, read_listings
from platemart.sources.scratch import materialize


def cuisine_mentions(listings: DataFrame) -> DataFrame:
    """Explode cuisine lists into (normalised cuisine, city) rows, keeping empty and duplicate tokens."""
    tokens = listings.filter(all_not_null("cuisines", "listed_in_city")).select(
        explode(split_list("cuisines")).alias("token"),
        col("listed_in_city").alias("city"),
    )
    return tokens.select(normalised("token").alias("cuisine"), "city")


def count_cuisines_by_city(listings: DataFrame) -> DataFrame:
    """Count mentions per cuisine and city, in batch or streaming mode. ``total_orders`` counts mentions, not orders."""
    return (
        cuisine_mentions(listings)
        .groupBy("cuisine", "city")
        .agg(count("*").alias("total_orders"))
    )


def top_cuisines_by_city(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cuisines per city by listing count, with their share of the city's listings."""
    # Append a null cuisine to every listing. Its count is the city total and always ranks first.
    cuisines = array_append(
        coalesce(token_set("cuisines"), array()), lit(None).cast("string")
    )
    counts = (
        listings.filter(isnotnull("listed_in_city"))
        .select(col("listed_in_city").alias("city"), explode(cuisines).alias("cuisine"))
        .groupBy("city", "cuisine")
        .agg(count("*").alias("listings"))
    )
    ranked = top_per_group(
        counts, ["city"], [desc("listings"), asc_nulls_first("cuisine")], k + 1
    )
    share = col("listings") / F.max("listings").over(Window.partitionBy("city"))
    shares = ranked.select(
        "city",
        (col("place") - 1).alias("place"),
        "cuisine",
        "listings",
        share.alias("share"),
    )
    return shares.filter(col("place") > 0)


def cuisine_lift(listings: DataFrame) -> DataFrame:
    """Compute the outlet count and lift (observed / expected under independence) for each cuisine pair.

    The size of an outlet's cuisine set is bounded by the number of cuisines, not by its listing count. Outlets are
    pre-aggregated by cuisine set, so each distinct set is exploded only once.
    """
    cuisine_sets = materialize(
        listings.filter(all_not_null("name", "address"))
        .select(*outlet_hash(), "cuisines")
        .withColumn("cuisine", explode(token_set("cuisines")))
        .groupBy(*OUTLET_HASH_COLUMNS)
        .agg(sort_array(collect_set("cuisine")).alias("cuisines"))
        .groupBy("cuisines")
        .agg(count("*").alias("outlets"))
    )
    exploded = cuisine_sets.select(
        "*", posexplode("cuisines").alias("index", "cuisine_a")
    )
    remaining_cuisines = F.slice("cuisines", col("index") + 2, size("cuisines"))
    pairs = (
        exploded.withColumn("cuisine_b", explode(remaining_cuisines))
        .groupBy("cuisine_a", "cuisine_b")
        .agg(F.sum("outlets").alias("restaurants"))
    )
    counts = exploded.groupBy("cuisine_a").agg(F.sum("outlets").cast("double"))
    joined = join_lookups(
        pairs,
        [(counts.toDF(f"cuisine_{s}", f"with_{s}"), [f"cuisine_{s}"]) for s in "ab"],
        "inner",
    )
    total_outlets = cuisine_sets.agg(F.sum("outlets").cast("double")).scalar()
    lift = col("restaurants") * total_outlets / (col("with_a") * col("with_b"))
    return joined.select("cuisine_a", "cuisine_b", "restaurants", lift.alias("lift"))


def summarise_star(star: TableSource) -> DataFrame:
    """Aggregate fact count, distinct outlets and phones, mean cost and vote-weighted rating by type and cuisine."""
    required_dims = [
        (
            star.read(TYPE.table).select(
                TYPE.id, normalised("listed_in_type").alias("listing_type")
            ),
            [TYPE.id],
        ),
        (
            star.read(CUISINE.table).select(
                CUISINE.id, token_set("cuisines").alias("cuisines")
            ),
            [CUISINE.id],
        ),
    ]
    optional_dims = [
        (
            star.read(LOCATION.table).select(
                LOCATION.id, normalised("phone").alias("phone")
            ),
            [LOCATION.id],
        ),
        (
            star.read(RESTAURANT.table).select(RESTAURANT.id, *outlet_hash()),
            [RESTAURANT.id],
        ),
    ]
    facts = star.read(FACT).filter(all_not_null(TYPE.id, CUISINE.id))
    enriched = join_lookups(
        join_lookups(facts, required_dims, "inner"),
        optional_dims,
        "left",
        key_source=facts,
    )
    weight = when(
        col("rating").between(0, 5) & (col("votes") > 0), col("votes").cast("double")
    )
    return (
        enriched.withColumn("cuisine", explode("cuisines"))
        .groupBy("listing_type", "cuisine")
        .agg(
            count("*").alias("facts"),
            count_distinct(*OUTLET_HASH_COLUMNS).alias("restaurants"),
            count_distinct("phone").alias("phones"),
            avg("cost_for_two").alias("avg_cost"),
            (F.sum(col("rating") * weight) / F.sum(weight)).alias("weighted_rating"),
        )
    )


def cuisine_city_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing's cuisine list into one row per cuisine, with the listing's city."""
    return cuisine_mentions(read_listings(spark, data_dir))


def cuisines_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cuisine mentions per city, sorted by city and then by descending count."""
    counts = count_cuisines_by_city(read_listings(spark, data_dir))
    return counts.orderBy(asc_nulls_last("city"), desc_nulls_first("total_orders"))


def top_cuisines_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five most listed cuisines and their share of its listings."""
    return top_cuisines_by_city(read_listings(spark, data_dir))


def cuisine_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for each pair of cuisines that restaurants offer together."""
    return cuisine_lift(read_listings(spark, data_dir))


def star_cuisine_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise restaurants, phones, cost and vote-weighted rating by type and cuisine from the stored star schema."""
    return summarise_star(DataFolder(spark, data_dir))
