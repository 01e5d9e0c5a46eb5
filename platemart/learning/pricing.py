"""Estimate the effect of each cuisine on the cost for two, controlling for city and other cuisines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, exp, isnotnull, lit, log, substr

from platemart.functions.listing import cost
from platemart.learning.features import list_terms, prefix, value_term
from platemart.operators.regression import fit_additive_model
from platemart.sources.data_folder import read_listings


def fit_cost_factors(listings: DataFrame, joint_terms: int = 1_000_000) -> DataFrame:
    """Return the listing count and multiplicative cost factor for each cuisine.

    Fits a ridge regression (penalty 1) of log cost, parsed with commas stripped, on an intercept, city and cuisines.
    Listings without a positive cost, a cuisine or a city are excluded. The fit is exact for up to ``joint_terms``
    cities and cuisines, which every task holds in memory, and approximate for less frequent ones.
    """
    valid_listings = listings.filter(
        isnotnull("listed_in_city") & col("cuisines").rlike("[^, ]")
    )
    terms = concat(value_term("listed_in_city"), list_terms("cuisines"))
    model = fit_additive_model(
        valid_listings, terms, log(cost(strip_commas=True)), joint_terms=joint_terms
    )
    if model is None:
        return listings.sparkSession.createDataFrame(
            [], "cuisine string, listings bigint, cost_factor double"
        )
    cuisine_effects = model.effects().filter(col("term").startswith(prefix("cuisines")))
    return cuisine_effects.select(
        substr("term", lit(len(prefix("cuisines")) + 1)).alias("cuisine"),
        col("examples").alias("listings"),
        exp("effect").alias("cost_factor"),
    )


def cuisine_cost_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings and estimate each cuisine's cost factor, controlling for city and other cuisines."""
    return fit_cost_factors(read_listings(spark, data_dir))
