"""Previews of individual cleansing steps, showing inputs, outputs and row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, trim

from platemart.functions.listing import cost, extract_rating_text
from platemart.functions.text import normalised, split_list, without_commas
from platemart.functions.timestamps import (
    DEFAULT_AS_OF,
    RECENT_MONTHS,
    load_timestamp,
    shift_months,
)
from platemart.model import FACT, RESTAURANT
from platemart.operators.columns import cast_all_to_string
from platemart.plans.dimensions import distinct_members
from platemart.sources.data_folder import DataFolder, read_listings


def preview_transformation(df: DataFrame, column: str, *exprs: Column) -> DataFrame:
    """Return each distinct value of a column with the results of ``exprs`` and its ``row_count``."""
    return df.groupBy(column).agg(*exprs, count("*").alias("row_count"))


def trimmed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city value and its trimmed form. The city reports treat padded variants as distinct."""
    return preview_transformation(
        read_listings(spark, data_dir),
        "listed_in_city",
        trim("listed_in_city").alias("trimmed"),
    )


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw name and its lowercased, trimmed lookup key."""
    return preview_transformation(
        read_listings(spark, data_dir), "name", normalised("name").alias("name_key")
    )


def costs_without_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost string before and after removing thousands separators."""
    stripped_cost = without_commas("approx_cost").alias("without_commas")
    return preview_transformation(
        read_listings(spark, data_dir), "approx_cost", stripped_cost
    )


def parsed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost string and its parsed value in warehouse mode and in ``careful`` mode (commas stripped)."""
    cost_cols = (
        cost(strip_commas=False).alias("cost"),
        cost(strip_commas=True).alias("careful_cost"),
    )
    return preview_transformation(
        read_listings(spark, data_dir), "approx_cost", *cost_cols
    )


def rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``rate`` string and the text before its slash, which is parsed as the rating."""
    return preview_transformation(
        read_listings(spark, data_dir), "rate", extract_rating_text().alias("score")
    )


def cuisine_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine list and its array of untrimmed tokens."""
    return preview_transformation(
        read_listings(spark, data_dir),
        "cuisines",
        split_list("cuisines").alias("tokens"),
    )


def facts_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with every column cast to string, as in exports and the combined report."""
    return cast_all_to_string(DataFolder(spark, data_dir).read(FACT))


def preview_stamped_restaurants(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Dry-run a timestamped append: return the dimension members it would add, with their shared load timestamp."""
    members = distinct_members(read_listings(spark, data_dir), RESTAURANT)
    return members.withColumn("created_at", load_timestamp(as_of))


def load_anniversaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load timestamp and the time three calendar months later, roughly when its recency window ends."""
    window_end = shift_months(col("created_at"), RECENT_MONTHS).alias("three_months_on")
    return preview_transformation(
        DataFolder(spark, data_dir).read(RESTAURANT.table), "created_at", window_end
    )
