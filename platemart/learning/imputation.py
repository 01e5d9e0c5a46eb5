"""Impute ratings, costs and primary cuisines from a listing's other columns.

Each model is fitted on the training set only and predicts for both the training and holdout sets.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    desc,
    exp,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from platemart.functions.listing import cost, rating
from platemart.functions.text import token_list
from platemart.learning.evaluation import Predictions, held_out
from platemart.learning.features import cost_term, food_terms, offer_terms
from platemart.operators.columns import union_all
from platemart.operators.naive_bayes import fit_naive_bayes
from platemart.operators.regression import fit_additive_model
from platemart.operators.sizing import repartition_if_small
from platemart.session import run_concurrently
from platemart.sources.data_folder import open_warehouse, read_listings
from platemart.sources.scratch import materialize

_LOWEST_RATING, _HIGHEST_RATING = 0.0, 5.0


def predict_ratings(listings: DataFrame) -> Predictions:
    """Predict ratings from 0 to 5 with an additive model.

    The features are services, restaurant type, cuisines, cost bucket, listing type and city.
    """
    parsed_rating = rating(places=1)
    label = when(parsed_rating.between(_LOWEST_RATING, _HIGHEST_RATING), parsed_rating)
    df = _build_examples(
        listings, label.alias("rating"), concat(offer_terms(), cost_term())
    )
    terms = col("terms")
    train_df = df.filter(~col("held_out"))
    model, mean = run_concurrently(
        listings.sparkSession,
        [
            lambda: fit_additive_model(train_df, terms, col("rating"), penalty=20),
            lambda: train_df.agg(avg("rating")).first()[0],
        ],
    )
    if model is None:
        df = df.withColumn("estimate", lit((_LOWEST_RATING + _HIGHEST_RATING) / 2))
    else:
        df = model.predict(df, terms, "estimate")
    predicted = least(greatest("estimate", lit(_LOWEST_RATING)), lit(_HIGHEST_RATING))
    df = df.select(
        "url", "address", "rating", "held_out", predicted.alias("predicted_rating")
    )
    return Predictions(df, "rating", "root_mean_squared_error", mean)


def predict_costs(listings: DataFrame) -> Predictions:
    """Predict cost for two with a multiplicative model on services, restaurant type, cuisines, listing type and city.

    Fitting log cost keeps predictions positive and estimates the median, which suits mean absolute error.
    """
    amount = cost(strip_commas=True)
    df = _build_examples(
        listings, when(amount > 0, amount).alias("cost"), offer_terms()
    )
    terms = col("terms")
    train_df = df.filter(~col("held_out"))
    model, median = run_concurrently(
        listings.sparkSession,
        [
            lambda: fit_additive_model(train_df, terms, log("cost"), penalty=5),
            lambda: train_df.agg(percentile_approx("cost", 0.5)).first()[0],
        ],
    )
    if model is None:
        predicted = lit(None).cast("double")
    else:
        df = model.predict(df, terms, "estimate")
        predicted = exp(least(greatest("estimate", lit(0.0)), lit(math.log(2**63))))
    df = df.select(
        "url", "address", "cost", "held_out", predicted.alias("predicted_cost")
    )
    return Predictions(df, "cost", "mean_absolute_error", median)


def predict_cuisines(listings: DataFrame) -> Predictions:
    """Predict primary cuisine for listings with liked dishes, using naive Bayes on dishes, menu and restaurant type."""
    primary_cuisine = get(token_list("cuisines"), 0).alias("cuisine")
    df = materialize(
        _build_examples(
            listings.filter(isnotnull("dish_liked")), primary_cuisine, food_terms()
        )
    )
    # Deduplicate examples so that dishes repeated across one restaurant's listings are not overweighted.
    labelled_df = df.filter(~col("held_out") & isnotnull("cuisine"))
    train_df = materialize(
        labelled_df.groupBy(col("cuisine").alias("label"), "terms").count()
    )
    label_counts = (
        train_df.groupBy("label")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "label")
    )
    model, majority_class = run_concurrently(
        listings.sparkSession,
        [lambda: fit_naive_bayes(train_df, smoothing=0.05), label_counts.first],
    )
    fallback = majority_class.label if majority_class else None
    predicted = coalesce("likeliest", lit(fallback)).alias("predicted_cuisine")
    df = model.predict(df, "likeliest").select(
        "url", "address", "cuisine", "held_out", predicted
    )
    return Predictions(df, "cuisine", "accuracy", fallback)


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings for all listings, including new and unrated ones, and store them with the holdout error."""
    return predict_ratings(read_listings(spark, data_dir)).store(
        open_warehouse(spark, output_dir)
    )


def impute_missing_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every listing's cost for two as a fallback for unparseable costs. Store the predictions and the
    holdout error.
    """
    return predict_costs(read_listings(spark, data_dir)).store(
        open_warehouse(spark, output_dir)
    )


def infer_primary_cuisine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a primary cuisine for every listing with liked dishes so that cuisine reports can include it. Store
    the predictions and the holdout accuracy.
    """
    return predict_cuisines(read_listings(spark, data_dir)).store(
        open_warehouse(spark, output_dir)
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rating, cost and cuisine models against their constant baselines on the holdout set."""
    listings = read_listings(spark, data_dir)
    jobs = [
        partial(predict, listings)
        for predict in (predict_ratings, predict_costs, predict_cuisines)
    ]
    return union_all(
        predictions.score() for predictions in run_concurrently(spark, jobs)
    )


def _build_examples(listings: DataFrame, target: Column, terms: Column) -> DataFrame:
    return repartition_if_small(listings).select(
        "url", "address", target, held_out().alias("held_out"), terms.alias("terms")
    )
