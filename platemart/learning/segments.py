"""Cluster restaurants into market segments by cost, rating and popularity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
)

from platemart.model import FACT, RESTAURANT
from platemart.sources.data_folder import DataFolder
from platemart.sources.scratch import materialize

_FEATURES = ("log_cost", "avg_rating", "log_votes")
# A standard deviation this small is floating-point error from averaging a constant feature.
_MIN_STDDEV = 1e-9


def fit_market_segments(
    facts: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each restaurant's mean log cost, rating and log votes, along with its k-means ``segment``.

    Uses only facts with a positive cost, a rating from 0 to 5 and a non-negative vote count. Features are scaled to
    unit variance, and constant features are ignored. Segments are numbered from 1 in ascending order of cost.
    """
    is_valid = (
        (col("cost_for_two") > 0) & col("rating").between(0, 5) & (col("votes") >= 0)
    )
    profiles = materialize(
        facts.filter(isnotnull(RESTAURANT.id) & is_valid)
        .groupBy(RESTAURANT.id)
        .agg(
            avg(log("cost_for_two")).alias("log_cost"),
            avg("rating").alias("avg_rating"),
            avg(log1p("votes")).alias("log_votes"),
        )
    )
    stddevs = profiles.agg(
        *(stddev_pop(name).alias(name) for name in _FEATURES)
    ).first()
    scaled_cols = [
        col(name) / stddevs[name]
        for name in _FEATURES
        if (stddevs[name] or 0) > _MIN_STDDEV
    ]
    if not scaled_cols:
        return profiles.withColumn("segment", lit(1))

    features_df = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    clusters_by_cost = sorted(range(len(centroids)), key=centroids.__getitem__)
    segment = array_position(lit(clusters_by_cost), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )


def segment_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the restaurants in the stored fact table into six market segments by cost, rating and popularity."""
    return fit_market_segments(DataFolder(spark, data_dir).read(FACT))
