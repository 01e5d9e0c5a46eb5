"""Ridge regression on sets of categorical terms, such as ``["city=east", "cuisine=thai"]``.

Every term gets a coefficient (its effect), regardless of vocabulary size. The most frequent terms often co-occur and
are fitted jointly. Long-tail terms stay in a DataFrame and are each fitted to their partial residuals, alternating
with the joint fit. Both steps reduce the same penalised loss (backfitting: Buja, Hastie and Tibshirani, 1989).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    sort_array,
)

from platemart.functions.digests import hash_128
from platemart.operators.joins import skew_join
from platemart.sources.scratch import materialize, release

# Constant term added to every example. Its effect is the intercept.
_INTERCEPT_TERM = ""
_PATTERN_KEY = ("pattern_high", "pattern_low")


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts an intercept plus the effect of each of a row's terms. Out-of-vocabulary terms are ignored."""

    vectorizer: CountVectorizerModel
    regression: LinearRegressionModel
    common: DataFrame
    tail: DataFrame | None

    def predict(self, df: DataFrame, terms: Column, output_col: str) -> DataFrame:
        """Add the prediction for each row's distinct ``terms`` as ``output_col``."""
        predictions_df = self._jointly(
            _with_tail_effects(df.withColumn("terms", terms), self.tail)
        )
        return predictions_df.select(
            *df.columns, (col("prediction") + col("tail_effect")).alias(output_col)
        )

    def effects(self) -> DataFrame:
        """Return ``(term, examples, effect)`` for each term."""
        features_df = self.vectorizer.transform(
            self.common.withColumn("terms", array("term"))
        )
        common_df = self.regression.transform(features_df).select(
            "term", "examples", col("prediction").alias("effect")
        )
        return common_df if self.tail is None else common_df.unionByName(self.tail)

    def _jointly(self, df: DataFrame) -> DataFrame:
        with_intercept_df = df.withColumn(
            "terms", array_append("terms", _INTERCEPT_TERM)
        )
        return self.regression.transform(self.vectorizer.transform(with_intercept_df))

    def _refit_tail(self, patterns_df: DataFrame, penalty: float) -> AdditiveModel:
        """Update all tail effects simultaneously. Terms in the same pattern split its residual to avoid overshooting."""
        residual = col("label") - col("prediction") - col("tail_effect")
        sums_df = (
            self._jointly(patterns_df)
            .select(
                explode("terms").alias("term"),
                "weight",
                "tail_terms",
                residual.alias("residual"),
            )
            .groupBy("term")
            .agg(
                *(
                    F.sum(col("weight") * col(name)).alias(name)
                    for name in ("residual", "tail_terms")
                )
            )
        )
        step = (col("residual") - penalty * col("effect")) / (
            col("tail_terms") + penalty
        )
        updated_df = self.tail.join(sums_df, "term").select(
            "term", "examples", (col("effect") + step).alias("effect")
        )
        return replace(self, tail=materialize(updated_df))


def fit_additive_model(
    training_df: DataFrame,
    terms: Column,
    label: Column,
    *,
    penalty: float = 1.0,
    joint_terms: int = 1024,
    num_iterations: int = 4,
) -> AdditiveModel | None:
    """Minimise the squared errors plus ``penalty`` times the squared effects. The intercept is not penalised.

    ``terms`` is an array of distinct, non-empty strings. Rows with a null label are ignored; returns None if no rows
    remain. Only the ``joint_terms`` most frequent terms are collected to the driver. If there are no other terms,
    the solution is exact; otherwise it is approximated in ``num_iterations`` backfitting iterations.

    Examples with the same terms are aggregated into one weighted mean, which has the same solution. The penalty is
    encoded as one pseudo-observation per term that shrinks its effect towards zero, because MLlib's built-in
    regularisation is rescaled by the data.
    """
    patterns_df = materialize(
        training_df.select(sort_array(terms).alias("terms"), label.alias("label"))
        .groupBy("terms")
        .agg(avg("label").alias("label"), count("label").alias("weight"))
        .filter(col("weight") > 0)
    )
    term_counts = patterns_df.select(explode("terms").alias("term"), "weight").groupBy(
        "term"
    )
    term_counts = term_counts.agg(F.sum("weight").alias("examples"))
    top_terms = (
        term_counts.orderBy(desc("examples"), "term").limit(joint_terms).toArrow()
    )
    if len(top_terms) == 0:
        return None

    common_df = training_df.sparkSession.createDataFrame(top_terms).coalesce(1)
    priors_df = common_df.select(array("term"), lit(0.0), lit(penalty))
    vectorizer = CountVectorizerModel.from_vocabulary(
        [_INTERCEPT_TERM, *top_terms["term"].to_pylist()], "terms", "features"
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=1000, tol=1e-14
    )

    def fit_common_terms(
        adjusted_df: DataFrame, tail_df: DataFrame | None
    ) -> AdditiveModel:
        residuals_df = adjusted_df.select(
            array_append("terms", _INTERCEPT_TERM),
            col("label") - col("tail_effect"),
            "weight",
        )
        features_df = vectorizer.transform(
            residuals_df.toDF("terms", "label", "weight").union(priors_df)
        )
        return AdditiveModel(vectorizer, estimator.fit(features_df), common_df, tail_df)

    if len(top_terms) < joint_terms:
        return fit_common_terms(_with_tail_effects(patterns_df, None), None)
    tail_df = materialize(
        term_counts.join(common_df, "term", "left_anti").withColumn("effect", lit(0.0))
    )
    for _ in range(num_iterations):
        adjusted_df = materialize(_with_tail_effects(patterns_df, tail_df))
        model = fit_common_terms(adjusted_df, tail_df)._refit_tail(adjusted_df, penalty)
        release(adjusted_df, tail_df)
        tail_df = model.tail
    return model


def _with_tail_effects(df: DataFrame, tail_df: DataFrame | None) -> DataFrame:
    """Add columns for the number of tail terms in each row and the sum of their effects."""
    if tail_df is None:
        return df.withColumns({"tail_terms": lit(0), "tail_effect": lit(0.0)})
    keyed_df = df.withColumns(dict(zip(_PATTERN_KEY, hash_128("terms"))))
    exploded_df = (
        keyed_df.select(*_PATTERN_KEY, "terms")
        .distinct()
        .select(*_PATTERN_KEY, explode("terms").alias("term"))
    )
    tail_totals = skew_join(exploded_df, tail_df, ["term"]).groupBy(*_PATTERN_KEY)
    tail_totals = tail_totals.agg(
        count("*").alias("tail_terms"), F.sum("effect").alias("tail_effect")
    )
    return (
        skew_join(keyed_df, tail_totals, _PATTERN_KEY, "left")
        .drop(*_PATTERN_KEY)
        .fillna(0, ["tail_terms", "tail_effect"])
    )
