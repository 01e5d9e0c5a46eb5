"""Model evaluation on a holdout set of listings."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, length, lit, sqrt

from platemart.model import BIGINT, DOUBLE, TEXT, Table
from platemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores",
    {
        "target": TEXT,
        "metric": TEXT,
        "held_out_rows": BIGINT,
        "model": DOUBLE,
        "baseline": DOUBLE,
    },
)
_HOLDOUT_MODULUS = 5
_METRICS = {
    "root_mean_squared_error": lambda actual, predicted: sqrt(
        avg(F.pow(actual - predicted, 2))
    ),
    "mean_absolute_error": lambda actual, predicted: avg(F.abs(actual - predicted)),
    "accuracy": lambda actual, predicted: avg((actual == predicted).cast("int")),
}


def held_out() -> Column:
    """Check whether a listing is in the holdout set: about 20% of rows, selected by address length.

    Splitting by address keeps a restaurant's listings in the same split, which prevents data leakage.
    """
    return coalesce(length("address") % _HOLDOUT_MODULUS == 0, lit(False))


@dataclass(frozen=True)
class Predictions:
    """Per-listing predictions with their evaluation metric and baseline.

    ``rows`` contains url, address, the ``target`` column, ``held_out`` and ``predicted_<target>``. ``baseline``
    is the best constant prediction on the training set.
    """

    rows: DataFrame
    target: str
    metric: str
    baseline: float | str | None

    def score(self) -> DataFrame:
        """Return one row with the model and baseline metrics on holdout listings with a non-null target."""
        actual = col(self.target)
        metric_fn = _METRICS[self.metric]
        return self.rows.filter(col("held_out") & actual.isNotNull()).agg(
            lit(self.target).alias("target"),
            lit(self.metric).alias("metric"),
            count("*").alias("held_out_rows"),
            metric_fn(actual, col(f"predicted_{self.target}")).alias("model"),
            metric_fn(actual, lit(self.baseline)).alias("baseline"),
        )

    def store(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite ``predicted_<target>s``, upsert this target's ``MODEL_SCORES`` row and return the predictions.

        The score is computed from the stored predictions, so inference runs only once.
        """
        table = Table(
            f"predicted_{self.target}s",
            {field.name: field.dataType for field in self.rows.schema},
        )
        with warehouse.change() as txn:
            stored = replace(self, rows=txn.replace(table, self.rows))
            other_scores = txn.read(MODEL_SCORES).filter(col("target") != self.target)
            scores = txn.replace(MODEL_SCORES, other_scores.unionByName(stored.score()))
        if log.isEnabledFor(logging.INFO):
            score_row = scores.filter(col("target") == self.target).first()
            log.info(
                "%s, %s on %d held-out listings: model %s, baseline %s", *score_row
            )
        return stored.rows
