"""Training utilities shared by the classifiers: size-limited sampling, holdout folds and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    octet_length,
    xxhash64,
)

from platemart.llm.batches import slice_batch
from platemart.llm.shingles import shingle_sets

# Bottom-k sketch size for three-word shingles. A text is a near-duplicate if most of its sketch was already seen.
_SKETCH_SHINGLES = 16


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of labelled rows and total text bytes in a training sample."""

    rows: int = 20_000
    text_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class Fold:
    """A deterministic split: the rows where ``crc32(id) % modulus == remainder``, with the id cast to a string."""

    modulus: int
    remainder: int

    def holds(self, id: str) -> Column:
        """Return whether each row is in the fold. False for null ids."""
        return (crc32(col(id).cast("string").cast("binary")) % self.modulus).eqNullSafe(
            self.remainder
        )


def binary_labels(labels: DataFrame, id: str, label: str) -> DataFrame:
    """Return one ``(id, label)`` row per labelled id. Null labels are ignored, and conflicts resolve to 1."""
    non_null = labels.select(
        col(id).alias("id"), (col(label).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return non_null.groupBy("id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect untruncated labelled documents in text hash order, up to ``limits``.

    ``documents`` must have ``id`` and ``text`` columns and may have others. ``labels`` comes from
    :func:`binary_labels`. Selection uses text lengths, so only the sampled texts leave their executors. A text larger
    than the total byte limit is never sampled. Exact and near-duplicates are removed, as a cluster of duplicates
    with the same label would make each of its rare words look predictive.
    """
    hashed = documents.withColumn("rank", xxhash64("text"))
    sizes = hashed.select(
        "id", "rank", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    candidates = (
        sizes.filter(col("size") <= limits.text_bytes)
        .join(labels, "id")
        .groupBy("rank")
        .agg(
            F.min("id").alias("id"),
            min_by("label", "id").alias("label"),
            F.max("size").alias("size"),
        )
        .orderBy("rank")
        .limit(limits.rows)
        .toArrow()
    )
    n_selected = np.count_nonzero(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
    selected = broadcast(
        documents.sparkSession.createDataFrame(
            candidates[:n_selected].drop_columns("size")
        )
    )
    sample = (
        hashed.join(selected, ["id", "rank"])
        .dropDuplicates(["rank"])
        .toArrow()
        .sort_by("rank")
    )
    return deduplicate_sample(sample)


def deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop rows whose ``text`` is a near-duplicate of earlier rows with the same ``label``."""
    seen: dict[int, set[int]] = {0: set(), 1: set()}
    is_new = []
    for chunk in (
        chunk for batch in sample.to_batches() for chunk in slice_batch(batch)
    ):
        for shingles, label in zip(
            shingle_sets(chunk["text"], 3), chunk["label"].to_pylist()
        ):
            sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
            is_new.append(2 * len(sketch & seen[label]) <= len(sketch))
            seen[label] |= sketch
    return sample.filter(pa.array(is_new, pa.bool_()))


def select_predictions(
    scored: DataFrame, holdout_fold: Fold, threshold: float, *extra_columns: str
) -> DataFrame:
    """Select ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 if ``score >= threshold``) and any extra columns."""
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        holdout_fold.holds("doc_id").alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )


def minibatches(
    n_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the row indices for each training step, reshuffling every epoch."""
    pending = np.zeros(0, np.int64)
    for _ in range(steps if n_rows else 0):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(n_rows)])
        yield pending[:batch_size]
        pending = pending[batch_size:]


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, params: list[np.ndarray], rate: float):
        self._arrays = params
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in params
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Perform one update, given a gradient for each parameter array."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, (first_moment, second_moment), gradient in zip(
            self._arrays, self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
