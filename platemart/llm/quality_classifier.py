"""Text quality scoring with a factorisation machine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, floor, lit, log2, octet_length, xxhash64

from platemart.llm.batches import slice_batch, with_arrow_columns
from platemart.llm.factorisation_machine import FactorisationMachine, SparseRows
from platemart.llm.quality_features import N_FEATURES, extract_quality_features
from platemart.llm.tables import read_table
from platemart.llm.training import (
    Fold,
    SampleLimits,
    binary_labels,
    sample_labelled_documents,
    select_predictions,
    sigmoid,
)
from platemart.operators.sizing import repartition_if_small

DEFAULT_THRESHOLD = 0.3
HOLDOUT_FOLD = Fold(modulus=5, remainder=0)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine, whose size depends only on its rank, and its required metadata columns."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    bound: SampleLimits = SampleLimits(),
    rank: int = 8,
    steps: int = 500,
    seed: int = 0,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a quality model on the labelled documents, sampled down to the limits in ``bound``.

    The model learns pairwise interactions between words, structural statistics and the values of the ``metadata``
    columns, where null is a distinct value. Null labels and ids are skipped, texts are deduplicated, and an id with
    conflicting labels counts as positive. Without training data, every text scores 0.5.
    """
    inputs = documents.select(id, text, _metadata_hashes(metadata)).toDF(
        "id", "text", "metadata"
    )
    sample = sample_labelled_documents(inputs, binary_labels(labels, id, label), bound)
    fm = FactorisationMachine(N_FEATURES, rank)
    if len(sample):
        chunks = (
            chunk for batch in sample.to_batches() for chunk in slice_batch(batch)
        )
        features = SparseRows.stacked(
            [
                extract_quality_features(chunk["text"], chunk["metadata"])
                for chunk in chunks
            ]
        )
        fm.fit(features, sample["label"].to_numpy(), steps, seed)
    return QualityModel(fm, tuple(metadata))


def score_quality(
    documents: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1. Texts are never truncated, and null is scored as an empty string."""
    broadcast_fm = documents.sparkSession.sparkContext.broadcast(model.machine)

    def score(texts: pa.Array, metadata: pa.Array) -> list:
        return [
            sigmoid(
                broadcast_fm.value.logits(extract_quality_features(texts, metadata))
            )
        ]

    return with_arrow_columns(
        repartition_if_small(documents),
        score,
        "score double",
        text,
        _metadata_hashes(model.metadata),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 20% holdout fold.

    The only metadata feature is the text's size class, so a document's score does not depend on its source.
    """
    size_class = floor(log2(octet_length("text")))
    documents = read_table(spark, data_dir, "documents").withColumn(
        "size_class", size_class
    )
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~HOLDOUT_FOLD.holds("doc_id")
    )
    model = fit_quality_model(documents, train_labels, ["size_class"])
    return select_predictions(
        score_quality(documents, model), HOLDOUT_FOLD, DEFAULT_THRESHOLD
    )


def _metadata_hashes(columns: Sequence[str]) -> Column:
    return array(*(xxhash64(lit(name), name) for name in columns)).cast("array<bigint>")
