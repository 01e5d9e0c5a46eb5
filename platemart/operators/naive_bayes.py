"""Multinomial naive Bayes on sets of terms. The model is a DataFrame, so it scales to any number of terms and classes.

A direct join to the weights would shuffle each distinct set of terms (a pattern) once per matching term and class,
and the number of classes per term grows with the training data. Patterns are therefore scored in blocks. Each block
receives the weights of a term only once, regardless of how many of its patterns contain that term.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from platemart.functions.digests import hash_128
from platemart.operators.joins import skew_join
from platemart.sources.scratch import materialize, materialize_all, release
from platemart.sources.shipping import ship_library

_PATTERN_KEY = ("pattern_high", "pattern_low")
# Log scores are fixed-point integers in this unit, so sums, and hence ties, do not depend on summation order.
_SCORE_UNIT = 1e-9
# Maximum number of weights to broadcast, regardless of model size.
_BROADCAST_WEIGHTS = 2**18
# Terms with at most this many classes cause too little fan-out to be worth broadcasting.
_NARROW_TERM_THRESHOLD = 4
# Approximate limit on entries per task: the terms of a block's patterns, plus the weights of those terms.
_BLOCK_ENTRIES = 2**22
# Approximate number of gains that a task sums per batch.
_GAINS_PER_BATCH = 2**16


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``weights`` has one row per ``term``, with the ``classes`` it occurred in, sorted by
    ``label``. ``breadth`` is the number of those classes.

    A class's score is its ``prior``, plus ``unseen`` for each of a row's in-vocabulary terms, plus the ``gain`` of
    each term that occurred in that class. A row is therefore scored only against classes it shares a term with.
    """

    weights: DataFrame

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Replace each row's distinct ``terms`` with the most likely class sharing a term, or null if none does."""
        ship_library(rows.sparkSession)
        keyed_df = rows.withColumns(dict(zip(_PATTERN_KEY, hash_128("terms"))))
        patterns = materialize(
            keyed_df.select(
                *_PATTERN_KEY, array_compact("terms").alias("terms")
            ).distinct()
        )
        num_blocks = self._blocks_for(patterns)
        schema = patterns.select(*_PATTERN_KEY).schema.toNullable()
        schema = schema.add(
            "label",
            self.weights.schema["classes"].dataType.elementType["label"].dataType,
        )
        predictions_df = materialize(
            patterns.select("*", _block(num_blocks))
            .repartitionById(num_blocks, "block")
            .groupBy("block")
            .cogroup(self._weights_by_block(patterns, num_blocks).groupBy("block"))
            .applyInArrow(_predict_block, schema)
            .withColumnRenamed("label", output_col)
        )
        release(patterns)
        return skew_join(
            keyed_df.drop("terms"), predictions_df, _PATTERN_KEY, "left"
        ).drop(*_PATTERN_KEY)

    def _blocks_for(self, patterns: DataFrame) -> int:
        """Return the block count: the smallest multiple of the core count that keeps blocks within ``_BLOCK_ENTRIES``."""
        term_counts_df = (
            patterns.select(explode("terms").alias("term")).groupBy("term").count()
        )
        frequency_bins = (
            term_counts_df.join(self.weights.select("term", "breadth"), "term", "left")
            .groupBy(F.pow(2, ceil(log2("count"))))
            .agg(F.sum("count"), F.sum(zeroifnull("breadth")))
            .collect()
        )
        num_blocks = num_cores = patterns.sparkSession.sparkContext.defaultParallelism
        # A term's weights are replicated to at most as many blocks as there are patterns containing it.
        while (
            sum(
                num_terms + num_weights * min(max_freq, num_blocks)
                for max_freq, num_terms, num_weights in frequency_bins
            )
            > num_blocks * _BLOCK_ENTRIES
        ):
            num_blocks += num_cores
        return num_blocks

    def _weights_by_block(self, patterns: DataFrame, num_blocks: int) -> DataFrame:
        """Return the ``classes`` of each block's in-vocabulary terms, partitioned by block.

        The weights of the terms with the most classes are broadcast and joined after the last shuffle.
        """
        is_broad = col("breadth") >= self._least_broadcast_breadth()
        broad_df = self.weights.filter(is_broad).select(
            "term", col("classes").alias("broad")
        )
        narrow_df = self.weights.filter(~is_broad).select(
            "term", col("classes").alias("narrow")
        )
        block_terms_df = patterns.select(
            _block(num_blocks), explode("terms").alias("term")
        ).distinct()
        # Force a sort-merge join: weights are much larger in memory than on disk, so must not be auto-broadcast.
        return (
            block_terms_df.join(narrow_df.hint("merge"), "term", "left")
            .repartitionById(num_blocks, "block")
            .join(broadcast(broad_df), "term", "left")
            .select("block", "term", coalesce("narrow", "broad").alias("classes"))
            .filter(isnotnull("classes"))
        )

    def _least_broadcast_breadth(self) -> int:
        """Return the minimum ``breadth`` to broadcast, such that all weights at or above it fit in one broadcast."""
        # Safe to collect: w weights have fewer than sqrt(2 * w) distinct breadths.
        histogram = sorted(
            self.weights.groupBy("breadth").count().collect(), reverse=True
        )
        running_totals = accumulate(
            breadth * num_terms for breadth, num_terms in histogram
        )
        excluded_breadths = (
            breadth
            for (breadth, _), total in zip(histogram, running_totals)
            if total > _BROADCAST_WEIGHTS
        )
        return max(next(excluded_breadths, 0), _NARROW_TERM_THRESHOLD) + 1


def fit_naive_bayes(training_df: DataFrame, smoothing: float) -> NaiveBayes:
    """Fit a model on rows with a ``label`` and an array of distinct ``terms``. ``smoothing`` is added to each count."""
    term_counts_df, class_counts_df = materialize_all(
        training_df.select("label", explode("terms").alias("term"))
        .groupBy("term", "label")
        .count(),
        training_df.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size("terms")).alias("mentions")
        ),
    )
    vocab_size = term_counts_df.select("term").distinct().count()
    log_weights = {
        "prior": log("examples"),
        "unseen": log(smoothing / (col("mentions") + smoothing * vocab_size)),
        "gain": log1p(col("count") / smoothing),
    }
    weight = struct(
        "label",
        *(
            (value / _SCORE_UNIT).cast("bigint").alias(name)
            for name, value in log_weights.items()
        ),
    )
    weights = materialize(
        skew_join(term_counts_df, class_counts_df, ["label"])
        .repartition("term")
        .groupBy("term")
        .agg(
            count("*").alias("breadth"),
            sort_array(collect_list(weight)).alias("classes"),
        )
    )
    release(term_counts_df, class_counts_df)
    return NaiveBayes(weights)


def _block(num_blocks: int) -> Column:
    return pmod(_PATTERN_KEY[0], lit(num_blocks)).cast("int").alias("block")


def _predict_block(patterns: pa.Table, weights: pa.Table) -> pa.Table:
    """Predict the class of each pattern in a block that has an in-vocabulary term. Ties go to the smallest label."""
    classes = weights["classes"].combine_chunks()
    labels, *log_weights = classes.flatten().flatten()
    prior, unseen, gain = (values.to_numpy() for values in log_weights)
    sorted_labels = pc.unique(labels).sort()
    label_codes = pc.index_in(labels, sorted_labels).to_numpy()
    offsets = classes.offsets.to_numpy()

    term_matches = pc.index_in(pc.list_flatten(patterns["terms"]), weights["term"])
    pattern_idx = pc.list_parent_indices(patterns["terms"]).filter(
        term_matches.is_valid()
    )
    term_idx = term_matches.drop_null()
    pattern_idx = pattern_idx.to_numpy()
    term_idx = term_idx.to_numpy()
    known_term_counts = np.bincount(pattern_idx)
    class_counts = np.diff(offsets)[term_idx]
    pattern_starts = _run_starts(pattern_idx)
    gain_offsets = np.cumsum(class_counts) - class_counts
    batch_starts = pattern_starts[
        _run_starts(gain_offsets[pattern_starts] // _GAINS_PER_BATCH)
    ]

    predictions = np.zeros(len(patterns), np.int64)
    for start, end in pairwise([*batch_starts, len(term_idx)]):
        shifts = offsets[term_idx[start:end]] - (
            gain_offsets[start:end] - gain_offsets[start]
        )
        weight_idx = np.repeat(shifts, class_counts[start:end]) + np.arange(
            class_counts[start:end].sum()
        )
        pair_keys = (
            np.repeat(
                pattern_idx[start:end] * len(sorted_labels), class_counts[start:end]
            )
            + label_codes[weight_idx]
        )
        order = np.argsort(pair_keys, kind="stable")
        pair_keys = pair_keys[order]
        weight_idx = weight_idx[order]
        pair_starts = _run_starts(pair_keys)
        pair_pattern_idx = pair_keys[pair_starts] // len(sorted_labels)
        pair_weight_idx = weight_idx[pair_starts]
        scores = (
            prior[pair_weight_idx]
            + unseen[pair_weight_idx] * known_term_counts[pair_pattern_idx]
            + np.add.reduceat(gain[weight_idx], pair_starts)
        )
        best_idx = _argmax_per_group(pair_pattern_idx, scores)
        predictions[pair_pattern_idx[best_idx]] = label_codes[pair_weight_idx[best_idx]]
    return (
        patterns.select(_PATTERN_KEY)
        .take(pattern_idx[pattern_starts])
        .append_column(
            "label", sorted_labels.take(predictions[pattern_idx[pattern_starts]])
        )
    )


def _argmax_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. ``groups`` must be sorted in ascending order."""
    starts = _run_starts(groups)
    maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_idx = np.flatnonzero(values == maxima)
    return max_idx[_run_starts(groups[max_idx])]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each value in an ascending, non-negative array."""
    return np.flatnonzero(np.diff(values, prepend=-1) > 0)
