"""Test Naive Bayes predictions against a pure-Python reference and check the shuffle volume of scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from platemart.operators import naive_bayes
from platemart.operators.naive_bayes import fit_naive_bayes
from tests.support import row_multiset, make_df, shuffles_in

EXAMPLES = "label string, terms array<string>"
ROWS = "id bigint, terms array<string>"


def reference_prediction(
    examples: list[tuple[str, list[str]]], terms: list[str], smoothing: float
) -> str | None:
    counts = Counter(
        (label, term) for label, example_terms in examples for term in example_terms
    )
    vocabulary = {term for _, term in counts}
    known_terms = [term for term in terms if term in vocabulary]

    def score(label: str) -> float:
        lengths = [
            len(example_terms)
            for example_label, example_terms in examples
            if example_label == label
        ]
        denominator = sum(lengths) + smoothing * len(vocabulary)
        return math.log(len(lengths)) + math.fsum(
            math.log((counts[label, term] + smoothing) / denominator)
            for term in known_terms
        )

    return max(
        sorted({label for label, term in counts if term in known_terms}),
        key=score,
        default=None,
    )


@pytest.mark.parametrize("broadcast_weights", [0, 60, 10_000])
def test_predictions_do_not_depend_on_broadcast_limit(
    spark, no_broadcast, monkeypatch, broadcast_weights
):
    monkeypatch.setattr(naive_bayes, "_BROADCAST_WEIGHTS", broadcast_weights)
    rng = random.Random(1)

    def sample_terms() -> list[str]:
        return sorted(
            {f"term {int(400 ** rng.random())}" for _ in range(rng.randint(1, 6))}
        )

    examples = [(f"class {rng.randrange(12)}", sample_terms()) for _ in range(300)] + [
        ("b", ["tie"]),
        ("a", ["tie"]),
    ]
    rows = list(
        enumerate(
            [*(sample_terms() for _ in range(200)), [], ["unknown"], ["tie"], ["tie"]]
        )
    )
    model = fit_naive_bayes(make_df(spark, EXAMPLES, examples), smoothing=0.05)
    expected = [
        (row_id, reference_prediction(examples, terms, 0.05)) for row_id, terms in rows
    ]
    assert row_multiset(
        model.predict(make_df(spark, ROWS, rows), "label")
    ) == row_multiset(expected)


def test_term_shared_by_all_classes_does_not_cause_shuffle_fan_out(spark, no_broadcast):
    examples = [(f"class {i % 100}", ["common", f"rare {i}"]) for i in range(1000)]
    model = fit_naive_bayes(make_df(spark, EXAMPLES, examples), smoothing=0.05)
    with shuffles_in(naive_bayes) as shuffle_counts:
        predictions_df = model.predict(make_df(spark, EXAMPLES, examples), "predicted")
    assert predictions_df.filter("label = predicted").count() == len(examples)
    assert sum(shuffle_counts) < 10 * len(examples)


def test_non_broadcast_weights_are_not_shuffled_per_row(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(naive_bayes, "_BROADCAST_WEIGHTS", 0)
    rng = random.Random(1)
    vocabulary = [f"term {i}" for i in range(40)]
    rows = [
        (row_id, rng.sample(vocabulary, 4))
        for row_id in range(500 * spark.sparkContext.defaultParallelism)
    ]

    def measure_shuffle_bytes(n_classes: int) -> int:
        examples = [(f"class {i}", vocabulary) for i in range(n_classes)]
        model = fit_naive_bayes(make_df(spark, EXAMPLES, examples), smoothing=0.05)
        with shuffles_in(naive_bayes, "shuffleBytesWritten") as shuffle_bytes:
            predictions_df = model.predict(make_df(spark, ROWS, rows), "label")
        assert predictions_df.filter("label = 'class 0'").count() == len(rows)
        return sum(shuffle_bytes)

    assert measure_shuffle_bytes(50) < 1.5 * measure_shuffle_bytes(5)


def test_predictions_do_not_depend_on_block_size(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(naive_bayes, "_BLOCK_ENTRIES", 200)
    rng = random.Random(2)
    vocabulary = [f"term {i}" for i in range(300)]
    examples = [
        (f"class {rng.randrange(12)}", rng.sample(vocabulary, rng.randint(1, 6)))
        for _ in range(400)
    ]
    rows = list(
        enumerate(
            [
                *(rng.sample(vocabulary, 4) for _ in range(300)),
                ["term 1"],
                ["term 1", None],
            ]
        )
    )
    model = fit_naive_bayes(make_df(spark, EXAMPLES, examples), smoothing=0.05)
    expected = [
        (row_id, reference_prediction(examples, terms, 0.05)) for row_id, terms in rows
    ]
    assert row_multiset(
        model.predict(make_df(spark, ROWS, rows), "label")
    ) == row_multiset(expected)


def test_block_larger_than_summation_batch_is_fully_scored(spark):
    examples = [(f"class {i}", ["common", f"rare {i}"]) for i in range(3000)]
    model = fit_naive_bayes(make_df(spark, EXAMPLES, examples), smoothing=0.05)
    assert (
        model.predict(make_df(spark, EXAMPLES, examples), "predicted")
        .filter("label = predicted")
        .count()
        == 3000
    )


@pytest.mark.parametrize("examples", [[], [("a", [])], [("a", ["other"])]])
def test_predicts_null_for_rows_without_known_terms(spark, examples):
    model = fit_naive_bayes(make_df(spark, EXAMPLES, examples), smoothing=0.05)
    rows = [(1, ["unknown"]), (2, []), (3, None)]
    assert row_multiset(
        model.predict(make_df(spark, ROWS, rows), "label")
    ) == row_multiset([(1, None), (2, None), (3, None)])
    assert model.predict(make_df(spark, ROWS, []), "label").isEmpty()
