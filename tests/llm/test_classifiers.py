"""Test the toxicity and quality classifiers on held-out rows and against their definitions. Texts are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platemart.llm.factorisation_machine import FactorisationMachine, SparseRows
from platemart.llm.quality_classifier import (
    fit_quality_model,
    quality_scores,
    score_quality,
)
from platemart.llm.text_cnn import NetworkConfig, TextCnn
from platemart.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
    toxicity_scores,
)
from platemart.llm.training import (
    SampleLimits,
    binary_labels,
    sample_labelled_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table_rows,
    with_extra_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_cnn_learns_toxic_phrase_of_individually_benign_words():
    rng = random.Random(0)
    vocabulary = random_words(rng, 30)

    def make_example(label: int) -> str:
        before, between, after = (rng.choices(vocabulary, k=3) for _ in range(3))
        return " ".join(
            [
                *before,
                "rotten",
                *(["soup", *between] if label else [*between, "soup"]),
                *after,
            ]
        )

    labels = np.arange(800) % 2
    texts = pa.array(map(make_example, labels))
    model = TextCnn(NetworkConfig(hash_bits=12, steps=1000)).fit(
        texts[:600], labels[:600]
    )
    assert np.mean((model.score(texts[600:]) >= 0.7) == labels[600:]) > 0.95


def test_cnn_detects_word_anywhere_in_long_text_without_affecting_adjacent_rows():
    rng = random.Random(1)
    vocabulary = random_words(rng, 200)
    labels = np.arange(300) % 2
    word_lists = (
        rng.choices(vocabulary, k=20) + ["blargh"] * label for label in labels
    )
    texts = [" ".join(rng.sample(words, len(words))) for words in word_lists]
    model = TextCnn(NetworkConfig(steps=150)).fit(pa.array(texts), labels)
    filler = " ".join(rng.choices(vocabulary, k=40_000))
    test_texts = [
        filler,
        f"{filler} BLARGH!",
        "",
        f"blargh {filler}",
        None,
        f"{filler} blargh {filler}",
    ]
    scores = model.score(pa.array(test_texts))
    assert (scores > 0.5).tolist() == [False, True] * 3
    assert scores == pytest.approx(
        [model.score(pa.array([text], pa.string()))[0] for text in test_texts], abs=1e-5
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(20, rank=3)
    model.weights[:], model.factors[:] = rng.normal(size=20), rng.normal(size=(20, 3))
    features = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    entries = list(zip(features, values))
    pairwise_sum = sum(
        model.factors[f] @ model.factors[g] * x * y
        for (f, x), (g, y) in combinations(entries, 2)
    )
    logits = model.logits(SparseRows(np.array([0, 0, 9, 9]), features, values))
    assert logits == pytest.approx(
        [0, model.weights[features] @ values + pairwise_sum, 0], abs=1e-4
    )


def test_quality_model_learns_word_source_interaction(spark):
    rng = random.Random(2)
    cases = [
        (rng.choice(["import", "verse"]), rng.choice(["code", None]))
        for _ in range(800)
    ]
    rows = [
        (n, f"{word} {random_words(rng, 1)[0]}", source)
        for n, (word, source) in enumerate(cases)
    ]
    labels = [int((word == "import") == (source == "code")) for word, source in cases]
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    model = fit_quality_model(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(n, labels[n], 0) for n in range(600)]),
        ["source"],
    )
    held_out = score_quality(docs_df.filter("doc_id >= 600"), model).collect()
    assert np.mean([(row.score > 0.5) == labels[row.doc_id] for row in held_out]) > 0.95


def test_sample_is_bounded_untruncated_and_deduplicated(spark):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, 40)) for _ in range(50)]
    docs_df = documents(
        spark, texts + [texts[0]] * 50 + [f"{texts[1]} {n}" for n in range(50)]
    ).toDF("id", "text")
    labels_df = binary_labels(
        make_df(spark, LABELS_SCHEMA, [(n, 1, 1) for n in range(150)]),
        "doc_id",
        "toxic",
    )
    assert (
        len(
            sample_labelled_documents(docs_df.union(docs_df), labels_df, SampleLimits())
        )
        == 50
    )
    assert (
        0
        < len(sample_labelled_documents(docs_df, labels_df, SampleLimits(rows=7)))
        <= 7
    )
    sampled_texts = sample_labelled_documents(
        docs_df, labels_df, SampleLimits(text_bytes=2000)
    )["text"].to_pylist()
    assert 0 < len("".join(sampled_texts).encode()) <= 2000 and all(
        len(text.split()) >= 40 for text in sampled_texts
    )
    assert (
        sample_labelled_documents(
            docs_df.repartition(3), labels_df, SampleLimits(text_bytes=2000)
        )["text"].to_pylist()
        == sampled_texts
    )


def test_thresholds_are_calibrated_per_language(spark):
    # Language -> (non-toxic score, toxic score, rows per class).
    languages = {
        "low": (0.1, 0.35, 30),
        "high": (0.85, 1.0, 30),
        "clear": (0, 1, 30),
        "rare": (0, 0.2, 5),
    }
    cases = [(None, 0.9, 1)]
    for lang, (non_toxic_score, toxic_score, count) in languages.items():
        cases += [
            (lang, float(non_toxic_score), 0),
            (lang, float(toxic_score), 1),
        ] * count
    scored_df = make_df(
        spark,
        "doc_id bigint, lang string, score double",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, 0, case[2]) for n, case in enumerate(cases)]
    )
    flagged_df = flag_toxic(
        with_extra_columns(scored_df, "threshold", "flagged"),
        calibrate_thresholds(scored_df, labels_df),
    )
    rows = flagged_df.collect()
    expected_thresholds = {
        "low": 0.35,
        "high": 0.86,
        "clear": 0.7,
        "rare": 0.7,
        None: 0.7,
    }
    assert {row.lang: row.threshold for row in rows} == expected_thresholds
    assert all(
        row.flagged == cases[row.doc_id][2] for row in rows if row.lang != "rare"
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)],
)
def test_classifiers_handle_edge_case_rows_and_labels(spark, fit, score):
    docs_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "word " * 300_000]),
        "score",
        "label",
        "rank",
        "metadata",
    )
    labels = [
        (0, 1, 1),
        (1, 0, 0),
        (4, 0, 0),
        (4, 1, 1),
        (5, None, None),
        (6, 0, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    model = fit(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    scores = [
        row.score
        for row in score(docs_df.union(docs_df), model).orderBy("doc_id").collect()
    ]
    assert len(scores) == 18 and all(0 <= value <= 1 for value in scores)
    assert scores[::2] == pytest.approx(scores[1::2], abs=1e-6) and scores[
        0
    ] == pytest.approx(scores[2], abs=1e-6)
    assert score(docs_df.limit(0), model).isEmpty()
    assert {
        row.score
        for row in score(
            docs_df, fit(docs_df, make_df(spark, LABELS_SCHEMA, []))
        ).collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold"),
    [(toxicity_scores, "toxic", (3, 1), 0.7), (quality_scores, "quality", (5, 0), 0.3)],
)
def test_queries_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_data, tmp_path, query, label, fold, threshold
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    true_labels = {
        row["doc_id"]: row[label] for row in table_rows(sample_data / "sf0.1", "labels")
    }
    # Invert the held-out labels so that leaking them into training would fail the accuracy check.
    corrupted_labels = [
        {"doc_id": doc_id, label: value ^ is_held_out(doc_id)}
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        sample_data / "sf0.1" / "documents.parquet"
    )

    rows = query(spark, str(tmp_path)).collect()
    assert (
        len({row.doc_id for row in rows})
        == pq.read_metadata(tmp_path / "documents.parquet").num_rows
        == len(rows)
    )
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (row.score >= threshold)
        for row in rows
    )
    for value in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in held_out_rows]) > 0.85
