"""Tests for PII detection: the CRF against brute-force enumeration, and the patterns against reference regexes.

All names, addresses, numbers and keys are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from platemart.llm.chain_crf import ChainCrf
from platemart.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    personal_data_spans,
    redact_personal_data,
)
from platemart.llm.personal_examples import generate_seed_examples
from platemart.llm.personal_patterns import pattern_spans
from platemart.llm.span_tagger import Span
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    memory_below,
    table_rows,
    with_extra_columns,
)
from tests.support import row_multiset, make_df

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_seed_examples(spark))


def reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(digits)
            )
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return (
            max(map(int, value.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 10 <= len(digits) <= 15
        )

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda span: span[1],
    )


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(1, 3)
    offsets = np.array([0, 0, 1, 7, 7, 11, 16])
    crf.transitions[:] = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(16, 3)) + rng.choice([0, 3, 8], (16, 1)) * [1, 0, 0]
    best_labels = []
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in ((0, 1), (1, 7), (7, 11), (11, 16)):
        tokens, paths = np.arange(start, stop), list(
            product(range(3), repeat=stop - start)
        )
        scores = np.exp(
            [
                emissions[tokens, p].sum() + crf.transitions[(0, *p), (*p, 0)].sum()
                for p in paths
            ]
        )
        best_labels += paths[scores.argmax()]
        for path, probability in zip(paths, scores / scores.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)
    assert crf.decode(emissions, offsets).tolist() == best_labels
    for actual, expected in zip(
        crf.expectations(emissions, offsets), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected, abs=1e-5)


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a_@@...+-( \né",
        "1",
        "0255",
        "256",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+44 20 7946 0",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert sorted(pattern_spans(text)) == sorted(reference_spans(text))


def test_long_digit_and_domain_label_runs_use_bounded_memory():
    digits = "+" + "1" * 1_000_000
    address = "a@b" + ".c" * 500_000
    with memory_below(10):
        assert not list(pattern_spans(digits))
        assert list(pattern_spans(address)) == [Span("email", 0, len(address))]


def test_tagger_generalizes_to_held_out_examples(spark, tagger):
    held_out = generate_seed_examples(spark, seed=1).toArrow()
    expected = {
        (row_index, *Span(**span))
        for row_index, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    predicted = {
        (row_index, *span)
        for row_index, span in tagger.tag(held_out["text"].combine_chunks())
    }
    assert len(expected & predicted) > 0.85 * max(len(expected), len(predicted))


def test_redacts_personal_data_and_preserves_other_content(spark, tagger):
    long_runs = "a" * 500_000 + " " + "7" * 500_000
    redactions = {
        "Écrivez à zoe@mail.example, or 10.0.0.1.": "Écrivez à [EMAIL], or [IP].",
        "We met Mrs. Ottilie Quarn at 12 Juniper Street today.": "We met Mrs. [NAME] at [ADDRESS] today.",
        'Use token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here.': 'Use token = "[SECRET]" here.',
        "Please call (202) 555-0142 soon": "Please call [PHONE] soon",
        "sent from 10.0.0.17 4111111111111111 today": "sent from [IP] [CARD] today",
        "write to 4111111111111111@pay.example now": "write to [EMAIL] now",
        f"{long_runs}. then x@y.example": f"{long_runs}. then [EMAIL]",
    }
    clean_texts = [
        "Licensed under the Open Garden License, Version 2.0.",
        "order 4111111111111112 of 2024-05-01",
        *EDGE_CASE_TEXTS,
    ]
    extra_columns = ("spans", "pattern_spans")
    input_df = with_extra_columns(
        documents(spark, [*redactions, *clean_texts, *clean_texts]), *extra_columns
    )
    expected = enumerate([*redactions.values(), *clean_texts, *clean_texts])
    assert row_multiset(redact_personal_data(input_df, tagger)) == row_multiset(
        (*row, *extra_columns) for row in expected
    )
    assert find_personal_data(input_df, tagger).filter(
        "size(spans) > 0"
    ).count() == len(redactions)
    assert find_personal_data(input_df.limit(0), tagger).isEmpty()


@pytest.mark.parametrize("texts", [[None], ["", " "], ["x"], ["Mrs.", "Quarn"]])
def test_batches_with_few_or_no_tokens_have_no_spans(tagger, texts):
    assert not list(tagger.tag(pa.array(texts, pa.string())))


def test_tagger_learns_entity_types_from_training_data(spark):
    rows = [
        (f"my badge {number}, floor {number + 7}", [("badge", 9, 13)])
        for number in range(1000, 1030)
    ]
    rows += [
        (f"floor {number}, badge {number + 7}", [("badge", 18, 22)])
        for number in range(2000, 2030)
    ]
    rows += [
        (None, None),
        ("", []),
        ("no spans", None),
        ("odd spans", [None, (None, 0, 3)]),
    ]
    training_df = make_df(spark, EXAMPLES_SCHEMA, rows)
    assert list(fit_tagger(training_df).tag(pa.array(["floor 4711, badge 4712"]))) == [
        (0, ("badge", 18, 22))
    ]
    assert not list(fit_tagger(training_df.limit(0)).tag(pa.array(["badge 4712"])))
    with pytest.raises(ValueError, match="more than 100 bytes"):
        fit_tagger(training_df, max_text_bytes=100)


def test_query_keeps_all_pattern_matches_and_does_not_tag_plain_prose(
    spark, sample_data
):
    texts = {
        row["doc_id"]: row["text"]
        for row in table_rows(sample_data / "sf0.01", "documents")
    }
    rows = personal_data_spans(spark, str(sample_data / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9]", texts[row.doc_id]) or not row.spans
