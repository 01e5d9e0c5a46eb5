"""Tests for the array helpers used by the operators."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.compute as pc

from platemart.llm.batches import slice_batch, with_arrow_columns
from platemart.llm.words import NON_WHITESPACE_CLASSES, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_tuples


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(0)
    near_duplicates = ["a" * n for n in range(1, 40)] + [
        "a\0",
        "a\0\0",
        "12345678abcdefgh",
        "abcdefgh12345678",
        "A",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(near_duplicates),
        "x",
        "y",
        " ".join(rng.choices(random_words(rng, 500), k=2000)),
    ]
    words = Words.of(pa.array(["cut off", *texts])[1:], NON_WHITESPACE_CLASSES)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slice_batch_respects_byte_limit_and_preserves_rows():
    texts = pa.array(["x" * 10] * 100 + ["y" * 5000] + [None] * 3)
    slices = list(slice_batch(texts, 200))
    assert pa.concat_arrays(slices) == texts
    assert all(
        len(batch_slice) == 1 or batch_slice.nbytes <= 200 for batch_slice in slices
    )


def test_arrow_columns_overwrite_existing_columns_and_are_evaluated_once(spark):
    docs_df = with_extra_columns(
        documents(spark, ["ab", None]), "size", "_computed", "input0", "a.b"
    )
    result_df = with_arrow_columns(
        docs_df, lambda texts: [pc.binary_length(texts)], "size bigint", "text"
    )
    assert collect_tuples(result_df) == [
        (0, "ab", 2, "_computed", "input0", "a.b"),
        (1, None, None, "_computed", "input0", "a.b"),
    ]
    assert get_physical_plan(result_df.filter("size > 1")).count("ArrowEvalPython") == 1
