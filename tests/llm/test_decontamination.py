"""Test the Wu-Manber search against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from platemart.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from platemart.llm.words import ALPHANUMERIC_CLASSES, Words
from platemart.llm.wu_manber import WindowIndex
from platemart.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    memory_below,
    random_words,
    table_rows,
    with_extra_columns,
)
from tests.support import row_multiset, make_df, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_hits(
    texts: list[str | None], items: list[tuple], width: int = 10
) -> list[tuple]:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_window[tuple(words[start : start + width])].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_window))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := item_ids_by_window.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


@pytest.mark.parametrize(("width", "pass_bytes"), [(10, 10**6), (6, 250), (1, 10**6)])
def test_hits_match_reference_on_small_vocabulary_in_single_or_multiple_passes(
    spark, width, pass_bytes
):
    rng = random.Random(width)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, make_text(rng.choice([5, 7, 9, 10, 11, 25]))) for item_id in range(20)
    ]
    items += [
        items[0],
        (3, make_text(12)),
        (None, make_text(6)),
        (30, None),
        (31, "?!"),
        (32, "one"),
        (33, "two words"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two",
        "words",
        *(make_text(rng.randrange(400)) for _ in range(150)),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        window_words=width,
        pass_bytes=pass_bytes,
    )
    expected = [
        (doc_id, *hits)
        for doc_id, hits in enumerate(reference_hits(texts, items, width))
    ]
    assert row_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == row_multiset(expected)


def test_large_benchmark_is_indexed_on_executors_and_corpus_is_scanned_once(
    spark, tmp_path, monkeypatch
):
    # The benchmark items and texts are synthetic.
    rng = random.Random(4)
    items = [(item_id, " ".join(random_words(rng, 12))) for item_id in range(40)]
    filler = " ".join(random_words(rng, 5000))
    texts = [f"{items[i][1]} {items[i - 1][1]} {filler}" for i in range(40)] + [
        "clean",
        None,
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    docs_df = documents(spark, texts).coalesce(1)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(
        WindowIndex,
        "__init__",
        lambda *_: pytest.fail("an index was built outside the tasks"),
    )
    with scratch.scratch_scope():
        result_df = find_contamination(docs_df, benchmark_df, pass_bytes=500)
        expected = [
            (doc_id, *hits) for doc_id, hits in enumerate(reference_hits(texts, items))
        ]
        assert row_multiset(
            result_df.select("doc_id", "n_words", "n_hit", "item_ids")
        ) == row_multiset(expected)
        assert (
            result_df.filter("size(spans) = 1 and spans[0].n_words = 24").count() == 40
        )
        assert len(list(tmp_path.rglob("index-*"))) > 5 and not list(
            tmp_path.rglob("*.parquet")
        )
    assert not list(tmp_path.iterdir())


def test_spans_locate_passage_at_both_ends_of_long_text(spark):
    rng = random.Random(0)
    passage = " ".join(random_words(rng, 14))
    text = f"{passage}! " + " ".join(random_words(rng, 300_000)) + f" 🍜, {passage}"
    result_df = find_contamination(
        documents(spark, [text]), make_df(spark, ITEMS_SCHEMA, [(1, passage)])
    )
    assert [text[span.start : span.end] for span in result_df.first().spans] == [
        passage,
        passage,
    ]


def test_search_memory_is_bounded_for_templated_items():
    format_question = "what is the sum of {} and {} in total".format
    index = WindowIndex(pa.array(format_question(n, n + 7) for n in range(2000)), 10)
    text = " ".join(
        [*(format_question(n, n + 8) for n in range(1000)), format_question(5, 12)]
    )
    with memory_below(10):
        is_hit, matches = index.search(Words.of(pa.array([text]), ALPHANUMERIC_CLASSES))
    assert is_hit.nonzero()[0].tolist() == list(
        range(10_000, 10_010)
    ) and matches.tolist() == [[0, 5]]


def test_search_memory_is_bounded_for_items_with_shared_preamble():
    preamble = " ".join(random_words(random.Random(1), 60))
    index = WindowIndex(pa.array(f"{preamble} {n}" for n in range(500)), 10)
    with memory_below(10):
        _, matches = index.search(
            Words.of(pa.array([preamble] * 40), ALPHANUMERIC_CLASSES)
        )
    assert matches.tolist() == [
        [text_idx, item_idx] for text_idx in range(40) for item_idx in range(500)
    ]


def test_uncontaminated_rows_are_unchanged(spark):
    rows = [(1, "a secret answer"), (2, "clean"), (2, "clean"), (None, None)]
    extra_columns = ("spans", "contaminated", "row")
    docs_df = with_extra_columns(
        make_df(spark, "doc_id bigint, text string", rows), *extra_columns
    )
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, "Secret answer.")])
    assert row_multiset(drop_contaminated(docs_df, benchmark_df)) == row_multiset(
        (*row, *extra_columns) for row in rows[1:]
    )
    assert (
        find_contamination(docs_df, benchmark_df.limit(0))
        .filter("not contaminated")
        .count()
        == 4
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_benchmark_overlap_matches_reference_without_shuffle(spark, sample_data):
    rows = table_rows(sample_data / "sf0.001", "documents")
    items = [
        (item["item_id"], item["text"])
        for item in table_rows(sample_data / "sf0.001", "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row, (n_words, n_hit, ids) in zip(
            rows, reference_hits([row["text"] for row in rows], items)
        )
    ]
    result_df = benchmark_overlap(spark, str(sample_data / "sf0.001"))
    assert "Exchange" not in get_physical_plan(result_df) and row_multiset(
        result_df
    ) == row_multiset(expected)
