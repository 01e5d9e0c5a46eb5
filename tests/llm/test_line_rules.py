"""Tests for the quality rules against a pure-Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

from platemart.llm.line_rules import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    filter_by_quality_rules,
    rule_verdicts,
)
from platemart.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table_rows,
    with_extra_columns,
)
from tests.support import row_multiset, make_df, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def count_word_splits(df) -> int:
    """Count the word-splitting expressions in the physical plan."""
    return len(
        re.findall(
            rf"regexp_extract_all\(coalesce\([^)]*\), {re.escape(WORD_PATTERN)}",
            get_physical_plan(df),
        )
    )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "ab ", "#|\t", "\r\n", "é\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)),
    ]
    texts += [" ".join(random_words(rng, 100_000) * 2), "same line\n" * 50_000]
    result_df = apply_quality_rules(documents(spark, texts), host="doc_id")
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert row_multiset(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed")
    ) == row_multiset(expected)


def test_removes_only_lines_repeated_within_a_host(spark, no_broadcast):
    rng = random.Random(1)
    bodies = [" ".join(random_words(rng, 12)) for _ in range(40)]
    footers = [
        f"{rng.choice(['Page', 'PAGE', ' page '])} {n}\tof our site\r"
        for n in range(40)
    ]
    hosts = ["big"] * 20 + [None] * 10 + ["small"] * 3 + [f"host {n}" for n in range(7)]
    rows = [(n, f"{bodies[n]}\n\n{footers[n]}", hosts[n]) for n in range(40)]
    expected = [
        (n, f"{bodies[n]}\n" if n < 30 else rows[n][1], 5 if n < 30 else 0, True)
        for n in range(40)
    ]

    rows += [(50, f"{footers[1]}\nfew words\n{footers[2]}", "big")] * 2 + [
        (None, f"{footers[3]}\n{bodies[0]}", "big")
    ]
    expected += [(50, "few words", 10, False)] * 2 + [(None, bodies[0], 5, True)]
    duplicate_text = " ".join(random_words(rng, 12))
    rows += [(100 + n, duplicate_text, "big") for n in range(30)] + [(200, None, "big")]
    expected += [(100 + n, duplicate_text, 0, True) for n in range(30)] + [
        (200, None, 0, False)
    ]

    result_df = apply_quality_rules(
        make_df(spark, DOCUMENTS_SCHEMA, rows), QualityRules(max_line_documents=3)
    )
    assert row_multiset(
        result_df.select("doc_id", "clean_text", "n_removed_words", "kept")
    ) == row_multiset(expected)


def test_line_removal_also_requires_exceeding_max_line_percent(spark):
    bodies = random_words(random.Random(2), 100)
    rows = [
        (n, bodies[n] + "\nrare" * (n < 10) + "\ncommon" * (n < 11), "host")
        for n in range(100)
    ]
    result_df = apply_quality_rules(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        QualityRules(max_line_documents=3, max_line_percent=10),
    )
    assert result_df.where("doc_id = 0").first().clean_text == f"{bodies[0]}\nrare"


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    valid_text = " ".join(random_words(random.Random(3), 10))
    extra_columns = ("kept", "id", "content", "row", "_boilerplate", "_measures")
    input_df = with_extra_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, valid_text, None), (2, "short", "a"), (3, None, "a")],
        ),
        *extra_columns,
    )
    filtered_df = filter_by_quality_rules(materialize(input_df))
    assert count_word_splits(filtered_df) == 1
    assert filtered_df.columns == input_df.columns and row_multiset(
        filtered_df
    ) == row_multiset([(1, valid_text, None, *extra_columns)])
    assert apply_quality_rules(input_df).where("kept").select(
        *extra_columns[1:]
    ).collect() == [extra_columns[1:]]
    assert filter_by_quality_rules(input_df.limit(0)).isEmpty()


def test_query_matches_reference_without_python_udfs(spark, sample_data):
    result_df = rule_verdicts(spark, str(sample_data / "sf0.01"))
    assert (
        not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
        and count_word_splits(result_df) == 1
    )
    assert (
        "text#" not in get_physical_plan(result_df).split("Exchange")[0]
    ), "the texts cross the shuffle"
    result_rows = result_df.collect()
    input_rows = table_rows(sample_data / "sf0.01", "documents")
    assert row_multiset(row[:7] for row in result_rows) == row_multiset(
        (row["doc_id"], *reference_metrics(row["text"])) for row in input_rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.depleted) for row in result_rows
    )
