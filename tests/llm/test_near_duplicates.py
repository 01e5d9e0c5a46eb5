"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, sequence, shiftright, transform, xxhash64

from platemart.llm import near_duplicates
from platemart.llm.key_filter import prefilter_by_keys
from platemart.llm.lsh_forest import find_lsh_candidates
from platemart.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from platemart.llm.prefix_search import build_prefix_index, find_remaining_candidates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    table_rows,
    with_extra_columns,
)
from tests.support import row_multiset, make_df, settings, shuffles_in


def reference_duplicate_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingle_sets[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
            and components[a] != components[b]
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingle_sets
    ]


def make_borderline_corpus(rng: random.Random) -> list[str | None]:
    """Build a corpus with Jaccard similarities near the 0.8 threshold.

    Includes edited copies without their original, a chain of overlapping texts, and texts dominated by a shared passage.
    """
    original, shared_passage, chain_words = (
        random_words(rng, count) for count in (150, 60, 400)
    )

    def make_edited_copy() -> list[str]:
        words = list(original)
        for _ in range(rng.randint(2, 5)):
            words[rng.randrange(0, len(words), 6)] = rng.choice("xyz")
        return words

    texts = [make_edited_copy() for _ in range(200)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        shared_passage + random_words(rng, rng.randint(4, 25)) for _ in range(150)
    ]
    texts += [random_words(rng, 30) for _ in range(50)] + [shared_passage[:3]] * 100
    return rng.sample(
        [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        len(texts) + 2 * len(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize(
    "nearness",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(shingle_words=4, leaf_size=2, closest=0),
    ],
)
def test_dense_and_chained_groups_match_brute_force(spark, no_broadcast, nearness):
    texts = make_borderline_corpus(random.Random(nearness.leaf_size))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "101"}):
        result_df = find_near_duplicates(documents(spark, texts), nearness)
        assert row_multiset(result_df) == row_multiset(
            reference_duplicate_groups(dict(enumerate(texts)), nearness.shingle_words)
        )


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    first_doc, second_doc, long_doc = (
        random_words(rng, count) for count in (104, 104, 60_000)
    )
    texts = [
        first_doc,
        first_doc[:84],
        second_doc,
        second_doc[:83],
        long_doc,
        long_doc[1:],
        long_doc[:40_000] + random_words(rng, 20_000),
    ]
    result_df = find_near_duplicates(documents(spark, map(" ".join, texts)))
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_oversized_lsh_bucket_limits_candidates_per_set(spark):
    rng = random.Random(4)
    rows = [
        (set_id, [7, rng.getrandbits(62), rng.getrandbits(62)])
        for set_id in range(3000)
    ]
    signatures_df = make_df(spark, "id bigint, signature array<bigint>", rows)
    candidates = find_lsh_candidates(signatures_df, leaf_size=8, closest=3).collect()
    assert len(candidates) == 3000 and all(
        row.crowded and len(row.partners) <= 3 for row in candidates
    )


def test_sets_just_below_threshold_produce_no_candidate_pairs(spark):
    rng = random.Random(5)
    base_shingles = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    variants = [
        (n, rng.sample(base_shingles, 182) + [rng.getrandbits(63) for _ in range(18)])
        for n in range(1000)
    ]
    index_df = build_prefix_index(
        make_df(spark, "id bigint, shingles array<bigint>", variants), Fraction(4, 5)
    )
    assert index_df.select("id").distinct().count() == 1000
    assert find_remaining_candidates(
        index_df, make_df(spark, "node bigint, component bigint", []), Fraction(4, 5)
    ).isEmpty()


def test_pair_verification_shuffles_only_candidate_sets(spark):
    shingles = transform(
        sequence(lit(1), lit(200)), lambda i: xxhash64(shiftright("id", 1), i)
    )
    shingles_df = spark.range(2000).withColumn("shingles", shingles)
    pairs_df = make_df(spark, "a bigint, b bigint", [(0, 1), (1, 2), (5, 4)])
    with shuffles_in(near_duplicates, "shuffleBytesWritten") as shuffle_bytes:
        edges_df = near_duplicates._verify_pairs(pairs_df, shingles_df, Fraction(4, 5))
    assert (
        row_multiset(edges_df) == row_multiset([(0, 1), (4, 5)])
        and sum(shuffle_bytes) < 100_000
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(100_000), spark.range(0, 100_000, 20), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 100_000, 20)) and len(retained_ids) < 5050


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "c"),
        (8, None),
        (9, None),
        (1, " "),
    ]
    extra_columns = ("id", "kept", "component_id", "signature", "_keeper", "_content")
    input_df = with_extra_columns(
        make_df(spark, "doc_id bigint, text string", rows), *extra_columns
    )
    assert row_multiset(drop_near_duplicates(input_df)) == row_multiset(
        (*row, *extra_columns) for row in rows[2:]
    )


def test_empty_input_has_no_groups(spark):
    result_df = find_near_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in table_rows(sample_data / "sf0.01", "documents")
    }
    assert row_multiset(
        near_duplicate_groups(spark, str(sample_data / "sf0.01"))
    ) == row_multiset(reference_duplicate_groups(texts, 4))
