"""Tests for streaming Viterbi against the SentencePiece library and brute-force segmentation."""

from __future__ import annotations

import random
from itertools import count, islice, product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from platemart.llm.piece_model import PieceModel
from platemart.llm.segments import SegmentCache, read_vocabulary
from platemart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    piece_ids,
)
from platemart.llm.streaming_viterbi import MergeSegmenter, UnigramSegmenter
from platemart.llm.words import to_utf8_buffer
from tests.llm.support import EDGE_CASE_TEXTS, documents, table_rows, with_extra_columns
from tests.support import row_multiset, make_df, get_physical_plan, collect_tuples

# Protobuf fragments to append to a serialized model to override its type or add a user-defined piece.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"
WITH_USER_PIECE = b"\x0a\x07\x0a\x03<u>\x18\x04"


@pytest.fixture(scope="module")
def serialized():
    return read_vocabulary(None, DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


def random_scores(rng: random.Random) -> dict[str, float]:
    multichar_pieces = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc", repeat=length)
    ]
    return {
        piece: -float(rng.randint(1, 12))
        for piece in [*"abc", *rng.sample(multichar_pieces, 45)]
    }


def segmentations(text: str, scores: dict[str, float]) -> list[list[str]]:
    prefixes = [
        text[:length] for length in range(1, len(text) + 1) if text[:length] in scores
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in segmentations(text[len(prefix) :], scores)
        ]
        if text
        else [[]]
    )


def merged(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        best_pos = max(
            merge_positions, key=lambda i: scores[symbols[i] + symbols[i + 1]]
        )
        symbols[best_pos : best_pos + 2] = [symbols[best_pos] + symbols[best_pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_both_segmenters_match_brute_force(seed):
    rng = random.Random(seed)
    scores = random_scores(rng)
    for _ in range(20):
        short_text, long_text = (
            "".join(rng.choices(letters, k=length))
            for letters, length in (("abc", 13), ("aabc?", 60))
        )
        pieces = list(UnigramSegmenter(scores).pieces(short_text))
        assert "".join(pieces) == short_text
        assert sum(map(scores.get, pieces)) == max(
            sum(map(scores.get, candidate))
            for candidate in segmentations(short_text, scores)
        )
        assert list(MergeSegmenter(scores).pieces(long_text)) == merged(
            long_text, scores
        )


@pytest.mark.parametrize("segmenter", [UnigramSegmenter, MergeSegmenter])
def test_segments_infinite_stream_with_bounded_lookahead(segmenter):
    rng, read_counter = random.Random(1), count()
    scores = random_scores(rng)
    emitted_text = "".join(
        islice(segmenter(scores).pieces(rng.choice("abc") for _ in read_counter), 5000)
    )
    assert next(read_counter) - len(emitted_text) < 50


def test_non_converging_paths_are_resolved_at_end_of_input():
    assert list(UnigramSegmenter({"a": -1.0, "aa": -1.0}).pieces("a" * 100_001)) == [
        "a",
        *["aa"] * 50_000,
    ]


@pytest.mark.parametrize("override", [b"", AS_UNIGRAM])
def test_ids_round_trip_and_score_at_least_as_well_as_sentencepiece(
    serialized, override
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("the ring  \nßé東🍜.,=-1", k=rng.randrange(60)))
        for _ in range(500)
    ]
    model = PieceModel(serialized + override)
    reference_model = SentencePieceProcessor(model_proto=serialized + override)
    ids = model.encode(pa.array(texts))
    assert model.decode(ids) == texts
    for actual, expected in zip(ids.to_pylist(), reference_model.encode(texts)):
        # SentencePiece sums unigram scores in single precision, so it may choose a slightly suboptimal path.
        assert (
            actual == expected
            or override
            and sum(map(reference_model.get_score, actual))
            >= sum(map(reference_model.get_score, expected))
        )


@pytest.mark.parametrize("override", [AS_WORD_MODEL, WITH_USER_PIECE])
def test_rejects_unsupported_models(serialized, override):
    with pytest.raises(ValueError, match="supported"):
        PieceModel(serialized + override)


def test_cache_eviction_does_not_change_ids():
    data, offsets = to_utf8_buffer(pa.array(["abab", "", "ba"]))
    cache = SegmentCache(
        lambda segments: [segment.encode() for segment in segments], max_bytes=0
    )
    for _ in range(2):
        ids, id_offsets = cache.encode(data, offsets, [2])
        assert (bytes(ids.tolist()), id_offsets.tolist()) == (b"ababba", [0, 4, 4, 6])


def test_edge_case_long_and_duplicate_rows_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 20_000,
        " " * 5000,
        "=" * 5001,
        "some words. " * 100_000,
    ]
    input_df = with_extra_columns(
        documents(spark, texts), "ids", "decoded", "round_trip"
    )
    result_df = decode_pieces(encode_pieces(input_df.union(input_df.limit(5)))).select(
        "text", "ids", "n_tokens", "decoded"
    )
    expected = [
        (text, ids := library.encode(text or ""), len(ids), text or "")
        for text in texts + texts[:5]
    ]
    assert row_multiset(result_df) == row_multiset(expected)
    assert encode_pieces(input_df.limit(0)).isEmpty()


def test_literal_whitespace_marker_fails_round_trip_check(spark):
    assert collect_tuples(
        encode_pieces(documents(spark, ["a▁b"]), verify=True).select("round_trip")
    ) == [(False,)]


def test_decodes_special_and_invalid_ids_without_error(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = make_df(
        spark,
        "ids array<int>",
        zip([None, [], [1, word_id, 2], [lead_byte_id], [word_id, None, 10**6]]),
    )
    assert [row.decoded for row in decode_pieces(ids_df).collect()] == [
        "",
        "",
        "word",
        "�",
        "word ⁇  ⁇ ",
    ]


def test_query_matches_sentencepiece_without_a_shuffle(spark, sample_data, library):
    rows = table_rows(sample_data / "sf0.001", "documents")
    expected = [
        (row["doc_id"], len(ids := library.encode(row["text"])), ids, True)
        for row in rows
    ]
    result_df = piece_ids(spark, str(sample_data / "sf0.001"))
    assert "Exchange" not in get_physical_plan(result_df) and row_multiset(
        result_df
    ) == row_multiset(expected)
