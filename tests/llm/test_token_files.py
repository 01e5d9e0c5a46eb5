"""Round-trip tests for token files, checked against whole-text encoding with the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from platemart.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from platemart.llm.segments import read_vocabulary
from platemart.llm.text_encoder import TextEncoder
from platemart.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    token_file_digests,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, table_rows, with_extra_columns
from tests.support import row_multiset, make_df, settings, collect_tuples


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def in_sequence_order(rows: list[tuple]) -> list[tuple]:
    offset, tokenized_rows = 0, []
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        tokenized_rows.append((doc_id, offset, len(ids) + 1, [*ids, 0]))
        offset += len(ids) + 1
    return tokenized_rows


def serialize_token_ids(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    for chunk in np.array_split(ids, 3):
        writer.append(pa.array([0]), np.array([len(chunk)]), chunk)
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_whole_text_encoding(name):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r'sa1.,!é東🍜 \u0085 　\x0b\x1c\x00²",
        "ll",
        "the",
        "'t",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    texts += [f" a{chr(code_point)}b" for code_point in range(0x200)]
    ids, offsets = TextEncoder(read_vocabulary(None, name)).encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize(
    "layout", [PlaneLayout(64, 16, 8), PlaneLayout(50, 17, 1), PlaneLayout(7, 32, 8)]
)
def test_reader_supports_arbitrary_ranges(layout):
    ids = np.random.default_rng(0).integers(0, 2**layout.id_bits, 1000)
    reader = PlaneReader(pa.BufferReader(serialize_token_ids(ids, layout)))
    for start, stop in [
        (0, 1000),
        (0, 0),
        (63, 65),
        (50, 100),
        (999, 1000),
        (1000, 1000),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_corruption_is_detected_and_isolated_to_its_block():
    content = bytearray(serialize_token_ids(np.arange(1000), PlaneLayout(100, 16, 8)))
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))
    content[40] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(100, 1000).tolist() == list(range(100, 1000))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_edge_case_long_and_duplicate_rows_round_trip_in_order(
    spark, tmp_path, plane_bits
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -2),
        (20, "twice"),
        (20, "twice"),
        (2**40, "many words. " * 30_000),
    ]
    unordered_df = make_df(
        spark, "doc_id bigint, text string", random.Random(1).sample(rows, len(rows))
    )
    input_df = with_extra_columns(unordered_df, "id", "start", "file")
    write_token_files(input_df, str(tmp_path), block_ids=1000, plane_bits=plane_bits)
    assert collect_tuples(
        read_token_files(spark, str(tmp_path)).orderBy("start")
    ) == in_sequence_order(rows)


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    rows = [(doc_id, f"document number {doc_id}") for doc_id in range(12)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        manifest_df = write_token_files(
            make_df(spark, "doc_id bigint, text string", rows),
            str(tmp_path),
            file_ids=1,
        )
    assert manifest_df.count() >= 6
    assert collect_tuples(
        read_token_files(spark, str(tmp_path)).orderBy("start")
    ) == in_sequence_order(rows)


def test_empty_input_writes_no_token_files_and_existing_output_is_rejected(
    spark, tmp_path
):
    assert write_token_files(documents(spark, []), str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["text"]), str(tmp_path))


def test_query_returns_offset_and_checksum_per_document(spark, sample_data):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in table_rows(sample_data / "sf0.001", "documents")
    )
    expected = [
        (*index_entry, zlib.crc32(np.array(ids, "<u4")))
        for *index_entry, ids in in_sequence_order(rows)
    ]
    assert row_multiset(
        token_file_digests(spark, str(sample_data / "sf0.001"))
    ) == row_multiset(expected)
