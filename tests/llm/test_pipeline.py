"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from platemart.llm.sentence_pieces import decode_pieces
from platemart.sources.warehouse import Warehouse
from tests.llm.support import random_words
from tests.support import make_arrow_table, row_multiset, stop_at_publish

# The last three are passthrough columns whose names collide with the operators' output columns.
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int, spans int, id int"
BENCHMARK_SCHEMA = "item_id int, text string"


def write_corpus(data_dir, rows: list[tuple], benchmark_text: str) -> str:
    documents = [
        (doc_id, text, None, "site", len(text or ""), 1, 2, 3) for doc_id, text in rows
    ]
    data_dir.mkdir()
    for name, schema, records in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("benchmark", BENCHMARK_SCHEMA, [(1, benchmark_text)]),
    ):
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), records),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_applies_every_stage_and_resumes_after_interruption(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text, *texts = (
        " ".join(random_words(rng, count)) for count in [12, *[80] * 20, 30_000]
    )
    clean_rows = list(enumerate(texts))
    rows = [(doc_id, f"{text}\nAll rights reserved") for doc_id, text in clean_rows] + [
        clean_rows[0],
        clean_rows[0],
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "too short"),
        (33, "the same five words again " * 20),
    ]
    rows += [(40, texts[1]), (41, texts[2].upper().replace("É", "é") + " indeed")]
    rows += [(50, f"{benchmark_text} {' '.join(random_words(rng, 50))}")]
    rows += [(60, f"{texts[3][:150]} write to zoe@mail.example today")]
    data_dir = write_corpus(tmp_path / "data", rows, benchmark_text)
    output_dir = str(tmp_path / "output")

    with stop_at_publish(3):
        corpus_pipeline.run(spark, data_dir, output_dir)
    committed_dirs = Warehouse(spark, output_dir).snapshot().folders
    result_df = corpus_pipeline.run(spark, data_dir, output_dir)
    snapshot = Warehouse(spark, output_dir).snapshot()
    assert (
        len(committed_dirs) == 2 and committed_dirs.items() <= snapshot.folders.items()
    )

    expected = [*clean_rows, (60, f"{texts[3][:150]} write to [EMAIL] today")]
    decoded_df = decode_pieces(result_df).select(
        "doc_id", "text", "decoded", "n_chars", "round_trip", "kept", "spans", "id"
    )
    assert row_multiset(decoded_df) == row_multiset(
        (doc_id, text, text, len(text), True, 1, 2, 3) for doc_id, text in expected
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert snapshot.read_undeclared(name).schema == StructType.fromDDL(
            DOCUMENTS_SCHEMA
        )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path / "data", [], "")).isEmpty()
