"""Prepare training tokens: quality filtering, deduplication, decontamination, PII redaction and tokenisation.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from platemart.llm.decontamination import drop_contaminated
from platemart.llm.line_rules import filter_by_quality_rules
from platemart.llm.near_duplicates import drop_near_duplicates
from platemart.llm.personal_data import redact_personal_data
from platemart.llm.sentence_pieces import encode_pieces
from platemart.llm.tables import read_table
from platemart.model import Table
from platemart.session import build_session
from platemart.sources.data_folder import open_warehouse
from platemart.sources.scratch import scratch_scope

_INCOMPLETE_RUN_MARKER = "unfinished_corpus_run"


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are too short, repetitive or lost too much text."""
    return _recompute_char_counts(filter_by_quality_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return _recompute_char_counts(redact_personal_data(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids and a flag for whether they decode to the original text."""
    return encode_pieces(docs, verify=True)


STAGES = [
    ("quality_rules", apply_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as a Parquet table in the warehouse at ``output_dir`` and read back by the next.
    An interrupted run resumes after its last completed stage when rerun with the same directories.
    """
    warehouse = open_warehouse(spark, output_dir)
    checkpoint = warehouse.snapshot().progress.get(_INCOMPLETE_RUN_MARKER, {})
    completed = checkpoint["stages"] if checkpoint.get("source") == sf_dir else []
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            completed = [*completed, name]
            with scratch_scope(), warehouse.change() as txn:
                result = stage(spark, docs, sf_dir)
                txn.replace(
                    Table(
                        name, {field.name: field.dataType for field in result.schema}
                    ),
                    result,
                )
                is_last = len(completed) == len(STAGES)
                txn.progress[_INCOMPLETE_RUN_MARKER] = (
                    {} if is_last else {"source": sf_dir, "stages": completed}
                )
        docs = warehouse.snapshot().read_undeclared(name)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
