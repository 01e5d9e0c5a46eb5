"""SentencePiece encoding (using streaming Viterbi) and decoding. Neither requires a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from platemart.llm.batches import with_arrow_columns
from platemart.llm.piece_model import PieceModel
from platemart.llm.segments import read_vocabulary
from platemart.llm.tables import read_table
from platemart.operators.sizing import repartition_if_small

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    *,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns, matching the SentencePiece library's output for a unigram or BPE model.

    Null and empty texts produce no ids. Special tokens such as ``</s>`` are treated as plain text. Encoding takes
    linear time, even for very long texts or words.

    ``verify`` decodes the ids and adds a ``round_trip`` column, true if the result equals the input. The round trip
    fails if the model's normalisation changes the text, or if it contains U+2581, which SentencePiece reads as a space.
    """
    model = _broadcast_model(documents.sparkSession, model_path)

    def encode(texts: pa.Array) -> list:
        ids = model.value.encode(texts)
        results = [ids, ids.value_lengths()]
        if verify:
            results.append(
                pc.equal(
                    pa.array(model.value.decode(ids), texts.type), texts.fill_null("")
                )
            )
        return results

    output_schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_arrow_columns(
        repartition_if_small(documents), encode, output_schema, text
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, *, ids: str = "ids"
) -> DataFrame:
    """Decode the token ids into a ``decoded`` text column.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(df.sparkSession, model_path)
    return with_arrow_columns(
        df, lambda id_lists: [model.value.decode(id_lists)], "decoded string", ids
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), verify=True)
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(
        PieceModel(read_vocabulary(model_path, DEFAULT_MODEL))
    )
