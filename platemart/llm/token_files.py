"""Tokenise a corpus into files that a training loader reads as one sequence of token ids, and read them back.

A folder contains files in the :mod:`platemart.llm.plane_files` format and a Parquet ``manifest`` with each file's
offset in the sequence. The manifest is written last, so a folder without one is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from platemart.llm.batches import slice_batch, to_list_array, lengths_to_offsets
from platemart.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from platemart.llm.segments import read_vocabulary
from platemart.llm.tables import read_table
from platemart.llm.task_files import (
    repartition_files,
    require_empty_folder,
    new_file,
    open_file,
    part_name,
)
from platemart.llm.text_encoder import TextEncoder
from platemart.llm.words import cut
from platemart.sources.files import Folder, escape_glob
from platemart.sources.scratch import resolve_output_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MANIFEST = "manifest"
_TEXT_BYTES_PER_BATCH = 2**22
_IDS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    block_ids: int = 2**17,
    plane_bits: int = 8,
    file_ids: int = 2**27,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to an empty folder in ascending ``id`` order.

    Returns the manifest: ``file``, ``first_id``, ``n_documents``, ``n_tokens`` and ``start``, the file's global token
    offset. A task rolls over to a new file once it has written ``file_ids`` tokens. The texts are range-partitioned
    in a single shuffle and tokenised by the tasks that write them.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows are not deduplicated, and ties
    on ``id`` are broken by text hash. A document may span any number of blocks. An empty input produces an empty
    manifest. Other columns are not stored.
    """
    spark = documents.sparkSession
    folder = require_empty_folder(spark, output_dir)
    encoder = TextEncoder(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))
    layout = PlaneLayout(
        block_ids, max(encoder.largest_id, end_id).bit_length(), plane_bits
    )
    write_partition = partial(
        _write_files,
        folder_uri=folder.uri,
        encoder=spark.sparkContext.broadcast(encoder),
        layout=layout,
        end_id=end_id,
        file_ids=file_ids,
    )
    sort_keys = col("id"), xxhash64("text")
    ordered = (
        documents.select(id, text)
        .toDF("id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_type = _get_column_type(ordered, "id")
    files = ordered.mapInArrow(
        write_partition,
        f"file string, first_id {id_type}, n_documents long, n_tokens long",
    )
    # An unpartitioned window is safe here, as there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.withColumn("start", start_offset).write.parquet(folder.child(_MANIFEST))
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, input_dir: str, *, id: str = "doc_id", packed: bool = False
) -> DataFrame:
    """Read token files as one row per document: its id, ``start`` (global token offset), ``n_tokens`` and ``ids``.
    ``ids`` is an array or, if ``packed``, a binary column of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, input_dir)
    files = _read_manifest(spark, folder)
    schema = f"id {_get_column_type(files, 'first_id')}, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    read_partition = partial(_read_files, folder_uri=folder.uri, packed=packed)
    return (
        repartition_files(files.select("file", "start"))
        .mapInArrow(read_partition, schema)
        .withColumnRenamed("id", id)
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    output_dir = resolve_output_folder(spark, output_dir)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    tokenized = read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.parquet(escape_glob(folder.child(_MANIFEST)))


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    encoder: Broadcast,
    layout: PlaneLayout,
    end_id: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_batch(batch, _TEXT_BYTES_PER_BATCH)
    )
    chunk, file_counter = next(chunks, None), count()
    while chunk is not None:
        file_name = part_name(next(file_counter), ".ids")
        first_id = chunk["id"].take([0])
        with new_file(folder_uri, file_name) as file:
            writer = PlaneWriter(file, layout)
            while chunk is not None and writer.n_ids < file_ids:
                token_ids, offsets = encoder.value.encode(chunk["text"])
                writer.append(
                    chunk["id"],
                    np.diff(offsets) + 1,
                    np.insert(token_ids, offsets[1:], end_id),
                )
                chunk = next(chunks, None)
            writer.finish()
        counts = {"n_documents": [writer.n_documents], "n_tokens": [writer.n_ids]}
        yield pa.record_batch({"file": [file_name], "first_id": first_id, **counts})


def _read_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(folder_uri, entry["file"]) as file:
            reader = PlaneReader(file)
            offsets = lengths_to_offsets(reader.documents["n_tokens"].to_numpy())
            _, batch_starts = np.unique(
                offsets[:-1] // _IDS_PER_BATCH, return_index=True
            )
            for start, stop in zip(
                batch_starts.tolist(), [*batch_starts[1:].tolist(), len(offsets) - 1]
            ):
                documents, bounds = (
                    reader.documents[start:stop],
                    offsets[start : stop + 1],
                )
                token_ids = _id_column(
                    reader.read(int(bounds[0]), int(bounds[-1])),
                    bounds - bounds[0],
                    packed,
                )
                columns = (
                    documents["id"],
                    bounds[:-1] + entry["start"],
                    documents["n_tokens"],
                    token_ids,
                )
                yield pa.record_batch(list(columns), ["id", "start", "n_tokens", "ids"])


def _id_column(token_ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if packed:
        return cut(
            token_ids.tobytes(), offsets * token_ids.itemsize, pa.large_binary()
        ).cast(pa.binary())
    return to_list_array(offsets, token_ids.view("<i4"))
