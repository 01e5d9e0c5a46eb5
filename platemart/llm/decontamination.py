"""Detect n-gram overlap between documents and a benchmark to keep test data out of the training set."""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    octet_length,
    sha2,
    size,
    struct,
)

from platemart.llm.batches import (
    SLICE_BYTES,
    slice_batch,
    to_list_array,
    segment_sums,
    with_arrow_columns,
)
from platemart.llm.tables import read_table
from platemart.llm.task_files import new_file, open_file
from platemart.llm.words import ALPHANUMERIC_CLASSES, Words
from platemart.llm.wu_manber import WindowIndex
from platemart.operators.sizing import repartition_if_small
from platemart.sources.scratch import create_scratch_folder
from platemart.sources.shipping import ship_library

# The index for this much benchmark text uses about 100 MB in each Python worker.
PASS_BYTES = 6 * 2**20
# Partition sizes vary slightly. Leave headroom so that most tasks avoid building a second, tiny index.
_SHARD_FILL_RATIO = 0.9
# Maximum amount of text searched per index load when there are multiple indexes.
_RUN_BYTES = 16 * 2**20
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Flag document words covered by an n-gram of ``window_words`` words that also occurs in a benchmark item.

    Words are alphanumeric sequences; separators are ignored and A-Z are lowercased. Items shorter than the window
    must match in full. Adds ``n_words``, ``n_hit``, ``spans`` (maximal runs of matched words, with ``start`` and
    ``end`` character offsets), ``item_ids`` (sorted strings) and ``contaminated``.

    Null text in either input has no words. Duplicate items count once. Items with a null ID still match but are
    omitted from ``item_ids``. Text is never truncated.

    Documents are scanned once, without being shuffled or persisted. Tasks index the benchmark in shards of at most
    ``pass_bytes`` of text and write the indexes to the shared folder. Search tasks then load them one at a time.
    """
    items = (
        benchmark.select(col(item_id).cast("string"), item_text)
        .toDF("id", "text")
        .filter(isnotnull("text"))
    )
    indexes = _store_indexes(items, window_words, pass_bytes)
    slice_bytes = _RUN_BYTES if len(indexes) > 1 else SLICE_BYTES
    annotated = with_arrow_columns(
        repartition_if_small(documents),
        partial(_mark_contamination, indexes=indexes),
        _RESULT_SCHEMA,
        text,
        slice_bytes=slice_bytes,
    )
    return annotated.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` with the given options, leaving the rest unchanged."""
    annotated = find_contamination(
        documents.select(text, struct("*")).toDF("text", "row"), benchmark, **options
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matched item IDs."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


class _StoredIndexes:
    """Lazy loader for each benchmark shard's index and item IDs. A task caches only its most recently used shard."""

    def __init__(self, folder_uri: str, filenames: list[str]):
        self._folder_uri = folder_uri
        self._names = filenames
        self._loaded = {}

    def __len__(self) -> int:
        return len(self._names)

    def __iter__(self) -> Iterator[tuple[WindowIndex, list[str | None]]]:
        for name in sorted(self._names, key=lambda name: name not in self._loaded):
            if name not in self._loaded:
                self._loaded.clear()
                with open_file(self._folder_uri, name) as file:
                    self._loaded[name] = pickle.load(file)
            yield self._loaded[name]


def _store_indexes(
    items: DataFrame, window_words: int, max_bytes: int
) -> _StoredIndexes:
    """Build and write the indexes on executors. The driver collects only the total text size and the filenames."""
    folder_uri = create_scratch_folder(items).uri

    def write_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _shard_items(batches, max_bytes):
            # A retried task may shard the items differently, so filenames must be unique across attempts.
            filename = f"index-{uuid.uuid4().hex}"
            with new_file(folder_uri, filename) as file:
                pickle.dump(
                    (WindowIndex(texts, window_words), ids),
                    file,
                    pickle.HIGHEST_PROTOCOL,
                )
            yield pa.record_batch({"name": [filename]})

    ship_library(items.sparkSession)
    n_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    index_files = items.repartition(
        math.ceil(n_bytes / (_SHARD_FILL_RATIO * max_bytes))
    ).mapInArrow(write_indexes, "name string")
    return _StoredIndexes(folder_uri, [row.name for row in index_files.collect()])


def _shard_items(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[list[str | None], pa.Array]]:
    """Yield ``(ids, texts)`` shards of at most ``max_bytes``. Only a single-item shard may exceed the limit."""
    ids, texts, shard_bytes = [], [], 0
    for batch in batches:
        for item_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            item_bytes = len(text.encode()) + 1
            if texts and shard_bytes + item_bytes > max_bytes:
                yield ids, pa.array(texts, pa.large_string())
                ids, texts, shard_bytes = [], [], 0
            ids.append(item_id)
            texts.append(text)
            shard_bytes += item_bytes
    if texts:
        yield ids, pa.array(texts, pa.large_string())


def _mark_contamination(texts: pa.Array, indexes: _StoredIndexes) -> tuple:
    """Search every benchmark shard and merge the matches, tokenising the texts only once."""
    slices = [Words.of(chunk, ALPHANUMERIC_CLASSES) for chunk in slice_batch(texts)]
    hit_masks = [np.zeros(len(words), bool) for words in slices]
    matched_ids = [[set() for _ in words.counts] for words in slices]
    for index, ids in indexes:
        for words, is_hit, ids_by_row in zip(slices, hit_masks, matched_ids):
            is_shard_hit, matches = index.search(words)
            is_hit |= is_shard_hit
            for row_idx, item_idx in matches.tolist():
                ids_by_row[row_idx].add(ids[item_idx])
        # Release this index so it does not stay in memory while the next one is loaded.
        del index, ids
    return (
        np.concatenate([words.counts for words in slices]),
        np.concatenate(
            [
                segment_sums(is_hit, words.offsets, np.int64)
                for words, is_hit in zip(slices, hit_masks)
            ]
        ),
        pa.concat_arrays(list(map(_hits_to_spans, slices, hit_masks))),
        [
            sorted(item_ids - {None})
            for ids_by_row in matched_ids
            for item_ids in ids_by_row
        ],
    )


def _hits_to_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    continues_span = np.concatenate([[False], is_hit[1:] & is_hit[:-1], [False]])[
        : len(words) + 1
    ]
    continues_span[words.offsets] = False
    first_idx = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_idx = np.flatnonzero(is_hit & ~continues_span[1:])
    row_idx = words.offsets.searchsorted(first_idx, "right") - 1
    fields = {
        "start": words.code_point_offsets(row_idx, words.starts[first_idx]),
        "end": words.code_point_offsets(row_idx, words.ends[last_idx]),
        "first_word": first_idx - words.offsets[row_idx],
        "n_words": last_idx - first_idx + 1,
    }
    return to_list_array(
        first_idx.searchsorted(words.offsets),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
