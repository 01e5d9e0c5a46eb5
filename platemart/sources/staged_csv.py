"""Read staged CSV files with record-level and file-level validation.

Spark's CSV reader silently repairs unclosed quotes and text after a closing quote. It also cannot split files with
multiline fields, and it skips some file names. Tasks therefore open the files directly and find record boundaries,
as described in :mod:`platemart.sources.csv_records`, and ``from_csv`` parses the valid records.
An unquoted empty field is null, as is ``\\N``; ``""`` is an empty string.

All files are read in splits through the same code path, and file contents are never shuffled. Multi-split files are
prescanned, because a split alone cannot determine whether it starts inside quotes or whether the others are valid.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    from_csv,
    lag,
    last,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemart.operators.sizing import estimate_task_count, coalesce_if_tiny
from platemart.sources.csv_export import CSV_DIALECT
from platemart.sources.csv_records import CsvSplit
from platemart.sources.files import arrow_location
from platemart.sources.scratch import materialize
from platemart.sources.shipping import ship_library

SPLIT_BYTES = 32 * 2**20

# Files that Arrow decompresses. They are not splittable, and their uncompressed size is unknown.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|zst|lz4)\z"
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}
_CHUNK_SCHEMA = "file_path string, position bigint, chunk int, malformed boolean, loadable boolean, record binary"
_BATCH_BYTES = 4 * 2**20


def read_records(
    files_df: DataFrame,
    schema: StructType,
    *,
    header: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files listed by ``staged_files``, skipping any byte-order mark and the optional ``header``.

    Columns: ``file_path``; 1-based ``position`` in the file; ``malformed``, true for a wrong field count, an unclosed
    quote or text after a closing quote; and ``loadable``, true if the file has no malformed records. A valid record
    produces one row, with fields mapped to the schema by position. A malformed record keeps its full raw text in
    ``record``, split across as many rows as needed and numbered from 1 in ``chunk``.
    """
    ship_library(files_df.sparkSession)
    is_compressed = col("uri").rlike(_COMPRESSED_SUFFIX_PATTERN) & (
        col("size_bytes") > 0
    )
    needs_prescan = is_compressed | (col("size_bytes") > split_bytes)
    size_aggs = F.sum("size_bytes"), F.sum(when(needs_prescan, col("size_bytes")))
    total_bytes, prescan_bytes = coalesce_if_tiny(files_df).agg(*size_aggs).first()
    max_start_offset = when(is_compressed, 0).otherwise(col("size_bytes") - 1)
    splits_df = (
        files_df.where(col("size_bytes") > 0)
        .withColumn(
            "start", explode(sequence(lit(0), max_start_offset, lit(split_bytes)))
        )
        .withColumn("stop", when(~is_compressed, col("start") + split_bytes))
    )
    default_context = {
        "starts_inside": lit(False),
        "earlier": lit(0),
        "loadable": lit(None).cast("boolean"),
    }
    planned_df = (
        splits_df.where(~needs_prescan)
        .select("file_path", "uri", "start", "stop")
        .withColumns(default_context)
    )
    if prescan_bytes:
        prescan_df = splits_df.where(needs_prescan).repartition(
            estimate_task_count(files_df.sparkSession, prescan_bytes)
        )
        loadable = coalesce(col("last_malformed") <= int(header), lit(True))
        planned_df = planned_df.union(
            _with_split_context(prescan_df, len(schema))
            .withColumn("loadable", loadable)
            .select(planned_df.columns)
        )

    chunk_schema = StructType.fromDDL(_CHUNK_SCHEMA)
    read_fn = partial(
        _read_splits,
        n_fields=len(schema),
        header=header,
        schema=to_arrow_schema(chunk_schema),
    )
    chunks_df = planned_df.repartition(
        estimate_task_count(files_df.sparkSession, total_bytes or 0)
    ).mapInArrow(read_fn, chunk_schema)
    text = col("record").cast("string")
    fields = from_csv(when(~col("malformed"), text), schema.toDDL(), CSV_DIALECT)
    parsed_df = chunks_df.withColumns(
        {"fields": fields, "record": when(col("malformed"), text)}
    )
    return parsed_df.select(*chunk_schema.names, "fields.*")


def _open(split: dict) -> BinaryIO:
    file_system, path = arrow_location(split["uri"])
    is_compressed = split["stop"] is None
    return io.BufferedReader(
        (
            file_system.open_input_stream
            if is_compressed
            else file_system.open_input_file
        )(path)
    )


def _read_splits(
    batches: Iterator[pa.RecordBatch], n_fields: int, header: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for row in _read_split_rows(split, n_fields, header):
            rows.append(row)
            buffered_bytes += len(row[0]) + len(row[-1])
            if buffered_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)


def _read_split_rows(split: dict, n_fields: int, header: bool) -> Iterator[tuple]:
    with _open(split) as file:
        chunks = CsvSplit(
            file,
            n_fields,
            split["start"],
            split["stop"] or math.inf,
            split["starts_inside"],
        )
        position, loadable = split["earlier"] - header, split["loadable"]
        numbered_chunks = (
            (position, chunk)
            for chunk in chunks
            if (position := position + (chunk.chunk == 1)) > 0
        )
        if loadable is None:
            numbered_chunks = list(numbered_chunks)
            loadable = not any(chunk.malformed for _, chunk in numbered_chunks)
        for position, chunk in numbered_chunks:
            yield split[
                "file_path"
            ], position, chunk.chunk, chunk.malformed, loadable, chunk.text


def _with_split_context(splits_df: DataFrame, n_fields: int) -> DataFrame:
    """Add each split's initial quote state (``starts_inside``), preceding record count (``earlier``) and the position
    of its file's last malformed record (``last_malformed``). Each split is scanned under both initial quote states,
    and the actual state is then resolved from one summary row per split.
    """
    stats_ddl = ", ".join(
        f"from_{state} boolean, records_{state} bigint, last_malformed_{state} bigint"
        for state in _INITIAL_QUOTE_STATES
    )
    summary_schema = StructType.fromDDL(
        f"file_path string, uri string, start bigint, stop bigint, {stats_ddl}"
    )
    prescan_fn = partial(
        _prescan_splits, n_fields=n_fields, schema=to_arrow_schema(summary_schema)
    )

    def resolve_stat(name: str) -> Column:
        return when(col("starts_inside"), col(f"{name}_inside")).otherwise(
            col(f"{name}_outside")
        )

    file_window = Window.partitionBy("uri")
    ordered_window = file_window.orderBy("start")
    return materialize(
        _propagate_quote_states(
            splits_df.mapInArrow(prescan_fn, summary_schema), ordered_window
        )
        .withColumn(
            "starts_inside", lag("from_outside", default=False).over(ordered_window)
        )
        .withColumn(
            "earlier",
            F.sum(resolve_stat("records")).over(ordered_window)
            - resolve_stat("records"),
        )
        .withColumn(
            "last_malformed",
            F.max(col("earlier") + resolve_stat("last_malformed")).over(file_window),
        )
        .select(
            "file_path",
            "uri",
            "start",
            "stop",
            "starts_inside",
            "earlier",
            "last_malformed",
        )
    )


def _prescan_splits(
    batches: Iterator[pa.RecordBatch], n_fields: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        for state, starts_inside in _INITIAL_QUOTE_STATES.items():
            with _open(split) as file:
                csv_split, n_records = (
                    CsvSplit(
                        file,
                        n_fields,
                        split["start"],
                        split["stop"] or math.inf,
                        starts_inside,
                    ),
                    0,
                )
                for chunk in csv_split:
                    n_records += chunk.chunk == 1
                    if chunk.malformed:
                        split[f"last_malformed_{state}"] = n_records
            split |= {
                f"from_{state}": csv_split.ends_inside,
                f"records_{state}": n_records,
            }
        yield pa.RecordBatch.from_pylist([split], schema)


def _propagate_quote_states(
    splits_df: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Convert ``from_outside`` and ``from_inside`` from per-split to cumulative quote state transitions.

    The two columns indicate whether a split ends inside quotes when it starts outside or inside them. Each split
    preserves the state, flips it or forces it to a fixed value, so the cumulative state is the last forced value,
    flipped once for each subsequent flipping split.
    """
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    forced = last(when(outside == inside, outside != flipped), ignorenulls=True).over(
        running_window
    )
    return (
        splits_df.withColumn(
            "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumn("forced", forced)
        .withColumns(
            {
                "from_outside": coalesce("forced", lit(False)) != flipped,
                "from_inside": coalesce("forced", lit(True)) != flipped,
            }
        )
        .drop("flipped", "forced")
    )
