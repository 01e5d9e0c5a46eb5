"""Apply vectorised Arrow and NumPy functions to DataFrame columns in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from platemart.operators.columns import unique_column_name
from platemart.sources.shipping import ship_library

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Vectorised code allocates temporaries many times the size of its input. This limit keeps them CPU cache-friendly.
SLICE_BYTES = 2**20


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``func`` to the inputs, without a shuffle.

    ``func`` takes one Arrow array per input and returns one array or list per output column. Only the input
    columns are serialised to the Python workers.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_batch(batch, slice_bytes):
                results = zip(func(*chunk.flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(*result) for result in results], fields=fields
                )

    ship_library(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    result_df = df.withColumn(result_col, udf(struct(*_alias_inputs(inputs))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def slice_batch(batch: Batch, max_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """Split a batch into consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_batch(batch[: len(batch) // 2], max_bytes)
        yield from slice_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _alias_inputs(inputs: Sequence[Column | str]) -> list[Column]:
    return [
        (col(c) if isinstance(c, str) else c).alias(f"input{i}")
        for i, c in enumerate(inputs)
    ]


def _to_arrow_array(values: Sequence, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
