"""Surrogate key generation without a central sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    try_add,
)

from platemart.operators.joins import skew_join
from platemart.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores the row's index within its partition.
_ROW_BITS = 33


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in use, or 0 if there is no positive id. New ids must exceed this value."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0)


def with_surrogate_ids(df: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Prepend a column of unique ids greater than ``after``. Each task has its own range, so no shuffle is needed.

    The ids are not consecutive and are only assigned when the rows are written. Materialize them before
    anything references them.
    """
    new_id = try_add(monotonically_increasing_id() + 1, lit(after))
    checked_id = coalesce(new_id, raise_error(f"{id_col} has run out of values"))
    return df.select(checked_id.alias(id_col), "*")


def with_consecutive_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column], after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1`` in the given order, regardless of input partitioning.

    Equivalent to ``row_number`` over an unpartitioned window, but the rows are range-partitioned and sorted in
    parallel, and only the per-partition counts pass through a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_place", _ROW_BITS))
    running_total = F.sum("count").over(Window.orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy("_range")
        .count()
        .select("_range", (running_total - col("count")).alias("_offset"))
    )
    new_id = col("_offset") + col("_place") % 2**_ROW_BITS + (after + 1)
    return skew_join(sorted_df, materialize(offsets_df), ["_range"]).select(
        new_id.alias(id_col), *df.columns
    )
