"""Sorting and top-k helpers. The warehouse sorts null as the largest value, the opposite of Spark's default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def asc_nulls_last(column: Column | str) -> Column:
    """Return an ascending sort expression with nulls last."""
    return F.asc_nulls_last(column)


def desc_nulls_first(column: Column | str) -> Column:
    """Return a descending sort expression with nulls first."""
    return F.desc_nulls_first(column)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark limits every input partition to ``k`` rows per group before the shuffle
    (``WindowGroupLimit``), so no single task receives all rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest ``order_by`` values. Nulls sort lowest.

    Uses an aggregate rather than a window, so it is partially aggregated before the shuffle and works on streams.
    """
    value_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(df.columns)
