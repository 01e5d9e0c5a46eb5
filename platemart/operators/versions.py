"""Build SCD Type 2 version histories with validity intervals from timestamped observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    to_date,
)


def build_version_history(
    observations_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per interval in which a key's values were unchanged, using null-safe equality.

    Expects at most one observation per key and timestamp. Returns the key columns, ``valid_from``, ``valid_to``
    (null for the current version) and the value columns.

    A window partitioned only by key would put a key's entire history in one task. Instead, consecutive duplicates
    are removed per key and hour, and only the first and last version of each hour are merged across hours.
    """
    hour = struct(to_date(time_col), F.hour(time_col)).alias("hour")
    states_df = observations_df.select(
        *key_cols,
        hour,
        col(time_col).alias("valid_from"),
        struct(*value_cols).alias("state"),
    )

    hour_window = Window.partitionBy(*key_cols, "hour").orderBy("valid_from")
    hourly_df = (
        states_df.withColumn("previous", lag("state").over(hour_window))
        .filter(~col("state").eqNullSafe(col("previous")))
        .withColumn("valid_to", lead("valid_from").over(hour_window))
    )
    is_hour_boundary = isnull("previous") | isnull("valid_to")

    key_window = Window.partitionBy(*key_cols).orderBy("valid_from")
    is_continuation = isnull("previous") & col("state").eqNullSafe(
        lag("state").over(key_window)
    )
    merged_df = (
        hourly_df.filter(is_hour_boundary)
        .withColumns(
            {
                "is_new": ~is_continuation,
                "valid_to": coalesce("valid_to", lead("valid_from").over(key_window)),
            }
        )
        .withColumn("version", count_if("is_new").over(key_window))
        .groupBy(*key_cols, "version", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    output_cols = [*key_cols, "valid_from", "valid_to", "state.*"]
    return merged_df.select(output_cols).unionByName(
        hourly_df.filter(~is_hour_boundary).select(output_cols)
    )
