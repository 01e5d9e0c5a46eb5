"""Size-based broadcast and partitioning helpers. Sizes are optimizer estimates, which do not trigger a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from platemart.sources.scratch import materialize

# Below this size, processing an input in one partition is faster than shuffling it.
_SINGLE_PARTITION_MAX_BYTES = 2**19


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the source file size, scaled by the fraction of columns selected."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its estimated size exceeds the broadcast threshold.

    Intended for filtered or aggregated DataFrames that are usually small, but whose estimate reflects their input size.
    """
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use all cores, ahead of work that explodes or parses its rows.

    Larger inputs are returned unchanged, so this adds no shuffle at scale.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    leaves_cores_idle = (
        _SINGLE_PARTITION_MAX_BYTES
        < estimate_size_bytes(df)
        < num_cores * _get_sql_conf(spark).filesOpenCostInBytes() / 2
    )
    return df.repartition(num_cores) if leaves_cores_idle else df


def coalesce_if_tiny(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Coalesce a very small DataFrame to one partition, so grouping and sorting it need no shuffle.

    Larger inputs are returned unchanged. Joins have no useful size estimate, so pass a similarly sized DataFrame as ``like``.
    """
    return (
        df.coalesce(1)
        if estimate_size_bytes(df if like is None else like)
        <= _SINGLE_PARTITION_MAX_BYTES
        else df
    )


def estimate_task_count(spark: SparkSession, num_bytes: int) -> int:
    """Return the number of tasks to use for reading ``num_bytes`` of files."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_bytes / _get_sql_conf(spark).filesMaxPartitionBytes()),
    )


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10MB`` into byte counts."""
    return spark._jconf
