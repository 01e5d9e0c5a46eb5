"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job needs more than once is written there rather than kept on the executors, so losing an
executor costs only its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from platemart.session import is_local, run_concurrently
from platemart.sources.files import TemporaryFolder, escape_glob

_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="platemart-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return a job's output path: ``chosen`` if provided, otherwise a unique path in the shared folder."""
    return (
        chosen
        or f"{shared_folder(spark).rstrip('/')}/platemart-output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back. Files are kept until released or the application exits.

    This truncates the lineage, makes generated IDs stable, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark), "platemart-scratch")
    rows.write.mode("append").parquet(folder.uri)
    table = spark.read.schema(rows.schema).parquet(escape_glob(folder.uri))
    _folders[table] = folder
    _materialized_in_scope.get([]).append(table)
    return table


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def create_scratch_folder(table: DataFrame) -> TemporaryFolder:
    """Create a folder for files that tasks derive from a non-materialized table. Releasing the table deletes it."""
    spark = table.sparkSession
    folder = _folders[table] = TemporaryFolder(
        spark, shared_folder(spark), "platemart-scratch"
    )
    _materialized_in_scope.get([]).append(table)
    return folder


def release(*tables: DataFrame) -> None:
    """Delete the folders that :func:`materialize` or :func:`create_scratch_folder` created for ``tables``, if any."""
    for table in tables:
        if folder := _folders.pop(table, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, :func:`release` everything materialized inside the block. Use for jobs that write out their results."""
    materialized: list[DataFrame] = []
    token = _materialized_in_scope.set(materialized)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        release(*materialized)
