"""Distributed file listing for the CSV staging folder."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema

from platemart.model import BIGINT, TEXT, TIMESTAMP, Table
from platemart.operators.columns import union_all
from platemart.sources.files import Folder, arrow_location
from platemart.sources.scratch import materialize
from platemart.sources.shipping import ship_library

# size_bytes is null for folders.
_ENTRIES = Table(
    "entries", {"uri": TEXT, "size_bytes": BIGINT, "modified_at": TIMESTAMP}
)
_ENTRIES_PER_BATCH = 10_000


def staged_files(
    spark: SparkSession, location: str, *, skip_markers: bool = False
) -> DataFrame:
    """List a folder recursively, or a single file, as ``file_path``, ``uri``, ``size_bytes`` and ``modified_at``
    (truncated to seconds). ``file_path`` is relative to the folder, or equal to ``location`` for a single file.

    When listing a folder, ``skip_markers`` excludes files that match :func:`is_marker`.

    Spark's file sources skip marker files and empty files, and collect the listing on the driver. Instead, tasks
    traverse the tree breadth-first using Arrow file systems, repartitioning folders at each level. No file is opened.
    """
    ship_library(spark)
    root = Folder(spark, location)
    if not root.exists():
        raise FileNotFoundError(location)
    folders = spark.range(1, numPartitions=1).select(lit(root.uri).alias("uri"))
    entries_by_level = []
    list_folders = partial(_list_folders, schema=to_arrow_schema(_ENTRIES.schema))
    while True:
        entries_by_level.append(
            materialize(folders.mapInArrow(list_folders, _ENTRIES.schema))
        )
        subfolders = entries_by_level[-1].where(isnull("size_bytes")).select("uri")
        num_partitions = len(
            subfolders.coalesce(1).take(spark.sparkContext.defaultParallelism)
        )
        if not num_partitions:
            break
        folders = subfolders.repartition(num_partitions)

    files = union_all(entries_by_level).where(isnotnull("size_bytes"))
    if root.is_file():
        return files.select(lit(location).alias("file_path"), "*")
    files = files.select(relative_path(root, col("uri")).alias("file_path"), "*")
    return files.where(~is_marker(col("file_path"))) if skip_markers else files


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a folder's manifest: ``file_path``, ``size_bytes`` and ``modified_at`` from :func:`staged_files`."""
    return staged_files(spark, location).drop("uri")


def is_marker(file_path: Column) -> Column:
    """Check whether Hadoop tools treat a path as a marker or incomplete upload: any path component starts with a dot,
    starts with an underscore and is not a ``key=value`` partition, or ends in ``._COPYING_``.
    """
    return file_path.rlike(
        r"(?:\A|/)(?:\.|_(?!(?:common_)?metadata[^/]*/)[^/=]*+(?:/|\z))|\._COPYING_(?:/|\z)"
    )


def relative_path(folder: Folder, uri: Column) -> Column:
    """Return the path of ``uri`` relative to ``folder``, which must contain it."""
    return substr(uri, lit(len(folder.child("")) + 1))


def _list_folders(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for entry in _list_entries(uri)
    )
    while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _list_entries(uri: str) -> Iterator[dict]:
    """Yield metadata for a file, or for each entry in a folder.

    If there is exactly one subfolder, recurse into it directly since there is nothing to parallelise.
    """
    file_system, path = arrow_location(uri)
    if (file_info := file_system.get_file_info(path)).is_file:
        yield _file_metadata(uri, file_info)
        return
    entries = file_system.get_file_info(arrow_fs.FileSelector(path))
    folders = [
        f"{uri}/{entry.base_name}"
        for entry in entries
        if entry.type == arrow_fs.FileType.Directory
    ]
    yield from (
        _file_metadata(f"{uri}/{entry.base_name}", entry)
        for entry in entries
        if entry.is_file
    )
    yield from (
        _list_entries(folders[0])
        if len(folders) == 1
        else ({"uri": folder} for folder in folders)
    )


def _file_metadata(uri: str, file_info: arrow_fs.FileInfo) -> dict:
    return {
        "uri": uri,
        "size_bytes": file_info.size,
        "modified_at": (file_info.mtime_ns or 0) // 10**9 * 10**6,
    }
