"""File I/O inside Spark tasks, for formats that have no Spark data source."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from platemart.session import shuffle_partitions
from platemart.sources.files import Folder, arrow_location
from platemart.sources.shipping import ship_library


def require_empty_folder(spark: SparkSession, location: str) -> Folder:
    """Return the output folder for tasks. Raise if it is not empty, so that outputs of different runs never mix."""
    folder = Folder(spark, location)
    if folder.is_file() or folder.count("*"):
        raise FileExistsError(f"{folder.uri} is not empty.")
    ship_library(spark)
    return folder


def part_name(file_index: int, suffix: str) -> str:
    """Return the name of the current task's n-th part file. Names are sortable and stable across task retries."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it on success, so that readers never pick up a failed task's partial file."""
    file_system, folder = arrow_location(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder for random-access reads."""
    file_system, folder = arrow_location(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a DataFrame with one row per file, so files are processed in parallel however small the rows are."""
    spark = files.sparkSession
    ship_library(spark)
    return files.repartition(max(1, min(files.count(), shuffle_partitions(spark))))
