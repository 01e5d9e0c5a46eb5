"""Streaming ingestion of CSV files from the staging folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, replace, url_decode
from pyspark.sql.streaming import StreamingQuery

from platemart.model import LISTINGS, Table, text_columns
from platemart.plans.ingest import (
    LANDED_LISTINGS,
    MALFORMED_RECORDS,
    claim_landing_table,
)
from platemart.session import default_settings, listing_settings
from platemart.sources.files import UNLIMITED_FILE_AGE, Folder, escape_glob
from platemart.sources.scratch import materialize
from platemart.sources.stage import is_marker, relative_path, staged_files
from platemart.sources.staged_csv import read_records
from platemart.sources.warehouse import Change, Warehouse
from platemart.streaming.sinks import UNTIL_CAUGHT_UP, Trigger, start_stream

# Tracks ingested files that Spark's file source skips.
SWEPT_FILES = Table("swept_files", text_columns("file_path"))
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_file_ingest(
    warehouse: Warehouse,
    stage_dir: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
    files_per_batch: int = 20_000,
    *,
    skip_markers: bool = False,
) -> StreamingQuery:
    """Append the valid records of each new staged file to the landing table, and quarantine the malformed ones
    in ``MALFORMED_RECORDS``. Unlike the batch load, this does not reject a whole file for a malformed record.

    The file stream discovers each file once, regardless of age. It carries only paths, at most ``files_per_batch``
    per micro-batch, so that large files can be read in splits with the declared schema. It skips names that look
    like marker files, so unless ``skip_markers`` is set, each trigger also scans the folder for those.
    """
    spark = warehouse.spark
    stream_df = _read_file_stream(spark, Folder(spark, stage_dir), files_per_batch)
    if not skip_markers:
        heartbeat_df = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .option("numPartitions", 1)
            .load()
        )
        stream_df = stream_df.unionByName(
            heartbeat_df.select(lit(None).cast("string").alias("uri")),
            allowMissingColumns=True,
        )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        claim_landing_table(change, "the file stream")
        batch_df = materialize(batch_df)
        files_df = batch_df.filter(isnotnull("uri"))
        if not batch_df.filter(isnull("uri")).isEmpty():
            files_df = files_df.union(
                _register_skipped_files(change, stage_dir).select(files_df.columns)
            )
        routes = {
            MALFORMED_RECORDS: col("malformed"),
            LANDED_LISTINGS: ~col("malformed"),
        }
        if not files_df.isEmpty():
            change.route(read_records(files_df, LISTINGS.schema), routes)

    return start_stream(stream_df, warehouse, "file_ingest", process_batch, trigger)


def ingest_arrived_files(warehouse: Warehouse, stage_dir: str) -> DataFrame:
    """Run the file stream until it has caught up with the staging folder, and return the landing table."""
    with default_settings(warehouse.spark, listing_settings(warehouse.spark)):
        start_file_ingest(warehouse, stage_dir).awaitTermination()
    return warehouse.read(LANDED_LISTINGS)


def _read_file_stream(
    spark: SparkSession, stage: Folder, files_per_batch: int
) -> DataFrame:
    """Stream file metadata from Spark's file source, using the ``staged_files`` schema. No content is read."""
    uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(escape_glob(stage.uri))
        .select(
            relative_path(stage, uri).alias("file_path"),
            uri.alias("uri"),
            col("length").alias("size_bytes"),
        )
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def _register_skipped_files(change: Change, stage_dir: str) -> DataFrame:
    """Return new files that the file source skips, and record them as ingested in this transaction."""
    skipped_df = staged_files(change.spark, stage_dir).filter(
        is_marker(col("file_path")) & (col("size_bytes") > 0)
    )
    new_files_df = materialize(
        skipped_df.join(change.read(SWEPT_FILES), "file_path", "left_anti")
    )
    if not new_files_df.isEmpty():
        change.append(SWEPT_FILES, new_files_df)
    return new_files_df
