"""Query input: a warehouse written by a load job, or a plain folder with one Parquet file or dataset per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platemart.model import FEED, LISTINGS, STAR_TABLES, Table
from platemart.sources.files import UNLIMITED_FILE_AGE, escape_glob
from platemart.sources.scratch import resolve_output_folder
from platemart.sources.warehouse import Warehouse


class DataFolder:
    """A snapshot of a folder's tables, taken when it is opened. Only the tables a query reads need to exist.

    A plain folder contains ``listings_raw.parquet``, ``listing_feed.parquet`` and the star schema from previous
    loads as ``stored_<table>.parquet``. In a warehouse, published tables take precedence over these files, and a
    table that exists in neither form is read as empty.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._published = Warehouse(spark, data_dir).snapshot()
        self._folder = self._published.root

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        if self._published.version and not self._is_plain(table):
            return self._published.read(table)
        return self.spark.read.schema(table.schema).parquet(
            escape_glob(self._folder.child(_table_file_name(table)))
        )

    def stream(self, table: Table, files_per_batch: int = 1000) -> DataFrame:
        """Read a plain or attached table as a stream that picks up new Parquet files."""
        (location,) = self._locations(table) or [
            self._folder.child(_table_file_name(table))
        ]
        parent, _, name = escape_glob(location).rpartition("/")
        # Spark treats a non-glob path as a directory; a glob pattern can also match a single file.
        pattern = f"{parent}/{{{name}}}"
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(pattern)

    def stored_warehouse(
        self, output_dir: str | None = None, tables: Sequence[Table] = STAR_TABLES
    ) -> Warehouse:
        """Open the target warehouse for a load from this folder. ``output_dir`` may be this folder itself.

        Any ``tables`` missing from the warehouse are attached from this folder without copying. Listings and feed
        are also attached unless the warehouse has written its own, so reports and audits need only the warehouse.
        """
        warehouse = open_warehouse(self.spark, output_dir)
        with warehouse.change() as transaction:
            missing_tables = [
                table for table in tables if table.name not in transaction.folders
            ]
            source_tables = [
                table
                for table in (LISTINGS, FEED)
                if not transaction.has_written(table)
            ]
            for table in (*missing_tables, *source_tables):
                if locations := self._locations(table):
                    transaction.attach(table, locations, self._published.schema(table))
        return warehouse

    def _is_plain(self, table: Table) -> bool:
        return (
            table.name not in self._published.folders
            and self._folder.count(_table_file_name(table)) > 0
        )

    def _locations(self, table: Table) -> list[str]:
        return (
            [self._folder.child(_table_file_name(table))]
            if self._is_plain(table)
            else self._published.locations(table.name)
        )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings landing table from a data folder."""
    return DataFolder(spark, data_dir).read(LISTINGS)


def open_warehouse(spark: SparkSession, output_dir: str | None = None) -> Warehouse:
    """Open the warehouse at ``output_dir``, defaulting to a new one in the shared folder."""
    return Warehouse(spark, resolve_output_folder(spark, output_dir))


def _table_file_name(table: Table) -> str:
    return (
        f"stored_{table.name}.parquet"
        if table in STAR_TABLES
        else f"{table.name}.parquet"
    )
