"""Restore the star schema from its CSV exports to recover or migrate a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, lit, raise_error, when

from platemart.model import FACT, STAR_TABLES, Table, TableSource, text_columns
from platemart.operators.columns import conform_to_schema, union_all
from platemart.plans.incremental import LOADED_RECORDS
from platemart.session import run_concurrently
from platemart.sources.scratch import scratch_scope
from platemart.sources.stage import staged_files
from platemart.sources.staged_csv import read_records
from platemart.sources.warehouse import Warehouse


def restore_star(warehouse: Warehouse, bundle_dir: str) -> None:
    """Create or replace the four dimensions and the fact table from an export bundle, preserving their ids.

    A missing dataset, malformed record or failed cast aborts the restore and leaves all tables unchanged.
    Timestamps are truncated to milliseconds, and the string ``\\N`` is restored as null. Feed records whose facts
    are missing from the bundle are no longer marked as loaded.
    """
    with scratch_scope(), warehouse.change() as change:

        def restore_table(table: Table) -> None:
            change.replace(
                table, _read_dataset(change.spark, f"{bundle_dir}/{table.name}", table)
            )

        run_concurrently(
            change.spark, [partial(restore_table, table) for table in STAR_TABLES]
        )
        if change.folders.get(LOADED_RECORDS.name):
            change.replace(
                LOADED_RECORDS,
                change.read(LOADED_RECORDS).join(
                    change.read(FACT), "fact_id", "left_semi"
                ),
            )


def star_rows(tables: TableSource) -> DataFrame:
    """Union the five star schema tables, with ``table_name``, the primary key as ``row_id``, and all other columns."""
    column_types = {
        name: data_type
        for table in STAR_TABLES
        for name, data_type in list(table.types.items())[1:]
    }
    schema = Table(
        "star_rows",
        {**text_columns("table_name"), "row_id": FACT.types["fact_id"], **column_types},
    ).schema

    def read_with_table_name(table: Table) -> DataFrame:
        df = (
            tables.read(table)
            .select(table.columns)
            .withColumnRenamed(table.columns[0], "row_id")
        )
        return conform_to_schema(df.withColumn("table_name", lit(table.name)), schema)

    return union_all(map(read_with_table_name, STAR_TABLES))


def _read_dataset(spark: SparkSession, path: str, table: Table) -> DataFrame:
    files_df = staged_files(spark, path, skip_markers=True)
    records_df = read_records(
        files_df, Table(table.name, text_columns(*table.columns)).schema, header=False
    )

    def cast_or_raise(name: str) -> Column:
        value = col(name).try_cast(table.types[name])
        is_invalid = col("malformed") | (isnotnull(name) & value.isNull())
        message = format_string(
            f"Record %d of {table.name}/%s cannot be read.", "position", "file_path"
        )
        return when(is_invalid, raise_error(message)).otherwise(value).alias(name)

    return records_df.select(*map(cast_or_raise, table.columns))
