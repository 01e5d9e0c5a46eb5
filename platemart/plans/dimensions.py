"""Load the dimension tables from listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from platemart.functions.text import normalised
from platemart.functions.timestamps import DEFAULT_AS_OF, load_timestamp
from platemart.model import (
    CUISINE,
    DIMENSIONS,
    FACT,
    LISTINGS,
    LOCATION,
    RESTAURANT,
    TYPE,
    Dimension,
    Table,
)
from platemart.operators.anti_joins import not_exists, not_in
from platemart.operators.columns import union_all
from platemart.operators.keys import get_max_id, with_surrogate_ids
from platemart.session import run_concurrently
from platemart.sources.data_folder import DataFolder
from platemart.sources.warehouse import Change


def append_with_ids(
    change: Change, table: Table, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Append and return rows, filling the table's first column with surrogate keys above all ids in use."""
    id_column = table.columns[0]
    max_id = get_max_used_id(change, table)
    return change.append(table, with_surrogate_ids(df, id_column, max_id), keep)


def get_max_used_id(change: Change, table: Table) -> int:
    """Return the highest id in use for the table. Foreign keys in the fact table count as used, so an orphaned fact
    cannot accidentally match a new member.
    """
    id_column = table.columns[0]
    sources = [
        source
        for source in {table, FACT}
        if change.folders.get(source.name) and id_column in source.columns
    ]
    return (
        get_max_id(
            union_all(change.read(s).select(id_column) for s in sources), id_column
        )
        if sources
        else 0
    )


def distinct_members(listings: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct combinations of the dimension's raw attributes in the listings, including nulls."""
    return listings.select(dimension.listing_attributes()).distinct()


def append_members(
    change: Change,
    dimension: Dimension,
    listings: DataFrame,
    created_at: Column | None = None,
) -> DataFrame:
    """Append and return the listings' distinct members, including any that already exist in the dimension.

    ``created_at`` sets their load timestamp if the dimension has that column.
    """
    members_df = distinct_members(listings, dimension)
    if created_at is not None:
        members_df = members_df.withColumn("created_at", created_at)
    return append_with_ids(change, dimension.table, members_df)


def append_all_members(
    change: Change, listings: DataFrame, created_at: Column | None = None
) -> None:
    """Run :func:`append_members` concurrently for all four dimensions."""
    jobs = [
        partial(append_members, change, dimension, listings, created_at)
        for dimension in DIMENSIONS
    ]
    run_concurrently(change.spark, jobs)


def rebuild_dimension(
    change: Change, dimension: Dimension, listings: DataFrame
) -> DataFrame:
    """Create or replace a dimension from the listings. Returns the stored ids and attributes."""
    change.truncate(dimension.table)
    return append_members(change, dimension, listings).select(
        dimension.id, *dimension.attributes
    )


def append_missing_types(
    change: Change, listings: DataFrame, *, ignore_nulls: bool = False
) -> DataFrame:
    """Append and return the trimmed listing types missing from the dimension, matching case-insensitively.

    All case variants of a new type are inserted. SQL ``NOT IN`` semantics apply, so a null member blocks all inserts.
    With ``ignore_nulls``, null members are ignored and a null type is never inserted.
    """
    types_df = listings.select(
        trim("listed_in_type").alias("listed_in_type")
    ).distinct()
    dim_df = change.read(TYPE.table)
    key = [normalised("listed_in_type")]
    new_df = (
        not_exists(types_df.dropna(), key, dim_df, key)
        if ignore_nulls
        else not_in(types_df, key, dim_df, key)
    )
    return append_with_ids(change, TYPE.table, new_df)


def build_dim_restaurant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the restaurant dimension with one surrogate key per distinct name, address, flags and URL."""
    return _build_dimension(spark, data_dir, output_dir, RESTAURANT)


def build_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location dimension with one surrogate key per distinct phone string."""
    return _build_dimension(spark, data_dir, output_dir, LOCATION)


def build_dim_cuisine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cuisine dimension with one surrogate key per distinct pair of dish list and cuisine list."""
    return _build_dimension(spark, data_dir, output_dir, CUISINE)


def build_dim_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the type dimension with one surrogate key per distinct raw listing type."""
    return _build_dimension(spark, data_dir, output_dir, TYPE)


def load_missing_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing listing types into the stored dimension and return all its members.

    ``stored_id`` is null for newly inserted members.
    """
    data = DataFolder(spark, data_dir)
    with data.stored_warehouse(output_dir).change() as change:
        stored_df = change.read(TYPE.table)
        return _union_stored_and_added(
            TYPE, stored_df, append_missing_types(change, data.read(LISTINGS))
        )


def append_timestamped_restaurants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the listings' restaurants to the stored dimension with one load timestamp and return all its members.

    ``stored_id`` is null for newly inserted members.
    """
    data = DataFolder(spark, data_dir)
    with data.stored_warehouse(output_dir).change() as change:
        stored_df = change.read(RESTAURANT.table)
        added_df = append_members(
            change, RESTAURANT, data.read(LISTINGS), load_timestamp(as_of)
        )
        return _union_stored_and_added(RESTAURANT, stored_df, added_df)


def _build_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    with data.stored_warehouse(output_dir, tables=()).change() as change:
        return rebuild_dimension(change, dimension, data.read(LISTINGS))


def _union_stored_and_added(
    dimension: Dimension, stored_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    members_df = stored_df.withColumn("stored_id", col(dimension.id)).unionByName(
        added_df, allowMissingColumns=True
    )
    return members_df.select(dimension.id, "stored_id", *dimension.table.columns[1:])
