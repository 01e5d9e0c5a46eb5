"""Basic table maintenance: full refresh, append, id assignment and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platemart.model import FEED, LISTINGS, LOCATION, RESTAURANT, TIMESTAMP
from platemart.operators.keys import get_max_id, with_consecutive_ids
from platemart.operators.ranking import asc_nulls_last
from platemart.plans.dimensions import distinct_members
from platemart.sources.data_folder import DataFolder, open_warehouse


def refresh_landing_from_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace the landing table from the deduplicated feed records."""
    with open_warehouse(spark, output_dir).change() as change:
        return change.replace(
            LISTINGS, DataFolder(spark, data_dir).read(FEED).distinct()
        )


def append_feed_to_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all feed records to the landing table, including duplicates, and return the table."""
    data = DataFolder(spark, data_dir)
    with data.stored_warehouse(output_dir, tables=()).change() as change:
        change.append(LISTINGS, data.read(FEED))
        return change.read(LISTINGS)


def assign_new_restaurant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the listings' distinct restaurants in sorted order, after the highest stored id.

    Intended for consumers that need small, deterministic ids. Regular loads allow gaps in ids to avoid a sort.
    """
    data = DataFolder(spark, data_dir)
    df = distinct_members(data.read(LISTINGS), RESTAURANT)
    max_id = get_max_id(data.read(RESTAURANT.table), RESTAURANT.id)
    return with_consecutive_ids(
        df, RESTAURANT.id, [asc_nulls_last(name) for name in df.columns], max_id
    )


def add_location_load_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a nullable ``created_at`` column to the stored location dimension. It is null for existing members.

    The column is recorded in the warehouse metadata, so later reads and appends include it. No files are rewritten.
    """
    with DataFolder(spark, data_dir).stored_warehouse(output_dir).change() as change:
        change.add_column(LOCATION.table, "created_at", TIMESTAMP)
        return change.read(LOCATION.table)
