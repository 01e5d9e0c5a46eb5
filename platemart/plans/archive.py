"""Archive delisted restaurants from the star schema, along with the rows that only they reference."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platemart.functions.predicates import all_not_null
from platemart.model import (
    CUISINE,
    FACT,
    LISTINGS,
    LOCATION,
    RESTAURANT,
    STAR_TABLES,
    TYPE,
    Dimension,
    Table,
)
from platemart.operators.anti_joins import not_exists
from platemart.operators.columns import union_all
from platemart.operators.joins import skew_join
from platemart.session import run_concurrently
from platemart.sources.data_folder import DataFolder
from platemart.sources.scratch import materialize, scratch_scope
from platemart.sources.warehouse import Change

ARCHIVES = {table: Table(f"{table.name}_archive", table.types) for table in STAR_TABLES}
_STATE_COLUMNS = ("table_name", "row_id", "state")


def archive_delisted(change: Change, listings: DataFrame) -> None:
    """Move delisted restaurants, their facts, and any dimension members this orphans from the star schema to
    ``ARCHIVES``. A restaurant is delisted if its match key has no nulls and matches no listing.

    All ten tables are updated atomically, so no row is lost and no live fact references an archived member.
    """
    matchable_df = change.read(RESTAURANT.table).filter(
        all_not_null(*RESTAURANT.match_on)
    )
    matchable_df = matchable_df.select(RESTAURANT.id, *RESTAURANT.match_on)
    delisted_df = not_exists(
        matchable_df,
        RESTAURANT.member_key(),
        listings,
        RESTAURANT.listing_key(),
        skewed=True,
    )
    restaurant_ids = materialize(delisted_df.select(RESTAURANT.id))
    if restaurant_ids.isEmpty():
        return
    archive_tasks = [
        partial(_archive_rows, change, table, restaurant_ids)
        for table in (FACT, RESTAURANT.table)
    ]
    archived_facts, _ = run_concurrently(change.spark, archive_tasks)

    def archive_orphans(dimension: Dimension) -> None:
        candidate_ids, live_ids = (
            df.select(dimension.id).distinct()
            for df in (archived_facts, change.read(FACT))
        )
        _archive_rows(
            change,
            dimension.table,
            materialize(candidate_ids.join(live_ids, dimension.id, "left_anti")),
        )

    run_concurrently(
        change.spark,
        [
            partial(archive_orphans, dimension)
            for dimension in (LOCATION, CUISINE, TYPE)
        ],
    )


def archive_delisted_restaurants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive stored restaurants that are missing from the crawl and return each row's state (live or archived)."""
    data_folder = DataFolder(spark, data_dir)
    with scratch_scope(), data_folder.stored_warehouse(output_dir).change() as change:
        archive_delisted(change, data_folder.read(LISTINGS))
    return union_all(
        change.read(source_table)
        .select(lit(table.name), table.columns[0], lit(state))
        .toDF(*_STATE_COLUMNS)
        for table, archive_table in ARCHIVES.items()
        for state, source_table in (("live", table), ("archived", archive_table))
    )


def _archive_rows(change: Change, table: Table, ids: DataFrame) -> DataFrame:
    """Archive the rows of ``table`` that match ``ids`` in a single pass and return them. ``ids`` must be distinct."""
    flagged_df = skew_join(
        change.read(table), ids.withColumn("_goes", lit(True)), ids.columns, "left"
    )
    for field in change.schema(table):
        change.add_column(ARCHIVES[table], field.name, field.dataType)
    change.truncate(table)
    return change.route(flagged_df, {ARCHIVES[table]: col("_goes"), table: lit(True)})[
        ARCHIVES[table]
    ]
