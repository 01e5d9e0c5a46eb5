"""Load the feed into the star schema incrementally and idempotently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from platemart.functions.predicates import all_not_null
from platemart.model import BIGINT, FACT, FEED, MEASURES, MEMBER_IDS, Dimension, Table
from platemart.operators.anti_joins import not_exists
from platemart.operators.joins import join_lookups
from platemart.plans.dimensions import append_with_ids
from platemart.plans.facts import (
    LOAD_COLUMNS,
    LOOKUP_ORDER,
    keyed_measures,
    members_for,
)
from platemart.session import run_concurrently
from platemart.sources.data_folder import DataFolder
from platemart.sources.scratch import materialize
from platemart.sources.warehouse import Change

# Maps each loaded feed record to its fact row.
LOADED_RECORDS = Table("loaded_records", {"record_id": BIGINT, "fact_id": BIGINT})


def load_feed(change: Change, feed_df: DataFrame) -> DataFrame:
    """Append one fact per new feed record and one dimension member per missing match key.

    A record that matches several members uses the lowest id. Members, facts and ``LOADED_RECORDS`` are committed
    atomically, so reruns and restarts create no duplicates. Returns the new facts with their ``record_id``;
    each ``stored_<id>`` column holds the member's id if it existed before this load.
    """
    deduplicated_df = feed_df.select(
        "record_id", "arrived_at", *LOAD_COLUMNS
    ).distinct()
    join_key = [col("record_id")]
    new_records_df = materialize(
        not_exists(deduplicated_df, join_key, change.read(LOADED_RECORDS), join_key)
    )
    jobs = [
        partial(_get_or_create_members, change, dimension, new_records_df)
        for dimension in LOOKUP_ORDER
    ]
    lookups = zip(
        run_concurrently(change.spark, jobs),
        (dimension.key for dimension in LOOKUP_ORDER),
    )

    stored_ids = [f"stored_{id_}" for id_ in MEMBER_IDS]
    resolved_df = join_lookups(
        keyed_measures(new_records_df, ["record_id"]), lookups, "left"
    )
    facts_df = append_with_ids(
        change, FACT, resolved_df, keep=["record_id", *stored_ids]
    )
    change.append(LOADED_RECORDS, facts_df)
    return facts_df.select("record_id", *MEMBER_IDS, *stored_ids, *MEASURES)


def incremental_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into the stored star schema, inserting only missing members and exactly one fact per record."""
    data = DataFolder(spark, data_dir)
    with data.stored_warehouse(output_dir).change() as change:
        return load_feed(change, data.read(FEED))


def _get_or_create_members(
    change: Change, dimension: Dimension, records: DataFrame
) -> DataFrame:
    """Insert a member for each new match key, using the attributes and arrival time of its earliest record.

    Returns a lookup from match key to member id, with ``stored_<id>`` set for members that already existed.
    """
    stored_id = f"stored_{dimension.id}"
    earliest_record = F.min(
        struct(col("arrived_at").alias("created_at"), *dimension.listing_attributes())
    )
    keyed_df = records.select("*", *dimension.listing_key()).filter(
        all_not_null(*dimension.key)
    )
    candidates_df = keyed_df.groupBy(*dimension.key).agg(
        earliest_record.alias("member")
    )
    dim_df = (
        members_for(keyed_df, change, dimension)
        .groupBy(*dimension.key)
        .agg(F.min(dimension.id).alias(stored_id))
    )
    keys_df = materialize(candidates_df.join(dim_df, dimension.key, "left"))

    added_df = append_with_ids(
        change, dimension.table, keys_df.filter(isnull(stored_id)).select("member.*")
    )
    matched_df = keys_df.filter(isnotnull(stored_id)).select(
        *dimension.key, stored_id, col(stored_id).alias(dimension.id)
    )
    return matched_df.unionByName(
        added_df.select(*dimension.member_key(), dimension.id), allowMissingColumns=True
    )
