"""Deduplicate the star schema after repeated append-only loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from platemart.functions.predicates import all_not_null
from platemart.model import DIMENSIONS, FACT, MEASURES, MEMBER_IDS, Dimension
from platemart.operators.joins import skew_join, join_lookups
from platemart.operators.sizing import materialize_for_broadcast
from platemart.session import run_concurrently
from platemart.sources.data_folder import DataFolder
from platemart.sources.scratch import materialize
from platemart.sources.warehouse import Change


def compact_star(change: Change) -> DataFrame:
    """Deduplicate dimension members by match key, remap the facts' foreign keys, then deduplicate the facts.

    Every table keeps the lowest id of each duplicate group. Null and orphaned foreign keys are left unchanged.
    All five tables are committed atomically, so no fact ever references a removed member. Returns the remaining
    facts, with ``copies`` holding the number of original rows each one represents.
    """
    jobs = [
        partial(_deduplicate_members, change, dimension) for dimension in DIMENSIONS
    ]
    id_mappings = zip(
        run_concurrently(change.spark, jobs), ([id_] for id_ in MEMBER_IDS)
    )
    remapped_df = join_lookups(change.read(FACT), id_mappings, "left").withColumns(
        {id_: coalesce(f"surviving_{id_}", id_) for id_ in MEMBER_IDS}
    )
    deduplicated_df = remapped_df.groupBy(*MEMBER_IDS, *MEASURES).agg(
        F.min("fact_id").alias("fact_id"), count("*").alias("copies")
    )
    return change.replace(FACT, deduplicated_df, keep=["copies"])


def compact_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the duplicate members and facts that reloads left in the stored star schema."""
    with DataFolder(spark, data_dir).stored_warehouse(output_dir).change() as change:
        return compact_star(change)


def _deduplicate_members(change: Change, dimension: Dimension) -> DataFrame:
    """Deduplicate and overwrite the dimension. Returns a mapping from each removed id to its ``surviving_<id>``."""
    members_df = change.read(dimension.table)
    surviving_id = f"surviving_{dimension.id}"
    keyed_df = members_df.filter(all_not_null(*dimension.match_on)).select(
        dimension.id, *dimension.member_key()
    )
    duplicate_keys_df = (
        keyed_df.groupBy(*dimension.key)
        .agg(F.min(dimension.id).alias(surviving_id), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    pairs_df = skew_join(
        keyed_df, materialize_for_broadcast(duplicate_keys_df), dimension.key
    )
    map_df = materialize(
        pairs_df.filter(col(dimension.id) != col(surviving_id)).select(
            dimension.id, surviving_id
        )
    )
    change.replace(dimension.table, members_df.join(map_df, dimension.id, "left_anti"))
    return map_df
