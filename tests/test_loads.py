"""Tests for warehouse state after loads: surrogate keys, unchanged rows, reruns and interrupted runs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull, isnull

from platemart.functions.predicates import all_not_null
from platemart.model import (
    DIMENSIONS,
    FACT,
    FEED,
    LISTINGS,
    RESTAURANT,
    STAR_TABLES,
    TYPE,
)
from platemart.plans.compaction import compact_star_schema
from platemart.plans.dimensions import (
    append_missing_types,
    append_timestamped_restaurants,
    build_dim_restaurant,
    load_missing_types,
)
from platemart.plans.incremental import incremental_star_load
from platemart.sources.data_folder import DataFolder
from platemart.sources.warehouse import Warehouse
from tests.messy_data import make_messy_tables
from tests.support import (
    row_multiset,
    make_df,
    listings,
    collect_tuples,
    write_data_folder,
)
from tests.worked_example import EXAMPLE_LISTINGS


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("data"), make_messy_tables())


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return collect_star_rows(DataFolder(spark, data_dir))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


def collect_star_rows(source) -> dict:
    """Collect each star schema table's rows keyed by ID, asserting that IDs are unique and non-null."""
    tables = {table: collect_tuples(source.read(table)) for table in STAR_TABLES}
    rows_by_id = {
        table: {row[0]: row for row in rows} for table, rows in tables.items()
    }
    assert all(
        len(rows_by_id[table]) == len(rows) and None not in rows_by_id[table]
        for table, rows in tables.items()
    )
    return rows_by_id


def dangling_ids(tables: dict) -> set:
    foreign_keys = {
        (d, fact[index])
        for fact in tables[FACT].values()
        for index, d in enumerate(DIMENSIONS, 1)
    }
    return {
        (d.name, id_)
        for d, id_ in foreign_keys
        if id_ is not None and id_ not in tables[d.table]
    }


def test_returned_member_ids_match_stored_ids(spark, data_dir, warehouse):
    members_df = build_dim_restaurant(spark, data_dir, warehouse.root.uri)
    assert row_multiset(members_df) == row_multiset(
        warehouse.read(RESTAURANT.table).select(members_df.columns)
    )


def test_incremental_fact_references_unique_member_by_natural_key(
    spark, data_dir, stored, warehouse
):
    facts_df = incremental_star_load(spark, data_dir, warehouse.root.uri)
    joined_df = (
        DataFolder(spark, data_dir)
        .read(FEED)
        .distinct()
        .drop("votes")
        .join(facts_df, "record_id")
    )
    for dimension in DIMENSIONS:
        members_df = warehouse.read(dimension.table).select(
            dimension.id, *dimension.member_key()
        )
        referenced_df = joined_df.select(
            dimension.id, *dimension.listing_key(), f"stored_{dimension.id}"
        )
        assert referenced_df.filter(
            isnotnull(dimension.id) != all_not_null(*dimension.key)
        ).isEmpty()
        assert (
            referenced_df.dropna(subset=[dimension.id])
            .join(members_df, members_df.columns, "left_anti")
            .isEmpty()
        )
        inserted_keys_df = members_df.filter(
            col(dimension.id) > max(stored[dimension.table])
        ).select(dimension.key)
        missing_keys_df = (
            referenced_df.filter(isnull(f"stored_{dimension.id}"))
            .select(dimension.key)
            .dropna()
            .distinct()
        )
        assert row_multiset(inserted_keys_df) == row_multiset(missing_keys_df)


@pytest.mark.parametrize(
    ("members", "added"),
    [
        ([], ["Pubs", "PUBS", "buffet", "", None]),
        ([" Buffet"], ["Pubs", "PUBS", ""]),
        (["Buffet", None], []),
    ],
)
def test_load_missing_types_null_handling(spark, tmp_path, members, added):
    rows = [
        {"listed_in_type": text}
        for text in ["Pubs", " Pubs", "PUBS", "buffet", " ", None]
    ]
    folder = write_data_folder(
        tmp_path, {LISTINGS: rows, TYPE.table: list(enumerate(members))}
    )
    result_df = load_missing_types(spark, folder).filter(isnull("stored_id"))
    assert row_multiset(result_df.select("listed_in_type")) == row_multiset(
        (text,) for text in added
    )


def test_append_missing_types_can_ignore_null_members(spark, warehouse):
    with warehouse.change() as change:
        change.replace(
            TYPE.table, make_df(spark, TYPE.table.schema, [(1, None), (2, "buffet")])
        )
        inserted_df = append_missing_types(
            change, listings(spark, EXAMPLE_LISTINGS), ignore_nulls=True
        )
    assert row_multiset(inserted_df.select("listed_in_type")) == row_multiset(
        [("Delivery",), ("Cafes",)]
    )
