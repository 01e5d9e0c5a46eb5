"""Test successive warehouse maintenance operations, checking the stored state between steps."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from platemart.model import BIGINT, FACT, LISTINGS, LOCATION, RESTAURANT, TYPE
from platemart.plans.archive import ARCHIVES, archive_delisted_restaurants
from platemart.plans.compaction import compact_star_schema
from platemart.plans.dimensions import (
    append_members,
    append_timestamped_restaurants,
    load_missing_types,
)
from platemart.plans.tables import add_location_load_time
from platemart.sources.data_folder import DataFolder
from platemart.sources.warehouse import Warehouse
from tests.support import row_multiset, listings, stop_at_publish, write_data_folder

LOADED_AT = datetime(2024, 6, 1)


def format_value(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(" ", "milliseconds")
    return (
        None
        if value is None
        else f"{value:g}" if isinstance(value, float) else str(value)
    )


def test_added_column_is_persisted_populated_preserved_by_compaction_and_added_once(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "data", {LOCATION.table: [(1, "555"), (2, " 555")]}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    add_location_load_time(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert row_multiset(warehouse.read(LOCATION.table)) == row_multiset(
        [(1, "555", None), (2, " 555", None)]
    )

    with warehouse.change() as transaction:
        append_members(
            transaction,
            LOCATION,
            listings(spark, [{"phone": "777"}]),
            lit(LOADED_AT.isoformat()),
        )
    compact_star_schema(spark, warehouse_dir, warehouse_dir)
    expected = row_multiset([("555", None), ("777", LOADED_AT)])
    assert (
        row_multiset(
            DataFolder(spark, warehouse_dir).read(LOCATION.table).drop(LOCATION.id)
        )
        == expected
    )

    version = warehouse.snapshot().version
    assert (
        row_multiset(
            add_location_load_time(spark, data_dir, warehouse_dir).drop(LOCATION.id)
        )
        == expected
    )
    assert warehouse.snapshot().version == version
    with pytest.raises(
        ValueError, match="another type"
    ), warehouse.change() as transaction:
        transaction.add_column(LOCATION.table, "created_at", BIGINT)


def test_new_dimension_member_skips_ids_referenced_by_orphaned_facts(spark, tmp_path):
    orphaned_fact = {"fact_id": 1, "type_id": 2}
    tables = {
        LISTINGS: [{"listed_in_type": "Cafes"}],
        TYPE.table: [(1, "Buffet")],
        FACT: [orphaned_fact],
    }
    assert {
        row.type_id
        for row in load_missing_types(
            spark, write_data_folder(tmp_path, tables)
        ).collect()
    } == {1, 3}


def test_archiving_recovers_from_interruption_preserves_rows_and_is_idempotent(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_at_publish(2):
        archive_delisted_restaurants(spark, data_dir, str(tmp_path))
    assert warehouse.read(ARCHIVES[RESTAURANT.table]).isEmpty()
    first_result = row_multiset(
        archive_delisted_restaurants(spark, data_dir, str(tmp_path))
    )
    version = warehouse.snapshot().version
    assert (
        row_multiset(archive_delisted_restaurants(spark, data_dir, str(tmp_path)))
        == first_result
    )
    assert (
        warehouse.snapshot().version == version
        and not warehouse.read(ARCHIVES[FACT]).isEmpty()
    )
    for table, archive in ARCHIVES.items():
        assert row_multiset(
            warehouse.read(table).union(warehouse.read(archive))
        ) == row_multiset(DataFolder(spark, data_dir).read(table))
