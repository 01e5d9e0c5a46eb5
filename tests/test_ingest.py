"""Tests for batch, incremental and streaming ingestion of staged files, and for ingestion within the full run."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from platemart.model import LISTINGS, RESTAURANT
from platemart.plans.full_run import run_warehouse
from platemart.plans.ingest import (
    LANDED_LISTINGS,
    MALFORMED_RECORDS,
    load_named_file,
    load_new_files,
    reconcile_load_history,
    replace_landing_table,
    validate_files,
)
from platemart.sources.files import Folder
from platemart.sources.scratch import shared_folder
from platemart.sources.warehouse import Warehouse
from platemart.streaming.files import ingest_arrived_files, start_file_ingest
from tests.support import row_multiset, listings_csv, stop_at_publish, write_files
from tests.worked_example import EXAMPLE_LISTINGS

AS_OF = datetime(2024, 5, 31, 10)
# The malformed records in broken.csv are synthetic.
FILES = {
    "day1/first.csv": listings_csv(EXAMPLE_LISTINGS[:4]),
    "day1/broken.csv": listings_csv([{"name": "Sound"}]) + 'too,few\n"never closed',
    "_late/.second.csv": listings_csv(EXAMPLE_LISTINGS[4:]),
    "day2/header.csv": listings_csv([]),
    "empty.csv": "",
}
LANDED_ROWS = dict(zip(FILES, [4, 0, 7, 0, 0]))
MALFORMED = [
    ("day1/broken.csv", 2, 1, "too,few"),
    ("day1/broken.csv", 3, 1, '"never closed'),
]


@pytest.fixture
def stage(tmp_path):
    return write_files(tmp_path / "stage", FILES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


def expected_history(run_by_path: dict[str, int]):
    statuses = {path: "rejected" if "broken" in path else "loaded" for path in FILES}
    return row_multiset(
        (path, statuses[path], run, LANDED_ROWS[path])
        for path, run in run_by_path.items()
    )


def test_validation_reports_each_staged_file(spark, stage):
    expected_valid = [
        (path, row_count, 0, None, True)
        for path, row_count in LANDED_ROWS.items()
        if "broken" not in path
    ]
    assert row_multiset(validate_files(spark, stage)) == row_multiset(
        [*expected_valid, ("day1/broken.csv", 3, 2, 2, False)]
    )


def test_replace_landing_table_rejects_malformed_files_and_is_idempotent(
    stage, warehouse
):
    for _ in range(2):
        with warehouse.change() as change:
            replace_landing_table(change, stage)
    assert row_multiset(warehouse.read(LISTINGS)) == row_multiset(
        map(row.get, LISTINGS.columns) for row in EXAMPLE_LISTINGS
    )
    assert row_multiset(warehouse.read(MALFORMED_RECORDS)) == row_multiset(MALFORMED)


def test_marker_files_are_skipped_when_requested(spark, stage, warehouse):
    assert validate_files(spark, stage, skip_markers=True).count() == len(FILES) - 1
    start_file_ingest(warehouse, stage, skip_markers=True).awaitTermination()
    assert warehouse.read(LISTINGS).count() == 5


def test_named_file_is_validated_and_loaded_or_rejected(
    spark, stage, warehouse, caplog
):
    malformed_path = f"{stage}/day1/broken.csv"
    assert row_multiset(validate_files(spark, malformed_path)) == row_multiset(
        [(malformed_path, 3, 2, 2, False)]
    )
    assert load_named_file(warehouse, "_late/.second.csv", stage) and load_named_file(
        warehouse, "empty.csv", stage
    )
    version = warehouse.snapshot().version
    assert (
        not load_named_file(warehouse, malformed_path) and malformed_path in caplog.text
    )
    assert warehouse.snapshot().version == version
    assert row_multiset(warehouse.read(LANDED_LISTINGS).select("file_path")) == {
        ("_late/.second.csv",): 7
    }
    with pytest.raises(FileNotFoundError):
        load_named_file(warehouse, "day1", stage)
    assert load_new_files(warehouse, stage) == len(FILES) - 2


def test_loads_and_micro_batches_clean_up_scratch_tables(
    spark, stage, warehouse, tmp_path
):
    scratch_root = Folder(spark, shared_folder(spark))
    initial_count = scratch_root.count("platemart-scratch-*")
    load_new_files(warehouse, stage, files_per_commit=3)
    ingest_arrived_files(Warehouse(spark, str(tmp_path / "streamed")), stage)
    assert scratch_root.count("platemart-scratch-*") == initial_count


def test_empty_stage_loads_nothing(spark, tmp_path, warehouse):
    (tmp_path / "stage").mkdir()
    assert validate_files(spark, str(tmp_path / "stage")).count() == 0
    assert load_new_files(warehouse, str(tmp_path / "stage")) == 0
    with warehouse.change() as change:
        assert replace_landing_table(change, str(tmp_path / "stage")).count() == 0


def test_incremental_load_reads_only_new_files(stage, warehouse):
    first_run_paths = ["day1/first.csv", "day1/broken.csv"]
    for path in first_run_paths:
        os.utime(f"{stage}/{path}", (0, 0))
    assert load_new_files(warehouse, stage, modified_before=AS_OF) == 2
    write_files(Path(stage), {"day1/first.csv": "header\nchanged after its load"})
    assert load_new_files(warehouse, stage) == 3
    assert load_new_files(warehouse, stage) == 0
    assert row_multiset(reconcile_load_history(warehouse)) == expected_history(
        {path: 1 if path in first_run_paths else 2 for path in FILES}
    )


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_load_resumes_and_processes_each_file_exactly_once(
    stage, warehouse, published
):
    with stop_at_publish(2, published=published):
        load_new_files(warehouse, stage, files_per_commit=2)
    assert load_new_files(warehouse, stage, files_per_commit=2) == (
        1 if published else 3
    )
    assert row_multiset(reconcile_load_history(warehouse)) == expected_history(
        dict.fromkeys(FILES, 1)
    )


@pytest.mark.parametrize("published", [False, True])
def test_file_stream_quarantines_malformed_records_and_recovers_from_failure(
    stage, warehouse, published
):
    with stop_at_publish(2, published=published):
        start_file_ingest(warehouse, stage, files_per_batch=1).awaitTermination()
    start_file_ingest(warehouse, stage).awaitTermination()
    write_files(Path(stage), {"day3/old copy.csv": FILES["day1/first.csv"]})
    os.utime(f"{stage}/day3/old copy.csv", (1, 1))
    start_file_ingest(warehouse, stage).awaitTermination()

    expected_counts = {
        "day1/first.csv": 4,
        "day1/broken.csv": 1,
        "_late/.second.csv": 7,
        "day3/old copy.csv": 4,
    }
    assert row_multiset(
        warehouse.read(LANDED_LISTINGS).groupBy("file_path").count()
    ) == row_multiset(expected_counts.items())
    assert row_multiset(warehouse.read(MALFORMED_RECORDS)) == row_multiset(MALFORMED)


def test_loaders_do_not_append_to_each_others_landing_table(stage, warehouse):
    with warehouse.change() as change:
        replace_landing_table(change, stage)
    with pytest.raises(ValueError, match="would repeat files"):
        load_new_files(warehouse, stage)
    with pytest.raises(StreamingQueryException, match="would repeat files"):
        ingest_arrived_files(warehouse, stage)
    assert warehouse.read(LISTINGS).count() == len(EXAMPLE_LISTINGS)


def test_resumed_full_run_reuses_original_as_of_timestamp(spark, stage, warehouse):
    with stop_at_publish(2):
        run_warehouse(spark, stage, warehouse.root.uri)
    landing_folders = warehouse.snapshot().folders[LISTINGS.name]
    stopped_at = datetime.now(timezone.utc).replace(tzinfo=None)
    run_warehouse(spark, stage, warehouse.root.uri)
    assert warehouse.snapshot().folders[LISTINGS.name] == landing_folders
    assert all(
        member.created_at < stopped_at
        for member in warehouse.read(RESTAURANT.table).collect()
    )


def test_full_run_rejects_output_path_inside_stage(spark, stage):
    with pytest.raises(ValueError, match="inside"):
        run_warehouse(spark, stage, f"{stage}/output", AS_OF)
