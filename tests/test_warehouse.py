from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from platemart.model import BIGINT, TEXT, Table
from platemart.session import default_settings, run_concurrently
from platemart.sources.scratch import materialize, shared_folder
from platemart.sources.warehouse import Warehouse
from tests.support import row_multiset

NUMBERS = Table("numbers", {"id": BIGINT})
OTHERS = Table("others", {"id": BIGINT})


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path / "ware house[1]"))
    with seeded_warehouse.change() as txn:
        txn.replace(NUMBERS, spark.range(2))
    return seeded_warehouse


def test_append_then_overwrite_from_same_table(spark, warehouse):
    with warehouse.change() as txn:
        assert row_multiset(txn.append(NUMBERS, spark.range(1))) == row_multiset([(0,)])
        txn.replace(NUMBERS, txn.read(NUMBERS).select((col("id") + 10).alias("id")))
    assert row_multiset(
        Warehouse(spark, warehouse.root.uri).read(NUMBERS)
    ) == row_multiset([(10,), (10,), (11,)])


def test_interrupted_transaction_leaves_tables_unchanged(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.change() as txn:
        txn.replace(NUMBERS, spark.range(5))
        txn.append(OTHERS, spark.range(5))
        raise KeyboardInterrupt
    assert (warehouse.read(NUMBERS).count(), warehouse.read(OTHERS).count()) == (2, 0)
    assert len(warehouse.unused_paths()) == 2


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace(NUMBERS, spark.range(5))
    assert snapshot.read(NUMBERS).count() == 2


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    backup_path = shutil.copytree(tmp_path / "ware house[1]", tmp_path / "backup")
    numbers_df = Warehouse(spark, str(backup_path)).read(NUMBERS)
    assert numbers_df.count() == 2 and all(
        "/backup/" in file for file in numbers_df.inputFiles()
    )


def test_conflicting_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as stale_txn:
        stale_txn.truncate(NUMBERS)
        with warehouse.change() as concurrent_txn:
            concurrent_txn.append(NUMBERS, spark.range(1))
    assert warehouse.read(NUMBERS).count() == 3


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    evolved_table = Table(NUMBERS.name, {"id": BIGINT, "note": TEXT})
    with warehouse.change() as txn:
        txn.append(
            evolved_table,
            spark.range(7, 8).select(
                lit(1).alias("note"), "id", lit("x").alias("undeclared")
            ),
        )
    assert row_multiset(warehouse.read(evolved_table)) == row_multiset(
        [(0, None), (1, None), (7, "1")]
    )


def test_rows_are_routed_to_first_matching_table(spark, warehouse):
    unused = Table("unused", {"id": BIGINT})
    with warehouse.change() as txn:
        routed = txn.route(
            spark.range(5, 9),
            {NUMBERS: col("id") < 6, OTHERS: col("id") < 8, unused: lit(False)},
        )
    assert [df.count() for df in routed.values()] == [1, 2, 0]
    assert row_multiset(warehouse.read(NUMBERS)) == row_multiset([(0,), (1,), (5,)])
    assert warehouse.unused_paths() == [
        warehouse.root.child("manifests/0000000001.json")
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(shared_folder(spark)).name in Path(file).parts for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
