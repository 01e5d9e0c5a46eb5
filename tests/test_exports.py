from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, lit, raise_error, spark_partition_id

from platemart.model import FACT, LISTINGS, LOCATION, TYPE
from platemart.operators.columns import cast_all_to_string
from platemart.plans import exports
from platemart.plans.restore import restore_star, star_rows
from platemart.sources.csv_export import (
    EXPORT_FORMAT,
    REPLACED_FOLDER,
    export_csv,
    read_export,
)
from platemart.sources.data_folder import DataFolder
from platemart.sources.files import Folder
from platemart.sources.scratch import materialize
from platemart.sources.warehouse import Warehouse
from tests.messy_data import make_messy_tables
from tests.support import (
    row_multiset,
    read_exported_text,
    make_df,
    settings,
    write_data_folder,
    write_files,
)
from tests.worked_example import EXAMPLE_LISTINGS


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "x",
        "😀",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "N",
        "#",
        "'",
        "\0",
    ]

    def generate_value() -> str | None:
        text = "".join(rng.choices(fragments, k=rng.randrange(5)))
        return None if text == "\\N" or rng.random() < 0.1 else text

    rows = [
        (generate_value(), generate_value(), generate_value()) for _ in range(5000)
    ] + [(None, None, None), ("", "", 'long "\n' * 50_000)]
    df = make_df(spark, "a string, b string, c string", rows).repartition(20)
    export_csv(df, str(tmp_path / "out"))
    assert row_multiset(
        read_export(spark, str(tmp_path / "out"), df.schema)
    ) == row_multiset(rows)


def test_export_writes_expected_csv_format(spark, tmp_path):
    df = make_df(
        spark,
        "a string, b string, c string, d string, e double",
        [(None, "", 'q "z", w', " p\\", 4.0)],
    )
    export_csv(df, str(tmp_path / "out"))
    assert read_exported_text(tmp_path / "out") == '\\N,"","q ""z"", w", p\\,4\n'


def test_export_preserves_sort_order_across_part_files(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        export_csv(
            spark.range(200).repartition(5).orderBy(desc("id")), str(tmp_path / "out")
        )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_exported_text(tmp_path / "out").split() == [
        str(number) for number in reversed(range(200))
    ]


def test_export_replaces_and_archives_previous_export(spark, tmp_path):
    export_csv(spark.range(0, 50, numPartitions=5), str(tmp_path / "out"))
    export_csv(
        spark.range(0, 2, numPartitions=2), str(tmp_path / "out"), single_file=True
    )
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert sorted(read_exported_text(tmp_path / "out").split()) == ["0", "1"]
    (archived_dir,) = (tmp_path / REPLACED_FOLDER).iterdir()
    assert read_exported_text(archived_dir).split() == [
        str(number) for number in range(50)
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_failed_export_preserves_previous_export(spark, tmp_path, single_file):
    export_csv(spark.range(3), str(tmp_path / "out"))
    failing_df = spark.range(1, numPartitions=1).select(
        raise_error(lit("made-up failure")).cast("string").alias("a")
    )
    with pytest.raises(Exception, match="made-up failure"):
        export_csv(failing_df, str(tmp_path / "out"), single_file=single_file)
    assert read_exported_text(tmp_path / "out").split() == ["0", "1", "2"]
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_export_can_overwrite_its_own_source(spark, tmp_path):
    df = spark.range(4)
    target_dir = str(tmp_path / "out")
    export_csv(df, target_dir)
    export_csv(read_export(spark, target_dir, df.schema).filter("id > 1"), target_dir)
    assert sorted(read_exported_text(tmp_path / "out").split()) == ["2", "3"]


def test_single_file_export_has_one_header_and_all_rows_in_order(spark, tmp_path):
    df = (
        spark.range(0, 100, numPartitions=10)
        .filter("id >= 15")
        .withColumn("task", spark_partition_id())
    )
    export_csv(
        df,
        str(tmp_path / "out"),
        single_file=True,
        options={**EXPORT_FORMAT, "header": "true"},
    )
    assert sorted(path.name[:5] for path in (tmp_path / "out").glob("[!.]*")) == [
        "_SUCC",
        "part-",
    ]
    assert read_exported_text(tmp_path / "out").split() == [
        "id,task",
        *(f"{n},{n // 10}" for n in range(15, 100)),
    ]


@pytest.mark.parametrize("start", ["", "a"])
def test_part_files_are_concatenated_natively_when_supported(spark, tmp_path, start):
    folder = Folder(
        spark,
        write_files(
            tmp_path, {"whole": start, "parts/1": "b", "parts/2": "", "parts/3": "c"}
        ),
    )
    # Without its checksum wrapper, the local file system supports concat like HDFS does.
    folder._fs = folder._fs.getRawFileSystem()
    folder.extend("whole", [folder.child(f"parts/{number}") for number in (1, 2, 3)])
    assert (tmp_path / "whole").read_text() == f"{start}bc"


def test_star_schema_is_restored_atomically_from_bundle(spark, tmp_path):
    edge_case_rows = [
        (10**12 + n, text)
        for n, text in enumerate(["", " a\\", 'q"\r\n"', "ends in\r", "\ufeffé", None])
    ]
    tables = make_messy_tables()
    data_dir = write_data_folder(
        tmp_path / "data", {**tables, LOCATION.table: edge_case_rows, TYPE.table: []}
    )
    exports.export_bundle(spark, data_dir, str(tmp_path))
    bundle_dir = tmp_path / exports.BUNDLE_FOLDER
    warehouse = Warehouse(spark, str(tmp_path / "restored"))
    restore_star(warehouse, str(bundle_dir))
    source_df = star_rows(DataFolder(spark, data_dir))
    expected = row_multiset(cast_all_to_string(source_df).replace("\\N", None))
    assert (
        star_rows(warehouse).dtypes == source_df.dtypes
        and row_multiset(cast_all_to_string(star_rows(warehouse))) == expected
    )

    # These malformed records are synthetic.
    for malformed_record in ("1,2,3\n", "1,2,3,4,5,six,7,8\n"):
        write_files(bundle_dir, {f"{FACT.name}/extra.csv": malformed_record})
        with pytest.raises(Exception, match="Record 1 of fact_restaurant/extra.csv"):
            restore_star(warehouse, str(bundle_dir))
        assert warehouse.snapshot().version == 1


@pytest.mark.parametrize("target", ["", "incoming", "incoming/listings.csv"])
def test_export_never_overwrites_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"incoming/listings.csv": "precious"})
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "incoming/listings.csv").read_text() == "precious"


def test_rankings_are_exported_in_order_with_warehouse_formatting(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", {LISTINGS: EXAMPLE_LISTINGS})
    output_dir = tmp_path / "output"
    for _ in range(2):
        exports.export_top_rated(spark, data_dir, str(output_dir))
        exports.export_budget_cuisines(spark, data_dir, str(output_dir))
    assert read_exported_text(output_dir / exports.TOP_RATED_FOLDER).splitlines() == [
        "Cedar,3 Fir St,5,900",
        *['Birch,"2 Elm St, Unit 4",5,10'] * 2,
        "Elder,5 Bay St,4,\\N",
        *["Alder,1 Oak St,4,775"] * 3,
        *["Fig,6 Yew St,3,40"] * 2,
    ]
    ranking = read_exported_text(
        output_dir / exports.BUDGET_CUISINES_FOLDER
    ).splitlines()
    assert set(ranking[:2]) == {'"",162.50', "Cafe,162.50"}
    assert ranking[2:] == [
        "north indian,450.00",
        "North Indian,583.33",
        "South Indian,662.50",
        "Chinese,750.00",
    ]


def test_bundle_export_fully_overwrites_previous_bundle(spark, tmp_path):
    first_data_dir = write_data_folder(tmp_path / "full", {LISTINGS: EXAMPLE_LISTINGS})
    second_data_dir = write_data_folder(
        tmp_path / "other", {FACT: [(7, 12, 3, None, 1, 450, 4.0, 88)]}
    )
    exports.export_bundle(spark, first_data_dir, str(tmp_path / "output"))
    exports.export_bundle(spark, second_data_dir, str(tmp_path / "output"))
    contents_by_name = {
        folder.name: read_exported_text(folder)
        for folder in Path(tmp_path, "output", exports.BUNDLE_FOLDER).iterdir()
    }
    assert len(contents_by_name) == 11
    assert {name: text for name, text in contents_by_name.items() if text} == {
        "fact_restaurant": "7,12,3,\\N,1,450,4,88\n"
    }
