"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemart.model import FEED, LISTINGS, STAR_TABLES, Table
from platemart.sources.warehouse import Change


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def listings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, LISTINGS.schema, rows)


def make_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_data_folder(
    folder: Path, rows_by_table: Mapping[Table, Iterable[Sequence | Mapping]]
) -> str:
    """Write a data folder of Parquet tables and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in (LISTINGS, FEED, *STAR_TABLES):
        name = f"stored_{table.name}" if table in STAR_TABLES else table.name
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, contents_by_name: Mapping[str, str]) -> str:
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def listings_csv(rows: Iterable[Mapping]) -> str:
    """Serialize listings as the CSV content of a staged file."""
    records = [
        [
            '"' + row[column].replace('"', '""') + '"' if column in row else ""
            for column in LISTINGS.columns
        ]
        for row in rows
    ]
    return "".join(",".join(fields) + "\n" for fields in [LISTINGS.columns, *records])


def read_exported_text(folder: Path) -> str:
    """Return the contents of an export's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(folder.glob("part-*.csv"))
    )


@contextmanager
def stop_at_publish(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject a failure just before the n-th ``Change.publish`` call, or just after it if ``published`` is set."""
    original_publish = Change.publish
    call_counter = count(1)

    def publish_with_failure(change: Change) -> None:
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_publish(change)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Change, "publish", publish_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with doubles rounded to twelve significant digits."""
    return Counter(
        tuple(map(_to_comparable, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL on the tables of a data folder."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return _rows(run_sql(data_dir, sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the result matches the SQL query's rows and types, comparing only the columns it selects."""
    expected_table = run_sql(data_dir, sql)
    assert [
        name for name in result_df.columns if name in expected_table.column_names
    ] == expected_table.column_names
    result_df = result_df.select(expected_table.column_names)
    assert (
        to_arrow_schema(result_df.schema.toNullable()).types
        == expected_table.schema.types
    )
    actual = row_multiset(result_df)
    expected = row_multiset(_rows(expected_table))
    assert (
        not actual - expected and not expected - actual
    ), f"extra: {list(actual - expected)[:3]}, lacking: {list(expected - actual)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric over all shuffles in its physical plan."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_metric = node.metrics().get(metric)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_in(
    module: ModuleType, metric: str = "shuffleRecordsWritten"
) -> Iterator[list[int]]:
    """Record :func:`sum_shuffle_metric` for each DataFrame that the module materializes inside the block."""
    metric_totals = []
    original_materialize = module.materialize

    def measure_and_materialize(df: DataFrame) -> DataFrame:
        metric_totals.append(sum_shuffle_metric(df, metric))
        return original_materialize(df)

    with patch.object(module, "materialize", measure_and_materialize):
        yield metric_totals


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
