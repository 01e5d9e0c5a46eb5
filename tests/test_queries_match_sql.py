"""Test that queries with a reference SQL file return the same results as that SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platemart.catalog import discover_queries, sql_for
from platemart.model import FEED, LISTINGS, STAR_TABLES
from tests.messy_data import make_messy_tables
from tests.support import assert_matches_sql, settings, write_data_folder

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    name
    for name, query in QUERIES.items()
    if (Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql").exists()
)
SETTINGS_BY_TABLES = {
    "sample": {},
    "messy": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def data_dirs(sample_data, tmp_path_factory):
    return {
        "sample": str(sample_data / "sf0.01"),
        "messy": write_data_folder(
            tmp_path_factory.mktemp("messy"), make_messy_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Start the selected comparisons concurrently in separate Spark sessions, as serial runs leave most cores idle."""

    def compare(tables: str, name: str) -> None:
        session = spark.newSession()
        with settings(session, SETTINGS_BY_TABLES[tables]):
            assert_matches_sql(
                QUERIES[name](session, data_dirs[tables]),
                data_dirs[tables],
                sql_for(name),
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["incremental_star_load"])
def test_small_batch_matches_sql_when_dimensions_exceed_broadcast_threshold(
    spark, sample_data, tmp_path, name
):
    sample_dir = sample_data / "sf0.01"
    batch = pq.read_table(sample_dir / "listing_feed.parquet").to_pylist()[::100]
    star_rows = {
        table: pq.read_table(sample_dir / f"stored_{table.name}.parquet").to_pylist()
        for table in STAR_TABLES
    }
    data_dir = write_data_folder(tmp_path, {LISTINGS: batch, FEED: batch, **star_rows})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "15KB"}):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, sql_for(name))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_queries_without_sql_return_same_schema_on_messy_and_empty_tables(
    spark, data_dirs, name
):
    messy_df, empty_df = (
        QUERIES[name](spark, data_dirs[tables]) for tables in ("messy", "empty")
    )
    assert messy_df.dtypes == empty_df.dtypes
    assert len(messy_df.collect()) >= max(len(empty_df.collect()), 1)
