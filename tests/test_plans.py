"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from platemart.catalog import discover_queries
from tests.support import get_physical_plan

QUERIES = discover_queries()
READ_ONLY_QUERIES = sorted(
    name
    for name, query in QUERIES.items()
    if re.search("audits|reports|inspection", query.__module__)
)


@pytest.fixture
def plan(spark, sample_data, no_broadcast):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(sample_data / "sf0.001"))
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cartesian_joins_forced_broadcasts_or_python_udfs(plan, name):
    assert not re.findall(
        r"CartesianProduct|NestedLoop|Broadcast|Python|InPandas|InArrow", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("cuisines_by_city", "cuisines listed_in_city"),
        ("avg_cost_by_type", "approx_cost listed_in_type"),
        ("service_count", "online_order book_table"),
        ("top_cuisines_per_city", "cuisines listed_in_city"),
        ("approx_popular_dishes", "dish_liked"),
    ],
)
def test_reports_use_single_scan_with_column_pruning(plan, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize("name", ["most_voted_listings", "dish_popularity_shift"])
def test_global_top_n_avoids_full_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize("name", ["top_cuisines_per_city"])
def test_top_n_per_city_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))
