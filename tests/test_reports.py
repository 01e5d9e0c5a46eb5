"""Test report results and sort order on the worked example, and the error bounds of approximate reports."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from platemart.inspection.rows import facts_by_merit
from platemart.model import LISTINGS
from platemart.reports import costs, cuisines, dishes, estimates, services
from tests.support import (
    row_multiset,
    make_df,
    listings,
    collect_tuples,
    write_data_folder,
)
from tests.worked_example import EXAMPLE_LISTINGS


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("example"), {LISTINGS: EXAMPLE_LISTINGS}
    )


def test_cuisines_by_city(spark, example_dir):
    rows = collect_tuples(cuisines.cuisines_by_city(spark, example_dir))
    assert [row[1:] for row in rows] == [("East", 3)] * 2 + [("East", 2)] + [
        ("West", 2)
    ] * 3 + [("West", 1)]
    assert ("", "West", 2) in rows


def test_avg_cost_by_type_excludes_costs_with_thousands_separators_unless_stripped(
    spark, example_dir
):
    expected = [("Cafes", 125.0), (None, 175.0), ("Delivery", 450.0), ("Buffet", 800.0)]
    assert collect_tuples(costs.avg_cost_by_type(spark, example_dir)) == expected
    commas_stripped_df = costs.mean_cost_by_type(
        listings(spark, EXAMPLE_LISTINGS), strip_commas=True
    )
    assert dict(collect_tuples(commas_stripped_df))["Buffet"] == Decimal("933.33")


def test_untrimmed_tokens_produce_duplicate_labels(spark, example_dir):
    means_df = costs.budget_cuisines_raw_token(spark, example_dir)
    assert row_multiset(means_df.filter(col("cuisine") == "Chinese")) == row_multiset(
        [("Chinese", 300.0), ("Chinese", 1200.0)]
    )
    assert means_df.count() == 9


def test_single_cuisine_grouping_is_case_sensitive(spark, example_dir):
    expected = [
        ("South Indian", 800.0),
        ("north indian", 450.0),
        ("North Indian", None),
    ]
    assert row_multiset(costs.single_cuisine_cost(spark, example_dir)) == row_multiset(
        expected
    )


def test_whitespace_padded_flag_counts_in_both_services_but_not_in_summary(
    spark, example_dir
):
    assert collect_tuples(services.service_phone_summary(spark, example_dir)) == [
        (7, 3)
    ]
    assert row_multiset(services.both_services(spark, example_dir).select("name")) == {
        ("Alder",): 3,
        ("Dogwood",): 1,
    }


def test_popularity_shift_is_empty_without_both_listing_types(spark):
    assert dishes.popularity_shift(
        listings(spark, [{"listed_in_type": "Buffet", "dish_liked": "Tea"}])
    ).isEmpty()


@pytest.mark.parametrize(
    ("outlets", "expected"), [(3500, {"a", "b", "a,b", "c"}), (3501, {"c"})]
)
def test_frequent_itemsets_at_support_threshold(spark, outlets, expected):
    dish_lists = ["a, b"] * 7 + ["c"] * 8 + [f"own{i}" for i in range(outlets - 15)]
    rows = [
        {"name": "n", "address": str(i), "dish_liked": text}
        for i, text in enumerate(dish_lists)
    ]
    assert {
        row.dishes
        for row in dishes.dishes_liked_together(listings(spark, rows * 2)).collect()
    } == expected


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    id_str = col("id").cast("string")
    large_city_df = spark.range(0, 90_000, numPartitions=3).select(
        lit("Large").alias("listed_in_city"),
        lit("n").alias("name"),
        id_str.alias("address"),
        id_str.alias("phone"),
    )
    edge_cases = [
        ("Small", "a", "bc", ""),
        ("Small", "ab", "c", " "),
        ("Small", "A ", "bc", None),
        ("Bare", None, "x", None),
    ]
    df = large_city_df.union(
        make_df(spark, large_city_df.schema.toNullable(), edge_cases)
    )
    baseline = {
        city: sizes
        for city, *sizes in collect_tuples(estimates.estimate_city_sizes(df))
    }
    with_duplicates = {
        city: sizes
        for city, *sizes in collect_tuples(
            estimates.estimate_city_sizes(df.union(df).repartition(5))
        )
    }
    assert baseline == {
        "Large": pytest.approx([90_000] * 3, rel=0.05),
        "Small": [3, 2, 1],
        "Bare": [1, 0, 0],
    }
    assert with_duplicates == {
        city: [2 * count, *distinct] for city, (count, *distinct) in baseline.items()
    }


def test_price_quantiles_are_observed_costs_within_rank_tolerance(spark):
    rng = random.Random(4)
    prices = {
        "many": sorted(int(rng.lognormvariate(7, 1)) for _ in range(30_000)),
        "few": [-1, 5, 9],
        "one": [7],
    }
    rows = [
        {"cuisines": f"{name}, {name}", "approx_cost": f"{cost:,}"}
        for name in prices
        for cost in prices[name]
    ]
    rows.append({"cuisines": "unpriced", "approx_cost": "cheap"})
    price_points = collect_tuples(
        estimates.estimate_price_points(listings(spark, rows).repartition(6))
    )
    assert {name: count for name, count, *_ in price_points} == {
        name: len(values) for name, values in prices.items()
    }
    for name, count, *quantiles in price_points:
        for probability, cost in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(prices[name], cost) + 1
            max_rank = bisect_right(prices[name], cost)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_popular_dishes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    mentions = ["hot"] * 60_000 + ["just popular"] * 1000 + ["not quite"] * 799
    mentions += [f"house {i}" for i in range(200_000 - len(mentions))]
    random.Random(6).shuffle(mentions)
    df = make_df(
        spark, "dish_liked string", [(f"{dish}, {dish.upper()}",) for dish in mentions]
    ).repartition(3)
    popular_dishes = collect_tuples(estimates.estimate_popular_dishes(df))
    exact_counts = Counter(mentions)
    assert {dish for dish, _, _ in popular_dishes} == {"hot", "just popular"}
    assert all(
        abs(count - exact_counts[dish]) <= 100 and total == 200_000
        for dish, count, total in popular_dishes
    )
