from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import array_append, array_repeat, col, explode, lit, when

from platemart.catalog import sql_for
from platemart.learning.evaluation import MODEL_SCORES, held_out
from platemart.learning.imputation import (
    impute_missing_costs,
    infer_primary_cuisine,
    model_scorecard,
    predict_costs,
    predict_cuisines,
    predict_missing_ratings,
    predict_ratings,
)
from platemart.learning.pricing import fit_cost_factors, cuisine_cost_effects
from platemart.learning.segments import fit_market_segments, segment_restaurants
from platemart.model import FACT, LISTINGS
from platemart.operators import naive_bayes
from platemart.operators.regression import fit_additive_model
from platemart.sources.data_folder import read_listings
from platemart.sources.warehouse import Warehouse
from tests.messy_data import make_messy_tables
from tests.support import (
    make_df,
    listings,
    shuffles_in,
    sql_rows,
    collect_tuples,
    write_data_folder,
)


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return read_listings(spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("messy"), make_messy_tables())


def test_models_beat_their_baselines_on_held_out_listings(sample):
    rating, cost, cuisine = (
        p(sample).score().first()
        for p in (predict_ratings, predict_costs, predict_cuisines)
    )
    assert min(rating.held_out_rows, cost.held_out_rows, cuisine.held_out_rows) >= 1000
    assert rating.model <= 0.9 * rating.baseline
    assert cost.model <= 0.75 * cost.baseline
    assert cuisine.model >= cuisine.baseline + 0.2


@pytest.mark.parametrize(
    ("predict", "column", "decoy"),
    [
        (predict_ratings, "rate", "0.1/5"),
        (predict_costs, "approx_cost", "99999"),
        (predict_cuisines, "cuisines", "Decoy"),
    ],
)
def test_held_out_targets_do_not_leak_into_training(sample, predict, column, decoy):
    def collect_predictions(df) -> list:
        return sorted(row[-1] for row in predict(df).rows.collect())

    # Overwrite the held-out targets with a synthetic value.
    altered_df = sample.withColumn(
        column, when(held_out(), decoy).otherwise(col(column))
    )
    expected = collect_predictions(sample)
    assert collect_predictions(altered_df) == (
        expected if predict is predict_cuisines else pytest.approx(expected, rel=1e-7)
    )


@pytest.mark.parametrize(
    ("predict", "is_valid"),
    [
        (predict_ratings, lambda rating: 0 <= rating <= 5),
        (predict_costs, lambda cost: 0 < cost < float("inf")),
        (
            predict_cuisines,
            lambda cuisine: cuisine in {"north indian", "south indian", "thai", "cafe"},
        ),
    ],
)
def test_every_messy_listing_gets_a_valid_prediction(
    spark, messy_dir, predict, is_valid
):
    rows = collect_tuples(predict(read_listings(spark, messy_dir)).rows)
    assert rows and all(is_valid(row[-1]) for row in rows)


@pytest.mark.parametrize(
    ("address", "expected"),
    [("12345", [2.5, None, None]), ("1234", [4.0, 1.0, "thai"])],
)
def test_models_handle_empty_or_single_row_training_set(spark, address, expected):
    targets = {"rate": "4", "approx_cost": "1", "cuisines": "Thai"}
    df = listings(spark, [{"address": address, "dish_liked": "", **targets}])
    predictions = [
        predict(df).rows.first()[-1]
        for predict in (predict_ratings, predict_costs, predict_cuisines)
    ]
    assert predictions == pytest.approx(expected)


def test_classifies_400_cuisines_from_rare_dishes(spark):
    dishes = [
        {"cuisines": f"cuisine {number % 400}", "dish_liked": f"dish {number}"}
        for number in range(4800)
    ]
    rows = [
        {"address": address, **dish} for address in ("1234", "12345") for dish in dishes
    ]
    assert predict_cuisines(listings(spark, rows)).score().first().model == 1


def test_scorecard_does_not_shuffle_listing_cuisine_cross_product(
    spark, no_broadcast, tmp_path
):
    dishes = [
        {"cuisines": f"cuisine {number % 100}", "dish_liked": f"tea, dish {number}"}
        for number in range(500)
    ]
    rows = [
        {"address": address, **dish} for address in ("1234", "12345") for dish in dishes
    ]
    with shuffles_in(naive_bayes) as shuffle_record_counts:
        scores_df = model_scorecard(
            spark, write_data_folder(tmp_path, {LISTINGS: rows})
        )
    assert collect_tuples(scores_df.filter("target = 'cuisine'")) == [
        ("cuisine", "accuracy", 500, 1.0, 0.01)
    ]
    assert sum(shuffle_record_counts) < 10 * len(rows)


def test_models_learn_effects_for_all_1500_cities(spark):
    city_targets = [
        (f"city {n}", str(200 * (1 + n % 9)), str(1 + n % 9 / 2)) for n in range(1500)
    ]
    city_rows = [
        {"listed_in_city": city, "approx_cost": cost, "rate": rate}
        for city, cost, rate in city_targets
    ]
    exploded_address = explode(array_append(array_repeat(lit("1234"), 60), "12345"))
    df = (
        listings(spark, city_rows)
        .withColumn("address", exploded_address)
        .withColumn("url", col("listed_in_city"))
    )
    for predict, max_relative_error in ((predict_costs, 0.2), (predict_ratings, 0.55)):
        assert (
            max(
                abs(row[-1] / row[2] - 1)
                for row in predict(df).rows.filter("held_out").collect()
            )
            < max_relative_error
        )


def test_fit_exceeding_joint_term_limit_approximates_joint_solution(spark):
    rng = np.random.default_rng(0)
    effects = rng.normal(size=60)
    term_indices = rng.integers(0, 20, (3000, 3)) + [0, 20, 40]
    df = make_df(
        spark,
        "t array<string>, y double",
        [(list(map(str, indices)), effects[indices].sum()) for indices in term_indices],
    )

    def fit_and_predict(joint_terms: int) -> list[float]:
        model = fit_additive_model(df, col("t"), col("y"), joint_terms=joint_terms)
        assert model.effects().count() == 60
        return [
            row.p for row in model.predict(df, col("t"), "p").orderBy("t").collect()
        ]

    assert np.std(
        np.subtract(fit_and_predict(30), fit_and_predict(1024))
    ) < 0.1 * np.std(effects[term_indices].sum(axis=1))


def test_stored_scores_and_scorecard_match_metrics_recomputed_from_predictions(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    queries = {
        "rating": (
            predict_missing_ratings,
            statistics.mean,
            lambda pairs: math.dist(*zip(*pairs)) / len(pairs) ** 0.5,
        ),
        "cost": (
            impute_missing_costs,
            statistics.median_low,
            lambda pairs: np.mean([abs(a - b) for a, b in pairs]),
        ),
        "cuisine": (
            infer_primary_cuisine,
            statistics.mode,
            lambda pairs: np.mean([a == b for a, b in pairs]),
        ),
    }
    expected = {}
    for target, (query, baseline_fn, metric_fn) in queries.items():
        labeled_rows = [
            row[2:]
            for row in query(spark, data_dir, str(tmp_path)).collect()
            if row[2] is not None
        ]
        baseline = baseline_fn(
            actual for actual, is_held_out, _ in labeled_rows if not is_held_out
        )
        held_out_pairs = [
            (actual, predicted)
            for actual, is_held_out, predicted in labeled_rows
            if is_held_out
        ]
        expected[target] = pytest.approx(
            (
                len(held_out_pairs),
                metric_fn(held_out_pairs),
                metric_fn([(a, baseline) for a, _ in held_out_pairs]),
            )
        )
    for scores_df in (
        Warehouse(spark, str(tmp_path)).read(MODEL_SCORES),
        model_scorecard(spark, data_dir),
    ):
        assert {row.target: row[2:] for row in scores_df.collect()} == expected


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_cost_effects_solve_the_normal_equations(spark, sample_data, messy_dir, source):
    data_dir = messy_dir if source == "messy" else str(sample_data / "sf0.01")
    rows = sql_rows(data_dir, sql_for("cost_examples"))
    cuisines = sorted({c for row in rows for c in row[1]})
    cities = sorted({row[0] for row in rows})
    design = np.array(
        [
            [c in row[1] for c in cuisines] + [c == row[0] for c in cities] + [1.0]
            for row in rows
        ]
    )
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log([row[2] for row in rows])
    )

    actual = sorted(collect_tuples(cuisine_cost_effects(spark, data_dir)))
    assert [row[:2] for row in actual] == list(zip(cuisines, design.sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(
        np.exp(effects[: len(cuisines)]), rel=1e-9
    )


def test_cost_factors_equal_one_when_costs_are_constant(spark):
    rows = [
        {"listed_in_city": "East", "cuisines": name, "approx_cost": "500"}
        for name in ("A", "A, B")
    ]
    factors = sorted(collect_tuples(fit_cost_factors(listings(spark, rows))))
    assert factors == [("a", 2, pytest.approx(1)), ("b", 1, pytest.approx(1))]


def test_segmentation_converges_to_compact_clusters(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = np.array(sorted(collect_tuples(segment_restaurants(spark, data_dir))))
    points = rows[:, 1:4] / rows[:, 1:4].std(axis=0)
    segments = rows[:, 4].astype(int) - 1
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) == set(range(6))
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("costs", "segments"),
    [([100], [1]), ([100, 100], [1, 1]), ([900, 100, 900], [2, 1, 2])],
)
def test_segments_with_constant_features_and_few_restaurants(spark, costs, segments):
    constant_features = {"rating": 4.0, "votes": 2**63 - 1}
    facts = [
        {"restaurant_id": id_, "cost_for_two": cost, **constant_features}
        for id_, cost in enumerate(costs)
    ]
    invalid_facts = [
        {"restaurant_id": 9, "cost_for_two": 1, "rating": float("nan"), "votes": 1},
        {"restaurant_id": 9},
    ]
    segments_df = fit_market_segments(
        make_df(spark, FACT.schema, facts * 3 + invalid_facts)
    ).orderBy("restaurant_id")
    assert [row.segment for row in segments_df.collect()] == segments
