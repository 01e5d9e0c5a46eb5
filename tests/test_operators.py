from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from platemart.model import TIMESTAMP
from platemart.operators.columns import (
    add_column,
    union_labelled_sections,
    update_where,
)
from platemart.operators.itemsets import frequent_itemsets
from platemart.operators.keys import (
    get_max_id,
    with_consecutive_ids,
    with_surrogate_ids,
)
from platemart.operators.ranking import (
    asc_nulls_last,
    desc_nulls_first,
    latest_per_key,
    top_per_group,
)
from platemart.operators.versions import build_version_history
from tests.support import (
    row_multiset,
    make_df,
    get_physical_plan,
    settings,
    collect_tuples,
)


def test_surrogate_ids_are_unique_and_greater_than_offset(spark):
    ids = [
        row.key
        for row in with_surrogate_ids(
            spark.range(0, 1000, numPartitions=7), "key", after=2**40
        ).collect()
    ]
    assert len(set(ids)) == 1000 and min(ids) > 2**40


def test_surrogate_ids_raise_on_overflow(spark):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        PySparkException, match="run out"
    ):
        with_surrogate_ids(
            spark.range(0, 3, numPartitions=1), "key", after=2**63 - 2
        ).collect()


@pytest.mark.parametrize(("ids", "highest"), [([], 0), ([-5], 0), ([3, 2**40], 2**40)])
def test_get_max_id(spark, ids, highest):
    assert (
        get_max_id(make_df(spark, "id bigint", [(id_,) for id_ in ids]), "id")
        == highest
    )


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_consecutive_ids_do_not_depend_on_partitioning(spark, partitions):
    values = [f"{i:04d}" for i in range(500)] + [None]
    df = make_df(
        spark, "value string", [(value,) for value in reversed(values)]
    ).repartition(partitions)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert row_multiset(
            with_consecutive_ids(df, "id", [asc_nulls_last("value")], after=10)
        ) == row_multiset(enumerate(values, 11))


def test_null_sorts_as_the_greatest_value(spark):
    df = make_df(spark, "n int", [(1,), (None,), (2,)])
    assert collect_tuples(df.orderBy(asc_nulls_last("n"))) == [(1,), (2,), (None,)]
    assert collect_tuples(df.orderBy(desc_nulls_first("n"))) == [(None,), (2,), (1,)]


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(0, 100, numPartitions=4).withColumn("g", col("id") % 2),
        ["g"],
        ["id"],
        2,
    )
    assert row_multiset(top_df) == row_multiset(
        [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)]
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("Exchange")[-1]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    history = [("a", None, "x"), ("a", 2, None), ("a", 1, "y"), ("b", None, "z")]
    df = make_df(spark, "k string, at int, v string", history)
    assert row_multiset(latest_per_key(df, ["k"], ["at"])) == row_multiset(
        [("a", 2, None), ("b", None, "z")]
    )


def test_version_history_matches_sequential_reference(spark):
    rng = random.Random(3)
    observations, expected = [], []
    for key, (count, change_probability) in enumerate(
        [(1, 0), (300, 0), (300, 0.03), (300, 0.3), (900, 1), (8, 0.5)]
    ):
        history, value = [], None
        for minute in sorted(rng.sample(range(1500), count)):
            value = (
                rng.choice(["a", "b", None])
                if rng.random() < change_probability
                else value
            )
            history.append(
                (key, datetime(2024, 6, 1) + timedelta(minutes=minute), value)
            )
        change_points = [
            next(run)
            for _, run in groupby(history, key=lambda observation: observation[2])
        ]
        end_times = [start for _, start, _ in change_points[1:]] + [None]
        expected += [
            (key, start, end, value)
            for (_, start, value), end in zip(change_points, end_times)
        ]
        observations += history
    rng.shuffle(observations)
    df = make_df(spark, "key int, seen timestamp_ntz, value string", observations)
    assert row_multiset(
        build_version_history(df, ["key"], "seen", ["value"])
    ) == row_multiset(expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(12)
    baskets = [sorted(rng.sample("abcdefgé", rng.randint(1, 7))) for _ in range(60)]
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, 8)
        for subset in combinations(items, size)
    )
    df = make_df(
        spark,
        "basket int, item string",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = [
        (",".join(subset), len(subset), count)
        for subset, count in counts.items()
        if count >= 5
    ]
    assert row_multiset(frequent_itemsets(df, ["basket"], "item", 5)) == row_multiset(
        expected
    )
    assert max(size for _, size, _ in expected) >= 4


def test_frequent_itemsets_handle_large_basket_containing_all_frequent_items(spark):
    items = [f"{i:04d}" for i in range(2000)]
    pairs = [(-1, item) for item in items] + [
        (i // 2, item) for i, item in enumerate(items)
    ]
    itemsets_df = frequent_itemsets(
        make_df(spark, "basket int, item string", pairs), ["basket"], "item", 2
    )
    assert row_multiset(itemsets_df.select("size", "baskets")) == {
        (1, 2): 2000,
        (2, 2): 1000,
    }


def test_add_and_update_a_column(spark):
    added_df = add_column(
        make_df(spark, "id int", [(1,), (2,), (None,)]), "at", TIMESTAMP
    )
    updated_df = update_where(
        added_df, col("id") == 1, {"at": lit("2024-01-01").cast(TIMESTAMP)}
    )
    assert row_multiset(add_column(updated_df, "at", TIMESTAMP)) == row_multiset(
        [(1, datetime(2024, 1, 1)), (2, None), (None, None)]
    )


def test_union_labelled_sections_pads_missing_columns_and_rejects_extra_columns(spark):
    sections = {
        "one": make_df(spark, "n double", [(4.0,), (4.0,)]),
        "two": make_df(spark, "s string, n int", [(None, 1)]),
    }
    assert row_multiset(
        union_labelled_sections(sections, "label", ["x", "y"])
    ) == row_multiset([("one", "4", None)] * 2 + [("two", None, "1")])
    with pytest.raises(ValueError, match="two"):
        union_labelled_sections(sections, "label", ["x"])
