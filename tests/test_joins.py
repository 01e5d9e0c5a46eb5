from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from platemart.operators.anti_joins import not_exists, not_in
from platemart.operators.joins import (
    skew_join,
    join_lookups,
    join_multi_match_lookups,
    prefilter_lookup,
)
from tests.support import (
    row_multiset,
    make_df,
    get_physical_plan,
    settings,
    sum_shuffle_metric,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with one hot key and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    return spark.range(0, 6000, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, skewed, how):
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")],
    )
    assert row_multiset(skew_join(skewed, lookup_df, ["key"], how)) == row_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_multi_match_lookups_equal_plain_joins(spark, no_broadcast, how):
    keys = list(product([0, 1, 2, None], repeat=3))
    df = expected_df = make_df(spark, "a bigint, b bigint, c bigint", keys + keys[:5])
    lookups = []
    for key, max_matches in (("a", 600), ("b", 2), ("c", 3)):
        lookup_rows = [
            *((0, number // 2) for number in range(max_matches)),
            (1, None),
            (None, 7),
        ]
        lookups.append(
            (make_df(spark, f"{key} bigint, {key}_value bigint", lookup_rows), [key])
        )
        expected_df = expected_df.join(*lookups[-1], how)
    assert row_multiset(
        join_multi_match_lookups(df, lookups, how).select(expected_df.columns)
    ) == row_multiset(expected_df)


def test_join_fan_out_is_deferred_until_after_last_shuffle(spark, no_broadcast):
    df = spark.range(1000).select("id", *((col("id") % 10).alias(key) for key in "abc"))
    lookups = [
        (spark.range(50).select(col("id") % 10, "id").toDF(key, f"{key}_id"), [key])
        for key in "abc"
    ]
    joined_df = join_multi_match_lookups(df, lookups, "inner")
    assert joined_df.count() == 125_000 and sum_shuffle_metric(joined_df) < 5000


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, no_broadcast, skewed
):
    lookup_df = spark.range(6000).select(
        col("id").alias("key"), col("id").alias("label")
    )

    def get_max_partition_size(joined_df):
        return max(row_multiset(joined_df.select(spark_partition_id())).values())

    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= 2000
        assert (
            get_max_partition_size(skew_join(skewed, lookup_df, ["key"], "left")) < 1000
        )


def test_hot_key_from_single_input_partition_is_distributed_across_partitions(
    spark, no_broadcast
):
    df = spark.range(0, 8000, numPartitions=1).withColumn("key", lit(7).cast("bigint"))
    lookup_df = spark.range(100).select(col("id").cast("int").alias("key"))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        partition_sizes = row_multiset(
            skew_join(df, lookup_df, ["key"]).select(spark_partition_id())
        )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 1500


def test_single_job_detects_all_hot_keys_for_all_lookups(spark, no_broadcast):
    df = spark.range(60_000).select(
        "id", (col("id") % 300).alias("a"), (col("id") % 2).alias("b")
    )
    lookups = [(spark.range(300).toDF(name), [name]) for name in "ab"]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "100"},
    ):
        joined_df = join_lookups(df, lookups, "inner")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("planning")) == 1
    plan = joined_df._jdf.queryExecution().analyzed().toJSON()
    assert all(
        str(key_hash) in plan
        for (key_hash,) in row_multiset(df.select(xxhash64("a")).distinct())
    )
    assert joined_df.count() == 60_000


def test_only_tables_within_the_threshold_are_broadcast(spark, skewed):
    small_df, large_df = (
        spark.range(size).withColumnRenamed("id", "key") for size in (10, 10**9)
    )
    assert "Broadcast" in get_physical_plan(
        skew_join(skewed, small_df, ["key"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(skewed, large_df, ["key"], "left")
    )


def test_large_lookup_is_prefiltered_by_small_batch_without_shuffle(spark):
    batch_df = make_df(spark, "id bigint", [(7,), (7,), (-1,), (None,)])
    large_df = spark.range(5_000_000)
    filtered_df = prefilter_lookup(batch_df, large_df, ["id"])
    assert "hashpartitioning" not in get_physical_plan(filtered_df) and row_multiset(
        filtered_df
    ) == row_multiset([(7,)])
    assert prefilter_lookup(spark.range(4_000_000), large_df, ["id"]) is large_df
    assert row_multiset(
        not_exists(batch_df, [col("id")], large_df, [col("id")])
    ) == row_multiset([(-1,), (None,)])


@pytest.mark.parametrize("width", [1, 2, 3])
def test_not_in_follows_three_valued_logic(spark, no_broadcast, width):
    column_names = ["a", "b", "c"][:width]
    schema = ", ".join(f"{name} string" for name in column_names)
    join_keys = [col(name) for name in column_names]
    all_keys = list(product(["x", "y", "z", None], repeat=width))
    rng = random.Random(width)

    def has_non_null_mismatch(left_row, right_row):
        return any(
            None not in pair and pair[0] != pair[1] for pair in zip(left_row, right_row)
        )

    for right_rows in [
        [],
        [(None,) * width],
        *(rng.choices(all_keys, k=size) for size in (1, 2, 3, 4)),
    ]:
        result_df = not_in(
            make_df(spark, schema, all_keys * 2),
            join_keys,
            make_df(spark, schema, right_rows),
            join_keys,
        )
        assert row_multiset(result_df) == row_multiset(
            row
            for row in all_keys * 2
            if all(has_non_null_mismatch(row, right_row) for right_row in right_rows)
        )
        assert "Broadcast" not in get_physical_plan(result_df)


def test_not_exists_keeps_null_keys(spark):
    left_df = make_df(
        spark, "a string, b string", [("a", "x"), ("b", "y"), (None, "x"), (None, "z")]
    )
    right_df = make_df(spark, "a string", [("a",), ("a",), (None,)])
    assert row_multiset(
        not_exists(left_df, [col("a")], right_df, [col("a")])
    ) == row_multiset([("b", "y"), (None, "x"), (None, "z")])
