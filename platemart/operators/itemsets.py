"""Frequent itemset mining by level-wise prefix growth.

For each frequent itemset, every basket that contains it is projected to the later items that could still extend it.
Each iteration counts those items, shuffling only partial counts, and then prunes the baskets for the next one.

MLlib's FPGrowth is not used: it keeps its trees on the heap and traverses them recursively, so a single basket with
very many frequent items overflows the stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    posexplode,
    sort_array,
)

from platemart.operators.columns import union_all
from platemart.operators.joins import skew_join
from platemart.sources.scratch import materialize, release


def frequent_itemsets(
    df: DataFrame, basket_columns: Sequence[str], item_column: str, min_baskets: int
) -> DataFrame:
    """Return ``(itemset, size, baskets)`` for every non-empty itemset found in at least ``min_baskets`` baskets.

    ``df`` must have one row per basket and item, and is read twice. Items must be strings without commas;
    ``itemset`` holds the sorted items joined by commas.

    Infrequent items cannot be part of a frequent itemset. They are filtered out before the baskets are aggregated,
    which bounds the basket size by the number of frequent items.
    """

    def find_frequent(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy("prefix", "item")
            .count()
            .filter(col("count") >= min_baskets)
        )

    singletons = df.select(
        *basket_columns,
        lit(None).cast("string").alias("prefix"),
        col(item_column).alias("item"),
    )
    levels = [find_frequent(singletons)]
    baskets = skew_join(singletons, levels[0], ["item"], "left_semi").groupBy(
        *basket_columns, "prefix"
    )
    baskets = baskets.agg(sort_array(collect_list("item")).alias("items"))
    materialized = baskets
    while not levels[-1].isEmpty():
        previous = materialized
        materialized = materialize(
            baskets.select("prefix", "items").filter(F.size("items") > 1)
        )
        release(previous)
        projected = _extend_prefixes(materialized)
        levels.append(
            find_frequent(projected.select("prefix", explode("items").alias("item")))
        )
        frequent_extensions = (
            levels[-1].groupBy("prefix").agg(collect_list("item").alias("viable"))
        )
        baskets = skew_join(projected, frequent_extensions, ["prefix"])
        baskets = baskets.withColumn(
            "items", sort_array(array_intersect("viable", "items"))
        )

    return union_all(
        level.select(concat_ws(",", "prefix", "item"), lit(size), "count").toDF(
            "itemset", "size", "baskets"
        )
        for size, level in enumerate(levels, start=1)
    )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Emit one row per basket item, with that item appended to ``prefix`` and only the later items in ``items``."""
    return baskets.select("*", posexplode("items").alias("index", "item")).select(
        concat_ws(",", "prefix", "item").alias("prefix"),
        F.slice("items", col("index") + 2, F.size("items")).alias("items"),
    )
