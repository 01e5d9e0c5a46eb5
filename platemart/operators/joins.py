"""Equi-joins that handle data skew, where one join key, or null, accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    inline_outer,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from platemart.operators.columns import unique_column_name
from platemart.operators.sizing import estimate_size_bytes, fits_broadcast
from platemart.session import shuffle_partitions

# A key is skewed if its rows would fill more than one split of a shuffle partition.
_SPLITS_PER_PARTITION = 4
# Minimum and maximum number of items tracked by a frequent-items sketch. The maximum is Spark's limit.
_SKETCH_ITEMS = 1024, 1_000_000
# Minimum size ratio of a lookup table to a batch's join keys for prefiltering to be worthwhile.
_PREFILTER_SIZE_RATIO = 10
# Maximum number of matches for one key collected into a single array.
_ROWS_PER_ARRAY = 256

# Maps a salt count to the hashes of the keys that use it.
SkewedKeys = dict[int, list[int]]


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed ``df`` like ``df.join(lookup_df, on, how)``. Supports inner, left, left semi and left anti joins.

    The lookup table is broadcast if its estimated size allows. Otherwise skewed keys in ``df`` are detected with a
    sketch and salted in proportion to their frequency, and the lookup rows for only those keys are replicated
    to each salt. The salt is derived from the whole row, so pass only the columns that are needed.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``key_source``.
    It affects only the partition balance, never the result.
    """
    return join_lookups(df, [(lookup_df, on)], how, key_source=key_source)


def join_lookups(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str,
    *,
    key_source: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Apply :func:`skew_join` to several ``(lookup table, join keys)`` pairs. ``df`` must contain all join keys.

    Null keys never match, and each match produces an output row. Unmatched rows are dropped if ``how`` is ``inner``,
    and get nulls for that table's columns if it is ``left``. Skewed keys for all lookups are detected in one pass.

    Size estimates are based on file sizes. Disable ``may_broadcast`` for tables that can be much larger in memory.
    """
    join_specs = [
        (lookup_df, tuple(on), may_broadcast and fits_broadcast(lookup_df))
        for lookup_df, on in lookups
    ]
    shuffle_keys = sorted(
        {on for _, on, use_broadcast in join_specs if not use_broadcast}
    )
    skewed_keys = _find_skewed_keys(
        df if key_source is None else key_source, shuffle_keys
    )
    for lookup_df, on, use_broadcast in join_specs:
        if use_broadcast:
            df = df.join(broadcast(lookup_df), list(on), how)
        else:
            df = _salted_join(
                df,
                lookup_df if may_broadcast else lookup_df.hint("merge"),
                on,
                how,
                skewed_keys[on],
            )
    return df


def join_multi_match_lookups(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]], how: str
) -> DataFrame:
    """Run an inner or left :func:`join_lookups` for one-to-many lookups. The output column order is unspecified.

    With sequential joins, each shuffle would carry the fan-out of the earlier joins. Instead, matches are
    collected into arrays and exploded only after the last shuffle.
    """
    small_lookups, large_lookups = [], []
    for lookup_df, on in lookups:
        (small_lookups if fits_broadcast(lookup_df) else large_lookups).append(
            (lookup_df, on)
        )
    array_cols = [
        unique_column_name(df, f"matches{i}") for i in range(len(large_lookups) - 1)
    ]
    array_lookups = [
        (_collect_rows_by_key(lookup_df, on, array_col), on)
        for (lookup_df, on), array_col in zip(large_lookups, array_cols)
    ]
    df = join_lookups(
        df, [*array_lookups, *large_lookups[-1:]], how, may_broadcast=not array_lookups
    )
    for array_col in array_cols:
        df = df.select("*", inline_outer(array_col)).drop(array_col)
    return join_lookups(df, small_lookups, how)


def prefilter_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``lookup_df`` to the join keys in ``df`` if ``df`` is a small batch and the lookup table is large.

    A left or anti join cannot broadcast its left side, so it would shuffle the whole table for each small batch.
    Broadcasting the batch's keys, after checking their size, reduces that to a scan.
    """
    keys_df = df.select(*on)
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    if estimate_size_bytes(lookup_df) < _PREFILTER_SIZE_RATIO * estimate_size_bytes(
        keys_df
    ):
        return lookup_df
    return lookup_df.join(broadcast(keys_df), list(on), "left_semi")


def _collect_rows_by_key(df: DataFrame, on: Sequence[str], array_col: str) -> DataFrame:
    """Collect the non-key columns into arrays of structs per key. Keys with many rows span several arrays."""
    value_cols = [column for column in df.columns if column not in on]
    row_index = row_number().over(Window.partitionBy(*on).orderBy(*value_cols)) - 1
    chunk_col = unique_column_name(df, "bundle")
    chunked_df = df.withColumn(chunk_col, floor(row_index / _ROWS_PER_ARRAY))
    return (
        chunked_df.groupBy(*on, chunk_col)
        .agg(collect_list(struct(*value_cols)).alias(array_col))
        .drop(chunk_col)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    skewed_keys: SkewedKeys,
) -> DataFrame:
    if not skewed_keys:
        return df.join(lookup_df, list(on), how)
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    num_salts = coalesce(
        *(when(key_hash.isin(hashes), count) for count, hashes in skewed_keys.items()),
        lit(1),
    )
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col, when(num_salts > 1, pmod(_row_hash(df), num_salts)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's atomic values plus its partition id, which spreads exact duplicates. Unlike a random number
    or a row position, the hash is stable across task retries.
    """
    atomic_cols = [
        df[i]
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.hash(spark_partition_id(), *atomic_cols)


def _find_skewed_keys(
    df: DataFrame, join_keys: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], SkewedKeys]:
    """Find the skewed values of each join key. Their number stays below the split count, regardless of row count.

    Each task emits one frequent-items sketch per key. The sketches are merged in two stages, so no rows are shuffled.
    """
    skewed_keys = {key: defaultdict(list) for key in join_keys}
    if not join_keys:
        return skewed_keys
    num_partitions = shuffle_partitions(df.sparkSession)
    num_splits = num_partitions * _SPLITS_PER_PARTITION
    sketch_size = min(max(2 * num_splits, _SKETCH_ITEMS[0]), _SKETCH_ITEMS[1])
    hashes = [xxhash64(*key).alias(f"hash{i}") for i, key in enumerate(join_keys)]
    top_k_exprs = [
        expr(f"approx_top_k(hash{i}, {sketch_size}, {sketch_size})")
        for i in range(len(join_keys))
    ]
    total_count = array(
        struct(lit(None).cast("bigint").alias("item"), F.count("*").alias("count"))
    )
    counts = (
        df.select((spark_partition_id() % num_partitions).alias("part"), *hashes)
        .groupBy("part")
        .agg(array(total_count, *top_k_exprs).alias("tops"))
        .select(posexplode("tops").alias("place", "top"))
        .select("place", inline("top"))
        .groupBy("place", "item")
        .agg(F.sum("count").alias("rows"))
        .orderBy(col("place") > 0, desc("rows"))
        .take(1 + len(join_keys) * num_splits)
    )
    for key_position, key_hash, count in counts[1:]:
        required_salts = count / max(counts[0].rows / num_splits, 1)
        if required_salts > 1:
            skewed_keys[join_keys[key_position - 1]][
                2 ** math.ceil(math.log2(required_salts))
            ].append(key_hash)
    return skewed_keys
