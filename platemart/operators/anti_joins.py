"""Anti-joins with SQL's NOT EXISTS and NOT IN semantics.

Spark runs NOT IN by broadcasting the whole right side and comparing tuples in a nested loop. Here both
forms are equi-joins, so neither side has to fit in memory. Right-side keys are deduplicated before the
shuffle. Callers should do the same for the left side by passing distinct or aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from platemart.functions.predicates import all_of
from platemart.operators.joins import skew_join, join_lookups, prefilter_lookup
from platemart.operators.sizing import materialize_for_broadcast


def not_exists(
    left: DataFrame,
    left_key: Sequence[Column],
    right: DataFrame,
    right_key: Sequence[Column],
    *,
    skewed: bool = False,
) -> DataFrame:
    """Return the left rows with no matching right key. Null never matches, so rows with a null key part are kept.

    Set ``skewed`` if many left rows may still share a key.
    """
    key_names = list(_part_names(left_key))
    keyed = left.withColumns(dict(zip(key_names, left_key)))
    lookup = prefilter_lookup(
        keyed, right.select(*right_key).toDF(*key_names), key_names
    ).distinct()
    unmatched = (
        skew_join(keyed, lookup, key_names, "left_anti")
        if skewed
        else keyed.join(lookup, key_names, "left_anti")
    )
    return unmatched.select(left.columns)


def not_in(
    left: DataFrame,
    left_key: Sequence[Column],
    right: DataFrame,
    right_key: Sequence[Column],
) -> DataFrame:
    """Return the left rows whose key differs from every right key, using a null-aware anti-join.

    Two keys differ only if some part is non-null in both and unequal. Null is treated as unknown: an all-null
    right key excludes every row, and a row with an all-null key is kept only if the right side is empty.
    """
    key_names = _part_names(left_key)
    lookup = right.select(*right_key).toDF(*key_names)

    def filter_by_null_pattern(non_null_parts: Sequence[str]) -> DataFrame:
        return lookup.filter(
            all_of(
                isnotnull(name) if name in non_null_parts else isnull(name)
                for name in key_names
            )
        )

    # Right keys with the same non-null parts exclude the left rows that are equal or null in each of those
    # parts. Structs treat nulls as equal, so enumerating every null mask of such a key makes this an equi-join.
    def build_exclusion_keys(parts: Sequence[str]) -> DataFrame:
        masked_keys = [
            struct(
                *(when(lit(name in subset), col(name)).alias(name) for name in parts)
            )
            for subset in _subsets(parts)
        ]
        return (
            filter_by_null_pattern(parts)
            .select(explode(array(*masked_keys)).alias(_probe_name(parts)))
            .distinct()
        )

    _, *partial_keys, full_key = _subsets(key_names)
    probes = {_probe_name(parts): struct(*parts) for parts in (*partial_keys, full_key)}
    remaining = (
        left.filter(~filter_by_null_pattern(()).exists())
        .withColumns(dict(zip(key_names, left_key)))
        .withColumns(probes)
    )
    # A partial key can be skewed even when the full keys are distinct.
    partial_lookups = [
        (materialize_for_broadcast(build_exclusion_keys(parts)), [_probe_name(parts)])
        for parts in partial_keys
    ]
    remaining = join_lookups(remaining, partial_lookups, "left_anti")
    return remaining.join(
        build_exclusion_keys(full_key), _probe_name(full_key), "left_anti"
    ).select(left.columns)


def _part_names(key: Sequence[Column]) -> tuple[str, ...]:
    return tuple(f"_part{index}" for index in range(len(key)))


def _probe_name(parts: Sequence[str]) -> str:
    return "_probe" + "".join(parts)


def _subsets(names: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all subsets in order of size, from the empty set to the full set."""
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]
