"""Exact top-k Jaccard similarity search, in blocks of bounded size regardless of group size.

Sets are compared within blocks, using one matrix product per block. This is exact for groups that fit in one block.
Larger groups are sorted in several MinHash orderings, which place similar sets close together, and each ordering is
split into blocks. This finds most nearest neighbours, and a set's k-th best similarity becomes the lower bound that
any other candidate must exceed.

Prefix filtering then finds all such candidates: each must share one of the query set's rarest elements, and the
higher the bound, the shorter the prefix to probe. The cost is quadratic in the number of sets that share a prefix
element, and the work is distributed over a corresponding number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from platemart.functions.digests import hash_128
from platemart.operators.joins import skew_join
from platemart.operators.keys import with_surrogate_ids
from platemart.operators.ranking import top_per_group
from platemart.operators.sizing import repartition_if_small
from platemart.session import shuffle_partitions
from platemart.sources.scratch import materialize, release
from platemart.sources.shipping import ship_library

_MINHASHES_PER_ORDER = 8
# Identical sets in the same group and family have the same neighbours. These columns hold their shared signature.
_SIGNATURE_KEY = ("kind_high", "kind_low")
_NEIGHBOUR_SCHEMA = (
    "kind_high bigint, kind_low bigint, other_id bigint, similarity double"
)
_BUCKET_KEY = ("group", "element")
_TILE_KEY = (*_BUCKET_KEY, "own_salt", "other_salt")


def nearest_sets(
    rows: DataFrame,
    *,
    group: str,
    owner: Sequence[str],
    family: str,
    element: str,
    k: int,
    min_similarity: float,
    block_sets: int = 1024,
    orders: int = 24,
) -> DataFrame:
    """For each set, find the ``k`` most similar sets in the same group that belong to a different family.

    A set consists of the ``element`` values for one ``group`` and ``owner``. ``family`` must be one of the owner
    columns, and no column may be null. Returns the group, the owner columns, the neighbour's owner columns as
    ``other_<column>``, and ``similarity``, which is at least ``min_similarity`` (must be positive). Ties at rank ``k``
    are broken arbitrarily. For groups with more than ``block_sets`` sets, increasing ``orders`` leaves less work for
    prefix filtering; neither parameter changes the similarities.
    """
    elements = sort_array(collect_set(xxhash64(element))).alias("elements")
    signature = dict(zip(_SIGNATURE_KEY, hash_128(group, family, "elements")))
    sets = materialize(
        with_surrogate_ids(
            rows.groupBy(group, *owner).agg(elements).withColumns(signature), "set_id"
        )
    )
    # No set needs more than k neighbours with the same signature, and one query per signature is enough.
    candidates_df = materialize(top_per_group(sets, _SIGNATURE_KEY, ["set_id"], k))
    large_groups_df = materialize(
        candidates_df.groupBy(group).count().filter(col("count") > block_sets)
    )

    ship_library(rows.sparkSession)
    entries_df = repartition_if_small(candidates_df).select(
        group,
        col(family).alias("family"),
        "set_id",
        "place",
        "elements",
        *_SIGNATURE_KEY,
    )
    entries_df = skew_join(entries_df, large_groups_df, [group], "left")
    search = partial(
        _search_blocks, block_sets=block_sets, k=k, min_similarity=min_similarity
    )
    neighbours_df = materialize(
        _top_k_neighbours(
            _in_orders(entries_df, group, orders).mapInArrow(search, _NEIGHBOUR_SCHEMA),
            k,
        )
    )
    if not large_groups_df.isEmpty():
        seeds_df = neighbours_df
        large_group_sets_df = (
            entries_df.filter(isnotnull("count"))
            .drop("count")
            .withColumnRenamed(group, "group")
        )
        neighbours_df = _refine_neighbours(
            seeds_df, large_group_sets_df, k, min_similarity, tile_sets=2 * block_sets
        )
        release(seeds_df)
    release(candidates_df, large_groups_df)

    other_owner_cols = [f"other_{column}" for column in owner]
    other_owners_df = sets.select("set_id", *owner).toDF("other_id", *other_owner_cols)
    enriched_df = skew_join(neighbours_df.drop("place"), other_owners_df, ["other_id"])
    pairs_df = skew_join(
        sets.select(group, *owner, *_SIGNATURE_KEY), enriched_df, _SIGNATURE_KEY
    )
    return pairs_df.select(group, *owner, *other_owner_cols, "similarity")


def _top_k_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` neighbours per signature, ranked in ``place``. Duplicate pairs keep their highest similarity."""
    pairs_df = candidates_df.groupBy(*_SIGNATURE_KEY, "other_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_group(pairs_df, _SIGNATURE_KEY, [desc("similarity"), "other_id"], k)


def _in_orders(sets: DataFrame, group: str, orders: int) -> DataFrame:
    """Sort the sets so each small group is contiguous in one partition and large groups appear once per MinHash ordering."""
    is_large_group = isnotnull("count")

    def minhash(hash_index: Column) -> Column:
        return array_min(
            transform(
                "elements", lambda element: xxhash64(element, "order", hash_index)
            )
        )

    minhashes = transform(sequence(lit(1), lit(_MINHASHES_PER_ORDER)), minhash)
    entries_df = sets.withColumn(
        "order", explode(sequence(lit(1), when(is_large_group, orders).otherwise(1)))
    )
    entries_df = entries_df.withColumn(
        "label", when(is_large_group, array_append(minhashes, col("set_id")))
    )
    sort_key = "order", group, "label"
    sorted_df = entries_df.repartitionByRange(
        shuffle_partitions(sets.sparkSession), *sort_key
    ).sortWithinPartitions(*sort_key)
    return sorted_df.drop("label", "count").withColumnRenamed(group, "group")


def _search_blocks(
    batches: Iterator[pa.RecordBatch], block_sets: int, k: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    block = None
    for batch in filter(len, batches):
        rows = batch if block is None else pa.concat_batches([block, batch])
        group_codes = rows["group"].dictionary_encode().indices.to_numpy()
        boundaries = [
            0,
            *(
                np.flatnonzero(np.diff(group_codes) | np.diff(rows["order"].to_numpy()))
                + 1
            ),
            len(rows),
        ]
        starts = [
            start
            for run_start, run_end in zip(boundaries, boundaries[1:])
            for start in range(run_start, run_end, block_sets)
        ]
        # Buffer the last block, since it may continue in the next batch.
        *complete_blocks, block = (
            rows[start:stop] for start, stop in zip(starts, [*starts[1:], len(rows)])
        )
        if complete_blocks:
            yield pa.concat_batches(
                [
                    _find_block_neighbours(complete_block, k, min_similarity)
                    for complete_block in complete_blocks
                ]
            )
    if block is not None:
        yield _find_block_neighbours(block, k, min_similarity)


def _find_block_neighbours(
    block: pa.RecordBatch, k: int, min_similarity: float
) -> pa.RecordBatch:
    sizes = block["elements"].value_lengths().to_numpy()
    overlaps = _intersection_sizes(block["elements"])
    family_codes = block["family"].dictionary_encode().indices.to_numpy()
    is_candidate_pair = (family_codes[:, None] != family_codes) & (
        block["place"].to_numpy()[:, None] == 1
    )
    similarities = overlaps / (sizes[:, None] + sizes - overlaps) * is_candidate_pair
    top_k_idx = np.argpartition(-similarities, min(k, len(block)) - 1, axis=1)[:, :k]
    query_idx, top_k_pos = np.nonzero(
        np.take_along_axis(similarities, top_k_idx, axis=1) >= min_similarity
    )
    neighbour_idx = top_k_idx[query_idx, top_k_pos]
    signatures = {name: block[name].take(query_idx) for name in _SIGNATURE_KEY}
    return pa.record_batch(
        {
            **signatures,
            "other_id": block["set_id"].take(neighbour_idx),
            "similarity": similarities[query_idx, neighbour_idx],
        }
    )


def _refine_neighbours(
    seeds_df: DataFrame, sets: DataFrame, k: int, min_similarity: float, tile_sets: int
) -> DataFrame:
    """Refine the seed neighbours of ``sets``, replacing them wherever prefix filtering finds more similar ones."""
    exploded_df = sets.select(
        "group", "family", "set_id", explode("elements").alias("element")
    )
    # An element unique to one family cannot be in a cross-family intersection, but still counts towards set size.
    spans_families = (F.min("family") < F.max("family")).alias("links")
    shared_elements_df = materialize(
        exploded_df.groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("holders"), spans_families)
        .filter("links")
        .drop("links")
    )
    rarest_first = sort_array(collect_list(struct("holders", "element")))[
        "element"
    ].alias("elements")
    sorted_elements_df = (
        skew_join(exploded_df.drop("family"), shared_elements_df, _BUCKET_KEY)
        .groupBy("set_id")
        .agg(rarest_first)
    )
    kth_similarity_df = seeds_df.filter(col("place") == k).select(
        *_SIGNATURE_KEY, "similarity"
    )
    # The bound is exclusive, whereas min_similarity is inclusive.
    bound = coalesce("similarity", lit(math.nextafter(min_similarity, 0)))
    sized_sets_df = (
        sets.withColumn("size", size("elements"))
        .drop("elements")
        .join(sorted_elements_df, "set_id")
    )
    bounded_sets_df = materialize(
        sized_sets_df.join(kth_similarity_df, list(_SIGNATURE_KEY), "left")
        .withColumn("bound", bound)
        .drop("similarity")
    )

    prefixes_df = _prefixes(repartition_if_small(bounded_sets_df), min_similarity)
    bucket_stats_df = prefixes_df.groupBy(*_BUCKET_KEY).agg(
        ceil(count_if("searches") / tile_sets).alias("own_salts"),
        ceil(count("*") / tile_sets).alias("other_salts"),
        F.min(when(col("searches"), col("bound"))).alias("least_bound"),
    )
    buckets_df = materialize(bucket_stats_df.filter(col("own_salts") > 0))
    tiles_df = _replicate_to_tiles(
        skew_join(prefixes_df, buckets_df, _BUCKET_KEY).filter(
            col("reach") > col("least_bound")
        )
    )
    grouped_tiles = tiles_df.repartition(
        shuffle_partitions(sets.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    candidates_df = grouped_tiles.applyInArrow(
        lambda tile: _find_tile_neighbours(tile, k), _NEIGHBOUR_SCHEMA
    )
    neighbours_df = materialize(
        _top_k_neighbours(seeds_df.drop("place").unionByName(candidates_df), k)
    )
    release(shared_elements_df, bounded_sets_df, buckets_df)
    return neighbours_df


def _prefixes(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Explode each set into one row per prefix element, keeping only the elements from that position onwards.

    A prefix element is one that can be the rarest shared with a neighbour. ``reach`` is the upper bound on the
    similarity to such a neighbour. ``searches`` marks the query rows, where ``reach`` exceeds the set's bound.
    """
    entries_df = sets.select("*", posexplode("elements").alias("position", "element"))
    suffix_length = size("elements") - col("position")
    entries_df = entries_df.withColumn("reach", suffix_length / col("size")).filter(
        col("reach") >= min_similarity
    )
    is_query = (col("place") == 1) & (col("reach") > col("bound"))
    return entries_df.withColumns(
        {
            "searches": is_query,
            "elements": F.slice("elements", col("position") + 1, suffix_length),
        }
    )


def _replicate_to_tiles(entries_df: DataFrame) -> DataFrame:
    """Replicate the entries so that each query is paired with each entry of its bucket in exactly one tile."""

    def salt_and_replicate(
        rows: DataFrame, hashed_side: str, exploded_side: str
    ) -> DataFrame:
        return rows.select(
            *(
                *_BUCKET_KEY,
                *_SIGNATURE_KEY,
                "family",
                "set_id",
                "size",
                "bound",
                "elements",
            ),
            lit(hashed_side == "own").alias("is_own"),
            pmod(xxhash64("set_id"), col(f"{hashed_side}_salts")).alias(
                f"{hashed_side}_salt"
            ),
            explode(sequence(lit(0), col(f"{exploded_side}_salts") - 1)).alias(
                f"{exploded_side}_salt"
            ),
        )

    return salt_and_replicate(
        entries_df.filter("searches"), "own", "other"
    ).unionByName(salt_and_replicate(entries_df, "other", "own"))


def _find_tile_neighbours(tile: pa.Table, k: int) -> pa.Table:
    """For each query set, find the top ``k`` candidates in the tile whose similarity exceeds its bound.

    Similarity is underestimated for pairs that also share a rarer element than the tile's. This never affects the
    result: the tile of their rarest shared element yields either the exact value or ``k`` neighbours at least as similar.
    """
    is_query = tile["is_own"].to_numpy()
    tile, num_queries = tile.take(np.argsort(~is_query)), np.count_nonzero(is_query)
    sizes = tile["size"].to_numpy()
    bounds = tile["bound"].to_numpy()
    family_codes = (
        tile["family"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    similarities = _intersection_sizes(
        tile["elements"].combine_chunks(), slice(num_queries), slice(num_queries, None)
    )
    similarities /= sizes[:num_queries, None] + sizes[num_queries:] - similarities
    query_idx, candidate_idx = np.nonzero(
        (similarities > bounds[:num_queries, None])
        & (family_codes[:num_queries, None] != family_codes[num_queries:])
    )
    scores = similarities[query_idx, candidate_idx]
    top_k_idx = np.lexsort((-scores, query_idx))[
        np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
    ]
    signatures = {
        name: tile[name].take(query_idx[top_k_idx]) for name in _SIGNATURE_KEY
    }
    return pa.table(
        {
            **signatures,
            "other_id": tile["set_id"].take(num_queries + candidate_idx[top_k_idx]),
            "similarity": scores[top_k_idx],
        }
    )


def _intersection_sizes(
    sets: pa.ListArray,
    queries: slice = slice(None),
    candidates: slice = slice(None),
    chunk_size: int = 4096,
) -> np.ndarray:
    """Return the intersection sizes between ``queries`` and ``candidates``. Not valid for a set paired with itself."""
    _, codes, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[codes] > 1
    set_idx = sets.value_parent_indices().to_numpy()[is_shared]
    element_idx = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
    overlaps = np.zeros((len(sets[queries]), len(sets[candidates])))
    num_shared = np.count_nonzero(frequencies > 1)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (element_idx >= start) & (element_idx < start + chunk_size)
        incidence_matrix = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence_matrix[set_idx[in_chunk], element_idx[in_chunk] - start] = 1
        overlaps += incidence_matrix[queries] @ incidence_matrix[candidates].T
    return overlaps
