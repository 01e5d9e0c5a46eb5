"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, WWW 2005), stored as sorted tables.

Each tree sorts the sets by a different ordering of their MinHash signature values. Sets with a long common prefix
end up adjacent, so no explicit prefix tree is needed. A region is a group of sets that share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    bool_or,
    col,
    collect_set,
    inline,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from platemart.sources.shipping import ship_library

# A label consists of a root (four 16-bit signature values) and a tail (one byte from each of eight more values).
ROOT_DEPTH = 4
_TAIL_DEPTH = 8
_ALTERNATE_BYTE_MASK = 0x00FF00FF00FF00FF


def find_lsh_candidates(
    signatures: DataFrame, leaf_size: int, closest: int
) -> DataFrame:
    """Return ``(id, partners, crowded)`` for each set, given as ``(id, signature)``, that has a neighbour.

    A signature holds one 64-bit root per tree. Each region is split on longer prefixes until it has at most
    ``leaf_size`` sets. A set's candidates are the other sets in its leaf and its longest-prefix neighbour.

    Splitting may separate similar sets, so the sets of an oversized region are marked ``crowded`` for a later exact
    search, and only the ``closest`` candidates with the longest prefixes are kept here. Two sets that share a
    root in any tree are therefore always either a candidate pair or both crowded. Labels are range partitioned,
    which spreads a skewed region across many tasks.
    """
    ship_library(signatures.sparkSession)
    entries = signatures.select("id", inline(_build_tree_labels(col("signature"))))
    sorted_entries = entries.repartitionByRange(
        "root", "tail", "id"
    ).sortWithinPartitions("root", "tail", "id")
    id_type = signatures.schema["id"].dataType.simpleString()
    candidate_pairs = sorted_entries.mapInArrow(
        partial(_scan_partition, leaf_size=leaf_size),
        f"id {id_type}, partner {id_type}, depth bigint, crowded boolean",
    )
    # The leaf size bounds the number of rows collected per set and tree.
    by_depth = sort_array(
        collect_set(when(col("crowded"), struct("depth", "partner"))), asc=False
    )
    top_candidates = F.slice(array_distinct(by_depth["partner"]), 1, closest)
    partners = array_union(
        collect_set(when(~col("crowded"), col("partner"))), top_candidates
    )
    return candidate_pairs.groupBy("id").agg(
        partners.alias("partners"), bool_or("crowded").alias("crowded")
    )


def _build_tree_labels(signature: Column) -> Column:
    """Build one label per tree from its own root and a tail taken from the next two roots."""

    def build_label(root: Column, tree_index: Column) -> Column:
        first, second = (
            signature[(tree_index + n) % size(signature)].bitwiseAND(
                _ALTERNATE_BYTE_MASK
            )
            for n in (1, 2)
        )
        return struct(
            root.alias("root"), shiftleft(first, 8).bitwiseOR(second).alias("tail")
        )

    return transform(signature, build_label)


def _scan_partition(
    batches: Iterator[pa.RecordBatch], leaf_size: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition with a sliding window of one batch plus the preceding ``leaf_size`` entries."""
    window = None
    for batch in filter(len, batches):
        if window is None:
            yield _mark_boundary_region(batch, 0)
        window = (
            batch if window is None else pa.concat_batches([window[-leaf_size:], batch])
        )
        yield from _find_neighbours(window, leaf_size)
    if window is not None:
        yield _mark_boundary_region(window, -1)


def _find_neighbours(
    entries: pa.RecordBatch, leaf_size: int
) -> Iterator[pa.RecordBatch]:
    roots = entries["root"].to_numpy()
    tail_bytes = (
        entries["tail"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, _TAIL_DEPTH)
    )
    tail_prefix_lengths = np.logical_and.accumulate(
        tail_bytes[1:] == tail_bytes[:-1], axis=1
    ).sum(axis=1)

    # prefix_lengths[k][i] is the length of the common prefix of entries i and i + k.
    prefix_lengths = {
        1: np.where(roots[1:] == roots[:-1], ROOT_DEPTH + tail_prefix_lengths, 0)
    }
    for distance in range(2, leaf_size + 1):
        prefix_lengths[distance] = np.minimum(
            prefix_lengths[distance - 1][:-1], prefix_lengths[1][distance - 1 :]
        )
    # The maximum depth at which each entry's region still exceeds the leaf size.
    max_crowded_depth = np.zeros(len(roots), np.int64)
    overflow_depths = prefix_lengths[leaf_size]
    for offset in range(leaf_size + 1):
        member_depths = max_crowded_depth[offset : offset + len(overflow_depths)]
        np.maximum(member_depths, overflow_depths, out=member_depths)

    for distance, depth in prefix_lengths.items():
        left_indices = np.flatnonzero(
            depth > (max_crowded_depth[: len(depth)] if distance > 1 else 0)
        )
        crowded = max_crowded_depth[left_indices] > 0
        yield _build_pair_batch(
            entries, left_indices, left_indices + distance, depth[left_indices], crowded
        )
        yield _build_pair_batch(
            entries, left_indices + distance, left_indices, depth[left_indices], crowded
        )


def _mark_boundary_region(
    entries: pa.RecordBatch, boundary_index: int
) -> pa.RecordBatch:
    """Mark a partition's first or last region as crowded, since it may continue in another partition."""
    roots = entries["root"].to_numpy()
    indices = np.flatnonzero(roots == roots[boundary_index])
    return _build_pair_batch(
        entries, indices, indices, np.zeros_like(indices), np.ones(len(indices), bool)
    )


def _build_pair_batch(
    entries: pa.RecordBatch,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    depth: np.ndarray,
    crowded: np.ndarray,
) -> pa.RecordBatch:
    ids = entries["id"]
    return pa.record_batch(
        {
            "id": ids.take(left_indices),
            "partner": ids.take(right_indices),
            "depth": depth,
            "crowded": crowded,
        }
    )
