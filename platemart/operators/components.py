"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then rewrites the edges
between the remaining nodes. The graph shrinks by a constant factor per iteration in expectation, whatever its
shape, so long chains take a logarithmic number of increasingly cheap iterations. A high-degree node needs one
aggregate rather than an adjacency list. Once very few edges remain, they are coalesced into a single task, which
avoids a long tail of nearly empty iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from platemart.operators.joins import skew_join, join_lookups
from platemart.operators.sizing import coalesce_if_tiny, materialize_for_broadcast
from platemart.sources.scratch import materialize, release

# Maximum Arrow batches of edges buffered per task: a million edges at Spark's default batch size.
_MAX_BUFFERED_BATCHES = 100


def group_by_shared_links(
    memberships: DataFrame, member_columns: Sequence[str], link_column: str
) -> DataFrame:
    """Group members that share a link value, directly or transitively.

    Returns one row per member, with ``member_columns``, ``first_link`` (its minimum link value) and ``group`` (a
    representative link value for its group). Input columns must not contain nulls.

    The graph's nodes are the link values, not the members: a value that millions of members share is one
    node, and only members with several values contribute edges.
    """
    deduplicated = materialize(
        memberships.select(*member_columns, link_column).distinct()
    )
    link_bounds = F.min(link_column).alias("first_link"), F.max(link_column).alias(
        "last_link"
    )
    members = materialize(
        deduplicated.groupBy(*member_columns).agg(
            *link_bounds, count("*").alias("links")
        )
    )
    # Most members have at most two links, which the min and max cover. Only the rest need a join.
    with_extra_links = materialize_for_broadcast(
        members.filter(col("links") > 2).select(*member_columns, "first_link")
    )
    extra_edges = skew_join(deduplicated, with_extra_links, member_columns).select(
        "first_link", link_column
    )
    edges = members.select("first_link", "last_link").union(extra_edges)
    labels = connected_components(edges).toDF("first_link", "group")
    grouped = skew_join(members, labels, ["first_link"], "left")
    return grouped.select(
        *member_columns, "first_link", coalesce("group", "first_link").alias("group")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, where ``component`` is a representative node.

    ``edges`` must have two columns of the same type. Self-loops and edges with a null endpoint are ignored.
    """
    mappings: list[DataFrame] = []
    edges = materialize(
        _contract_local_components(coalesce_if_tiny(edges.toDF("a", "b")), seed=0)
    )
    while not edges.isEmpty():
        mappings.append(
            materialize(
                _min_hash_neighbours(coalesce_if_tiny(edges), seed=len(mappings))
            )
        )
        lookups = [
            (mappings[-1].toDF(endpoint, f"new_{endpoint}"), [endpoint])
            for endpoint in "ab"
        ]
        relabelled = coalesce_if_tiny(
            join_lookups(edges, lookups, "inner").select("new_a", "new_b"), like=edges
        )
        previous = edges
        edges = materialize(
            _contract_local_components(relabelled.toDF("a", "b"), seed=len(mappings))
        )
        release(previous)

    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, labels.toDF("target", "component"), ["target"], "left"
        )
        previous = labels
        labels = materialize(
            joined.select("node", coalesce("component", "target").alias("label"))
        )
        release(previous, mapping)
    return labels.toDF("node", "component")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, target)``, where ``target`` has the lowest hash among the node and its neighbours."""
    ranked = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("target")
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["target"].alias("target"))


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each component of a task's buffered edges with a star centred on its lowest-hash node.

    This preserves connectivity without increasing the edge count, and avoids many small final iterations.
    """
    max_batches = _MAX_BUFFERED_BATCHES

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, max_batches)):
            table = pa.Table.from_batches(buffered)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [table["rank_a"], table["rank_b"]]
            )
            by_rank = np.argsort(ranks)
            a, b = np.split(np.argsort(by_rank)[endpoints.indices], 2)

            root = np.arange(len(ranks))
            while not np.array_equal(root[a], root[b]):
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]

            nodes = endpoints.dictionary.take(by_rank)
            leaves = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch(
                {"a": nodes.take(leaves), "b": nodes.take(root[leaves])}
            )

    valid_edges = edges.filter(col("a") != col("b"))
    distinct_edges = valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    ranked = distinct_edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked.mapInArrow(contract_to_stars, distinct_edges.schema)
