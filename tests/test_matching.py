"""Test the matching operators against brute-force references, and fuzzy record linkage on known cases."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, levenshtein, lit, lower, overlay, trim

from platemart.matching.linkage import link_lookup_misses
from platemart.matching.networks import group_urls
from platemart.model import RESTAURANT
from platemart.operators import components, set_similarity
from platemart.operators.components import connected_components
from platemart.operators.edit_distance import find_close_pairs
from platemart.operators.set_similarity import nearest_sets
from platemart.sources.data_folder import DataFolder
from platemart.sources.scratch import materialize
from tests.support import (
    row_multiset,
    make_df,
    listings,
    settings,
    shuffles_in,
    collect_tuples,
)


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_connected_components_on_chain_star_and_random_graphs(spark, coalesce):
    rng = random.Random(5)
    edges = list(pairwise(f"chain{i:03d}" for i in range(300)))
    edges += [("hub", f"spoke{i}") for i in range(200)]
    edges += [tuple(f"node{i}" for i in rng.sample(range(300), 2)) for _ in range(160)]
    ignored_edges = [("loop", "loop"), ("half", None)]
    edges_df = make_df(spark, "x string, y string", edges * 2 + ignored_edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}):
        labels = collect_tuples(connected_components(edges_df))
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )
    assert len(labels) == len(dict(labels)) and all(
        label in nodes for label, nodes in nodes_by_component.items()
    )


def test_small_graph_across_many_files_converges_in_one_pass(spark):
    chain_df = materialize(
        spark.range(0, 2000, numPartitions=20).select(
            "id", (col("id") + 1).alias("next")
        )
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), shuffles_in(components) as shuffle_counts:
        labels = dict(collect_tuples(connected_components(chain_df)))
    assert set(labels) == set(range(2001)) and len(set(labels.values())) == 1
    assert len(shuffle_counts) <= 3 and sum(shuffle_counts) == 0


def test_large_graph_is_contracted_across_multiple_tasks(spark):
    chains_df = materialize(
        spark.range(200_000).select("id", (col("id") + 3).alias("next"))
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), shuffles_in(components) as shuffle_counts:
        labels_df = connected_components(chains_df)
    assert (
        labels_df.count() == 200_003
        and labels_df.filter("node % 3 != component % 3").isEmpty()
    )
    assert labels_df.select("component").distinct().count() == 3
    assert len(shuffle_counts) > 3 and shuffle_counts[0] == 200_000


def test_urls_are_not_grouped_on_incomplete_name_and_address(spark):
    rows = [
        ("a", "n", "1"),
        (" B", "N ", "1"),
        ("b", "m", "2"),
        ("c", "m", "2"),
        ("d", "", "1"),
        ("e", "", "1"),
    ]
    rows += [("f", "n", None), ("", "n", "1"), ("g", "n1", "x"), ("h", "n", "1x")]
    groups_df = group_urls(
        listings(spark, [dict(zip(("url", "name", "address"), row)) for row in rows])
    )
    assert row_multiset(groups_df) == row_multiset(
        [(url, "a", 3) for url in "abc"] + [(url, url, 1) for url in "defgh"]
    )


def test_close_pairs_match_brute_force_across_group_sizes_and_text_lengths(spark):
    rng = random.Random(9)
    alphabet = "ab\t😀é"

    def make_variants(length: int, count: int) -> set[str]:
        base = "".join(rng.choices(alphabet, k=length))
        texts = set()
        for _ in range(count):
            text = base
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(text))
                text = (
                    text[:pos]
                    + rng.choice(["", *alphabet])
                    + text[pos + rng.randint(0, 1) :]
                )
            texts.add(text)
        return texts

    lengths = [0, 1, 2, 3, 4, 7, 14, 63, 64, 65, 66, 90]
    groups = {
        f"small {length} {i}": make_variants(length, 8)
        for length in lengths
        for i in range(4)
    }
    groups["crowded"] = set().union(*(make_variants(length, 14) for length in lengths))
    assert len(groups["crowded"]) > 64
    pairs = [
        (group, a, b)
        for group, texts in groups.items()
        for a, b in combinations(sorted(texts), 2)
    ]
    scored_pairs = [
        (*pair, reference_edit_distance(*pair[1:]))
        for pair in pairs
        if abs(len(pair[1]) - len(pair[2])) <= 2
    ]

    rows = [(group, text) for group, texts in groups.items() for text in texts] * 2 + [
        (None, "a"),
        ("crowded", None),
    ]
    close_pairs_df = find_close_pairs(
        make_df(spark, "g string, t string", rows), "g", "t"
    )
    assert row_multiset(close_pairs_df) == row_multiset(
        pair for pair in scored_pairs if pair[3] <= 2
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "batch_rows"), [("10MB", "10000"), ("-1", "7")]
)
def test_nearest_sets_are_exact_with_skewed_elements_families_and_set_sizes(
    spark, broadcast_limit, batch_rows
):
    rng = random.Random(11)
    sets = {}
    for set_id in range(240):
        group = "busy" if set_id % 4 else f"quiet{set_id % 3}"
        family = "chain" if set_id % 3 == 0 else f"family{set_id % 50}"
        size = rng.choice([1, 1, 2, 3, 4, 5, 8, 12, 13, 20])
        sets[group, family, set_id] = (
            {0, *rng.sample(range(30), size - 1)}
            if set_id % 2
            else {set_id, set_id % 7}
        )
    sets["busy", "giant", 999] = set(range(400))

    def jaccard_similarity(a, b) -> float:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    df = make_df(
        spark,
        "g string, f string, n int, e int",
        [(*key, e) for key in sets for e in sets[key]] * 2,
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with settings(
        spark,
        {**broadcast_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows},
    ):
        neighbors_df = nearest_sets(
            df,
            group="g",
            owner=["f", "n"],
            family="f",
            element="e",
            k=5,
            min_similarity=0.25,
        )
        neighbors = collect_tuples(neighbors_df)

    scores_by_key = defaultdict(list)
    for group, family, set_id, neighbor_family, neighbor_id, score in neighbors:
        assert family != neighbor_family
        assert score == jaccard_similarity(
            (group, family, set_id), (group, neighbor_family, neighbor_id)
        )
        scores_by_key[group, family, set_id].append(score)
    assert len(set(neighbors)) == len(neighbors)
    for key in sets:
        scores = [
            jaccard_similarity(key, other)
            for other in sets
            if other[0] == key[0] and other[1] != key[1]
        ]
        assert (
            sorted(scores_by_key[key])
            == sorted(score for score in scores if score >= 0.25)[-5:]
        )


def test_nearest_sets_scale_linearly_with_high_recall_in_large_group_of_large_sets(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    shuffle_counts = []
    original_in_orders = set_similarity._in_orders

    def spy_in_orders(*args):
        entries_df = original_in_orders(*args)
        shuffle_counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(set_similarity, "_in_orders", spy_in_orders)
    for count in (2000, 4000):
        membership = np.zeros((count, 100))
        for row in membership:
            row[[0, *rng.choice(np.arange(1, 100), 16, replace=False)]] = 1
        df = make_df(
            spark,
            "g int, n int, e int",
            [(0, *pair) for pair in np.argwhere(membership).tolist()],
        )
        neighbors = collect_tuples(
            nearest_sets(
                df,
                group="g",
                owner=["n"],
                family="n",
                element="e",
                k=5,
                min_similarity=0.25,
            )
        )

        intersection_sizes = membership @ membership.T * (1 - np.eye(count))
        similarity = intersection_sizes / (34 - intersection_sizes)
        top_scores = np.sort(similarity, axis=1)[:, -5:]
        assert all(
            score == similarity[set_id, neighbor_id]
            for _, set_id, neighbor_id, score in neighbors
        )
        assert sum(
            score >= top_scores[set_id, 0] for _, set_id, _, score in set(neighbors)
        ) >= 0.9 * np.sum(top_scores >= 0.25)
    assert shuffle_counts[1] == 2 * shuffle_counts[0]


@pytest.mark.parametrize(
    ("count", "n_elements", "partitions", "options"),
    [
        (600, 40, 3, {"block_sets": 8, "orders": 1}),
        (20_000, 5000, 8, {"orders": 1}),
        (1500, 500, 211, {"orders": 2}),
    ],
)
def test_nearest_sets_are_exact_in_large_group(
    spark, no_broadcast, count, n_elements, partitions, options
):
    rng = np.random.default_rng(count)
    zipf_weights = 1 / np.arange(1, n_elements + 1)
    samples = rng.choice(n_elements, (count, 17), p=zipf_weights / zipf_weights.sum())
    membership = np.zeros((count, n_elements), np.float32)
    for row, sample in zip(membership, samples):
        row[sample[: rng.choice([1, 2, 4, 8, 17, 17, 17, 17])]] = 1
    membership[:30] = membership[0]
    families = np.arange(count) * (np.arange(count) % 3 > 0)
    sizes = membership.sum(axis=1, dtype=float)
    set_ids, elements = np.nonzero(membership)
    df = spark.createDataFrame(
        pa.table(
            {"g": set_ids * 0, "f": families[set_ids], "n": set_ids, "e": elements}
        )
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        columns = {"group": "g", "owner": ["f", "n"], "family": "f", "element": "e"}
        neighbors = collect_tuples(
            nearest_sets(df, **columns, k=5, min_similarity=0.25, **options)
        )

    neighbor_scores = defaultdict(dict)
    for _, _, set_id, _, neighbor_id, score in neighbors:
        neighbor_scores[set_id][neighbor_id] = score
    assert sum(map(len, neighbor_scores.values())) == len(neighbors)
    checked_ids = np.arange(min(count, 2000))
    for set_id, intersection_sizes in zip(
        checked_ids, membership[checked_ids] @ membership.T
    ):
        similarity = (
            intersection_sizes
            / (sizes[set_id] + sizes - intersection_sizes)
            * (families != families[set_id])
        )
        assert all(
            score == similarity[neighbor_id]
            for neighbor_id, score in neighbor_scores[set_id].items()
        )
        assert (
            sorted(neighbor_scores[set_id].values())
            == np.sort(similarity[similarity >= 0.25])[-5:].tolist()
        )


def test_fuzzy_linkage_on_known_cases(spark):
    # All restaurants and addresses here are synthetic test data.
    stored_restaurants = [
        (
            1,
            "Juniper & Co.",
            "Unit 4, 12, Mill Road, Dock, East",
            "https://x.example/r/juniper?view=1",
        ),
        (
            2,
            "Juniper & Co.",
            "12, Mill Road, Dock, East",
            "https://x.example/r/juniper?view=2",
        ),
        (
            3,
            "Chain Kitchen",
            "1, Oak Street, Dock, East",
            "https://x.example/r/chain-1",
        ),
        (
            4,
            "Chain Kitchen",
            "2, Elm Street, Hill, East",
            "https://x.example/r/chain-2",
        ),
        (5, "Bo", "9, Bay Lane, Hill, East", "https://x.example/r/bo"),
    ]
    cases = {
        ("Juinper and Co", "12, MILL RD, Dock, East", "https://x.example/r/other"): (
            2,
            "address",
        ),
        (
            "Chain Kitchn",
            "7, New Road, Park, West",
            "http://www.x.example/r/chain-2/#menu",
        ): (4, "page"),
        ("Renamed", "1 Oak St, Dock, East", "https://x.example/r/chain-1"): (
            3,
            "page_and_address",
        ),
        ("Juniper & Co.", "80, Far Road, Dock, East", None): (2, "district"),
        ("Chain Kitchen", "3, Oak Street, Dock, East", "https://x.example/r/chain-3"): (
            None,
            None,
        ),
        (
            "Neighbour Grill",
            "12, Mill Road, Dock, East",
            "https://x.example/r/neighbour",
        ): (None, None),
        ("Jo", "9, Bay Lane, Hill, East", "https://x.example/r/jo"): (None, None),
        (None, None, None): (None, None),
    }
    exact_match = (" chain kitchen", "elsewhere", "HTTPS://X.EXAMPLE/R/CHAIN-1")
    dimension_rows = [
        (id_, name, address, None, None, url, datetime(2024, id_, 1))
        for id_, name, address, url in stored_restaurants
    ]
    rows = [
        dict(zip(("name", "address", "url"), case))
        for case in [*cases, *cases, exact_match]
    ]
    links = link_lookup_misses(
        listings(spark, rows), make_df(spark, RESTAURANT.table.schema, dimension_rows)
    ).collect()
    assert {
        (row.name, row.address, row.url): (row.restaurant_id, row.evidence)
        for row in links
    } == cases
    assert [row.listings for row in links] == [2] * len(cases)


def test_fuzzy_linkage_matches_sample_restaurants_despite_typo_and_changed_url(
    spark, sample_data
):
    restaurants_df = DataFolder(spark, str(sample_data / "sf0.01")).read(
        RESTAURANT.table
    )
    # Synthetic corruption: drop the name's third character and reuse the url column for the ground-truth name.
    corrupted_df = restaurants_df.filter(
        (F.length("name") > 8) & (F.length("address") > 8)
    ).withColumns({"name": overlay("name", lit(""), 3, 1), "url": lower(trim("name"))})
    links_df = link_lookup_misses(corrupted_df, restaurants_df)
    is_correct_match = F.coalesce(
        levenshtein(lower(trim("matched_name")), "url") <= 2, lit(False)
    )
    assert links_df.agg(avg(is_correct_match.cast("int"))).first()[0] > 0.99
