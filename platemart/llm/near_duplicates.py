"""Near-duplicate document detection using MinHash and an LSH forest.

1. Compute a fingerprint and a MinHash signature of each text's shingle set in one pass.
2. Deduplicate documents with identical sets, regardless of the number of copies.
3. Generate candidate pairs with the forest. In crowded regions, an exact prefix search adds pairs it could miss.
4. Verify candidates against their full shingle sets, which are built only for those documents.
5. Group documents by the connected components of the verified pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    size,
    when,
    xxhash64,
)

from platemart.llm.batches import to_list_array, lengths_to_offsets, with_arrow_columns
from platemart.llm.key_filter import prefilter_by_keys
from platemart.llm.lsh_forest import ROOT_DEPTH, find_lsh_candidates
from platemart.llm.prefix_search import (
    meets_jaccard_threshold,
    build_prefix_index,
    find_remaining_candidates,
)
from platemart.llm.shingles import shingle_sets, minhash_signatures
from platemart.llm.tables import read_table
from platemart.operators.columns import unique_column_name
from platemart.operators.components import connected_components
from platemart.operators.joins import skew_join, join_lookups
from platemart.operators.sizing import repartition_if_small, coalesce_if_tiny
from platemart.session import default_settings
from platemart.sources.scratch import materialize, release

# Every step materializes its result, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity``. The forest misses a pair of similarity s with probability ``(1 - s ** 4) ** trees``: by default
    one in twenty million at 0.8, so add trees for a lower threshold. ``leaf_size`` and ``closest`` only shift work
    between the forest and the exact search.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    trees: int = 32
    leaf_size: int = 8
    closest: int = 3

    @property
    def fraction(self) -> Fraction:
        """The similarity threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.similarity).limit_denominator(10_000)


def find_near_duplicates(
    documents: DataFrame,
    nearness: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a near-duplicate group. Returns only the id, ``n_shingles``, ``component_id`` (the minimum
    id in the connected component) and ``kept`` (true if that is the row's own id).

    Shingles are computed over the full text by :func:`shingle_sets`. A text that is null or has no words never matches.
    Nor does a row with a null id, which is kept with a null ``component_id``. Duplicate rows yield duplicate results.
    Different texts that share an id may cause their groups to merge.
    """
    texts = documents.select(col(id).alias("id"), col(text).alias("text"))
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = materialize(_with_sketches(repartition_if_small(texts), nearness))
        distinct_sketches = materialize(
            sketches.filter(isnotnull("fingerprint"))
            .groupBy("fingerprint")
            .agg(F.min("id").alias("id"), first("signature").alias("signature"))
        )
        min_ids = _min_id_per_group(
            _find_components(texts, distinct_sketches, nearness)
        )
        fingerprint_groups = distinct_sketches.join(min_ids, "id", "left").select(
            "fingerprint", coalesce("least", "id").alias("least")
        )
        groups = materialize(fingerprint_groups)
        release(distinct_sketches)
    labelled = skew_join(sketches.drop("signature"), groups, ["fingerprint"], "left")
    component_id = coalesce("least", "id")
    is_canonical = col("id").eqNullSafe(component_id)
    return labelled.select(
        col("id").alias(id),
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    nearness: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`find_near_duplicates` group, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    canonical_id_col = unique_column_name(documents, "keeper")
    content_hash_col = unique_column_name(documents, "content")
    groups = find_near_duplicates(documents, nearness, id=id, text=text)
    canonical_ids = materialize(
        groups.filter("kept").select(col(id).alias(canonical_id_col))
    )
    canonical_documents = documents.join(
        canonical_ids.hint("shuffle_hash"),
        col(id) == col(canonical_id_col),
        "left_semi",
    )
    with_id, without_id = (
        df.withColumn(content_hash_col, xxhash64(text))
        .dropDuplicates([id, content_hash_col])
        .drop(content_hash_col)
        for df in (canonical_documents, documents.filter(isnull(id)))
    )
    return with_id.union(without_id)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateConfig(shingle_words=4)
    )


def _with_sketches(texts: DataFrame, nearness: NearDuplicateConfig) -> DataFrame:
    """Replace the text with its sketch columns. Rows with a null id or no shingles get a null fingerprint."""
    schema = "n_shingles bigint, fingerprint binary, signature array<bigint>"
    sketches = with_arrow_columns(
        texts, partial(_compute_sketches, nearness=nearness), schema, "text"
    ).drop("text")
    is_matchable = isnotnull("id") & (col("n_shingles") > 0)
    return sketches.withColumn("fingerprint", when(is_matchable, col("fingerprint")))


def _compute_sketches(texts: pa.Array, nearness: NearDuplicateConfig) -> tuple:
    sets = shingle_sets(texts, nearness.shingle_words)
    roots = minhash_signatures(sets, nearness.trees * ROOT_DEPTH).view("<i8")
    return (
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        to_list_array(np.arange(len(sets) + 1) * nearness.trees, roots.ravel()),
    )


def _shingle_lists(texts: pa.Array, width: int) -> tuple:
    sets = shingle_sets(texts, width)
    return (
        to_list_array(
            lengths_to_offsets([len(shingles) for shingles in sets]),
            np.concatenate(sets).view(np.int64),
        ),
    )


def _find_components(
    texts: DataFrame, distinct_sketches: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Return ``(node, component)`` for each distinct shingle set that has a near duplicate."""
    similarity = nearness.fraction
    candidates = materialize(
        find_lsh_candidates(distinct_sketches, nearness.leaf_size, nearness.closest)
    )
    candidate_texts = (
        prefilter_by_keys(texts, candidates, "id")
        .join(candidates.select("id", "crowded"), "id")
        .distinct()
    )
    compute_shingles = partial(_shingle_lists, width=nearness.shingle_words)
    sets = materialize(
        with_arrow_columns(
            candidate_texts, compute_shingles, "shingles array<bigint>", "text"
        ).drop("text")
    )
    prefix_index = build_prefix_index(sets.filter("crowded"), similarity)

    pairs = candidates.select("id", explode("partners")).union(
        prefix_index.select("id", "pivot")
    )
    edges = _verify_pairs(pairs, sets, similarity)
    components = connected_components(edges)
    extra_edges = _verify_pairs(
        find_remaining_candidates(prefix_index, components, similarity),
        sets,
        similarity,
    )
    if not extra_edges.isEmpty():
        components = connected_components(components.union(extra_edges))
    release(candidates, sets, prefix_index, edges, extra_edges)
    return components


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the distinct pairs whose full shingle sets meet the Jaccard similarity threshold."""
    non_self_pairs = pairs.toDF("a", "b").filter(col("a") != col("b"))
    pairs = materialize(
        non_self_pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    if pairs.isEmpty():
        return pairs
    shingles_by_id = sets.select("id", "shingles")
    lookups = [
        (
            prefilter_by_keys(shingles_by_id.toDF(side, f"set_{side}"), pairs, side),
            [side],
        )
        for side in "ab"
    ]
    intersection_size = size(array_intersect("set_a", "set_b")).cast("bigint")
    is_match = meets_jaccard_threshold(
        intersection_size, size("set_a").cast("bigint") + size("set_b"), similarity
    )
    # Disable broadcast: near-duplicate sets compress so well that their size on disk understates their size in memory.
    edges = materialize(
        join_lookups(pairs, lookups, "inner", may_broadcast=False)
        .filter(is_match)
        .select("a", "b")
    )
    release(pairs)
    return edges


def _min_id_per_group(components: DataFrame) -> DataFrame:
    """Return ``(id, least)``, mapping each node to the minimum id in its component."""
    min_ids = (
        coalesce_if_tiny(components)
        .groupBy("component")
        .agg(F.min("node").alias("least"))
    )
    return skew_join(components, min_ids, ["component"]).select(
        col("node").alias("id"), "least"
    )
