"""Exact set similarity join for dense regions of the LSH forest: prefix filtering with positional filtering
(Xiao, Wang, Lin and Yu, WWW 2008), skipping pairs already known to be in the same group.

Shingles are sorted by ascending frequency. The overlap of two sets is bounded by the number of shingles each has
from their first common shingle onwards, stored as ``reach``. A set is added to a shingle's posting list only if that
bound can meet the similarity threshold. Documents that merely share a passage fall below the threshold before its
shingles come up, so they are never indexed.

Remaining candidates go through a bitmap filter on ``outline``, the parity of a set's shingle count in each of 512
hash buckets. Each differing bit implies a shingle that is in only one of the sets (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from platemart.operators.joins import skew_join, join_lookups
from platemart.sources.scratch import materialize, release

_BITMAP_WORDS = 8


def meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and summed size meet the Jaccard similarity threshold."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index ``(shingle, id, size, reach, outline, pivot)`` from ``(id, shingles)`` rows.

    Similar sets share at least one posting list. A list's ``pivot`` is the set with the smallest fraction of its
    shingles before that shingle. In a group of near-duplicates this is the one closest to the original, so comparing
    each set with its pivots finds most groups.
    """
    sized_sets = sets.withColumns(
        {"size": size("shingles").cast("bigint"), "version": F.hash("shingles")}
    )
    postings = sized_sets.select(
        "id", "version", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    prefix_postings = materialize(
        skew_join(postings, shared_shingles, ["shingle"])
        .groupBy("id", "version", "size")
        .agg(sorted_shingles.alias("ordered"), _bitmap_sketch().alias("outline"))
        .select(
            "id",
            "size",
            "outline",
            posexplode(_prefix_shingles(threshold)).alias("place", "shingle"),
        )
        .select(
            "shingle",
            "id",
            "size",
            (col("outline.n_shared") - col("place")).alias("reach"),
            "outline",
        )
    )
    pivot = F.min(struct(col("size") / col("reach"), "id"))["id"].alias("pivot")
    shingle_stats = materialize(
        prefix_postings.groupBy("shingle").agg(F.min("size").alias("smallest"), pivot)
    )
    can_match = meets_jaccard_threshold(
        col("reach"), col("size") + col("smallest"), threshold
    )
    index = materialize(
        skew_join(prefix_postings, shingle_stats, ["shingle"])
        .filter(can_match)
        .drop("smallest")
    )
    release(shared_shingles, prefix_postings, shingle_stats)
    return index


def find_remaining_candidates(
    index: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that could still merge two groups after the pivot comparisons.

    ``groups`` maps each already grouped id to its group. Only sets outside their pivot's group probe the index,
    so members of the same group are never paired.
    """
    group_lookups = [
        (groups.toDF(key, f"{key}_group"), [key]) for key in ("id", "pivot")
    ]
    with_groups = join_lookups(
        index.filter(col("id") != col("pivot")), group_lookups, "left"
    )
    group = coalesce("id_group", "id")
    outside_pivot_group = (group != coalesce("pivot_group", "pivot")).alias("outsider")
    set_columns = "id", "size", "reach", "outline"
    postings = materialize(
        with_groups.select(
            "shingle", *set_columns, group.alias("group"), outside_pivot_group
        )
    )
    probes = postings.filter("outsider").select(
        "shingle", struct(*set_columns, "group").alias("other")
    )
    max_overlap = least(
        "reach",
        "other.reach",
        _overlap_upper_bound(col("outline"), col("other.outline")),
    )
    can_match = meets_jaccard_threshold(
        max_overlap, col("size") + col("other.size"), threshold
    )
    candidates = skew_join(postings, probes, ["shingle"]).filter(
        (col("group") != col("other.group")) & can_match
    )
    return candidates.select(col("id").alias("a"), col("other.id").alias("b"))


def _prefix_shingles(threshold: Fraction) -> Column:
    """Return a set's prefix: the shingles at which enough of the set remains to reach the minimum overlap."""
    min_overlap = floor(col("size") * threshold.numerator / threshold.denominator)
    return F.slice(
        "ordered",
        1,
        greatest(col("outline.n_shared") - min_overlap + 1, lit(0)).cast("int"),
    )


def _bitmap_sketch() -> Column:
    """Aggregate the shingles that a set shares with any other set into a count and a parity bitmap."""
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        shiftrightunsigned("shingle", 58).cast("int"),
    )
    word = pmod("shingle", lit(_BITMAP_WORDS))
    parities = (
        bit_xor(when(word == n, bit).otherwise(0)).alias(f"bits{n}")
        for n in range(_BITMAP_WORDS)
    )
    return struct(count("*").alias("n_shared"), *parities)


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    hamming_distance = sum(
        bit_count(left[f"bits{n}"].bitwiseXOR(right[f"bits{n}"]))
        for n in range(_BITMAP_WORDS)
    )
    return shiftright(left["n_shared"] + right["n_shared"] - hamming_distance, 1)
