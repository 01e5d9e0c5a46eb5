"""A similarity self-join that finds strings one or two edits apart within a group, without comparing all pairs.

Two edits leave one of a string's three segments intact and near its original position (Li, Deng, Wang and Feng,
"Pass-Join", VLDB 2011). Each string is therefore indexed by its segments, and probes the index for the segments
of possible matches. Only the resulting candidate pairs are compared.

A segment such as ``kitchen`` can be shared by any number of strings. Removing the intact segment from a matching
pair preserves its edit distance, so oversized blocks are split recursively by the segments of the remainder
until every block is small. No pair is missed, regardless of string length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from platemart.operators.columns import union_all
from platemart.operators.joins import skew_join
from platemart.operators.sizing import materialize_for_broadcast
from platemart.sources.scratch import materialize, materialize_all

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1
_MAX_SMALL_BLOCK_SIZE = 32
_BLOCK_KEY = ("block", "group")


def find_close_pairs(df: DataFrame, group_column: str, text_column: str) -> DataFrame:
    """Return ``(group_column, text_a, text_b, distance)`` for distinct strings in a group that are 1 or 2 edits apart.

    An edit inserts, deletes or replaces one code point. ``text_a`` sorts before ``text_b``.
    """
    texts = materialize(
        df.select(group_column, text_column).toDF("group", "text").dropna().distinct()
    )
    multi_text_groups = materialize_for_broadcast(
        texts.groupBy("group").count().filter(col("count") > 1)
    )
    indexed, probes = _build_blocks(
        skew_join(texts, multi_text_groups, ["group"], "left_semi")
    )

    shorter = col("shorter")
    longer = col("longer")
    # Each block has few indexed strings, but the probe side can be arbitrarily skewed.
    return (
        skew_join(
            probes.toDF(*_BLOCK_KEY, "longer"),
            indexed.toDF(*_BLOCK_KEY, "shorter"),
            _BLOCK_KEY,
        )
        .filter((F.length(shorter) < F.length(longer)) | (shorter < longer))
        .select(
            col("group").alias(group_column),
            least(shorter, longer).alias("text_a"),
            greatest(shorter, longer).alias("text_b"),
            levenshtein(shorter, longer, MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )


def _build_blocks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``(block, group, text)`` rows for the index side and the probe side of the join."""
    initial = texts.withColumns({"block": xxhash64("group"), "rest": col("text")})
    indexed = initial.withColumn("surplus", lit(0))
    probes = initial.withColumn("surplus", explode(sequence(lit(0), lit(MAX_EDITS))))
    completed_levels = []
    while True:
        sides = _split_by_segment(indexed, shifted=False), _split_by_segment(
            probes, shifted=True
        )
        # With at most MAX_EDITS characters left, a block's strings are all within the threshold, so it needs no split.
        block_sizes = (
            sides[0].filter(F.length("rest") > MAX_EDITS).groupBy("block").count()
        )
        oversized_blocks = materialize(
            block_sizes.filter(col("count") > _MAX_SMALL_BLOCK_SIZE)
        )
        if oversized_blocks.isEmpty():
            break
        completed_levels.append(
            [
                skew_join(side, oversized_blocks, ["block"], "left_anti")
                for side in sides
            ]
        )
        to_split = [
            skew_join(side, oversized_blocks, ["block"], "left_semi").distinct()
            for side in sides
        ]
        indexed, probes = materialize_all(*to_split)
    indexed, probes = (
        union_all(levels).select("block", "group", "text")
        for levels in zip(*completed_levels, sides)
    )
    return indexed, probes


def _split_by_segment(entries: DataFrame, *, shifted: bool) -> DataFrame:
    """Emit one row per segment of ``rest``, assigned to that segment's block and with the segment removed.

    Segment boundaries are computed for a string that is ``surplus`` characters shorter. If ``shifted``, each segment
    is extracted at every offset that edits could have shifted it to.
    """
    # Some intact segment is preceded by no more edits than segments, and followed by no more edits than segments.
    segment_shifts = [
        (i, shift)
        for i in range(_SEGMENTS)
        for shift in (range(-i, i + 1) if shifted else [0])
    ]
    index = col("index")
    shift = col("shift")
    length = F.length("rest") - col("surplus")
    start, end = (
        (length * bound / _SEGMENTS).cast("int") + shift for bound in (index, index + 1)
    )
    exploded = entries.select(
        "*",
        inline(array(*(struct(*map(lit, p)) for p in segment_shifts))).alias(
            "index", "shift"
        ),
    )
    return (
        exploded.filter(
            (F.abs(col("surplus") - shift) <= MAX_EDITS - index)
            & (length >= 0)
            & (start >= 0)
        )
        .withColumns(
            {
                "block": xxhash64(
                    "block", length, index, substr("rest", start + 1, end - start)
                ),
                "rest": concat(left("rest", start), substr("rest", end + 1)),
            }
        )
        .select(entries.columns)
    )
