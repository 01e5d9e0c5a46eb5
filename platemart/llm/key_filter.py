"""Prefilter join inputs to avoid shuffling wide rows that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from platemart.operators.columns import unique_column_name
from platemart.operators.sizing import coalesce_if_tiny

# The bitmap is capped at 2 ** 20 64-bit words regardless of input size, so it is safe to broadcast.
_WORD_BITS = 20


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep all rows whose join key ``on`` appears in ``keys``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a bitmap (a single-hash Bloom filter). The false positive rate is about 1/7 at ten
    million keys and grows with the key count, so an exact join must follow.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_idx = shiftrightunsigned(xxhash64(on), 64 - _WORD_BITS)
    bit_idx = xxhash64(on).bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bitmap = (
        coalesce_if_tiny(keys.select(on))
        .groupBy(word_idx.alias(word_col))
        .agg(bit_or(mask).alias(bits_col))
    )
    return df.join(
        broadcast(bitmap),
        (word_idx == col(word_col)) & (getbit(bits_col, bit_idx) == 1),
        "left_semi",
    )
