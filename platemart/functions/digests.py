"""Compact hashes that reduce shuffle size for values that are compared but never output.

Both hashes are wide enough that the collision risk is negligible across trillions of values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, sha2, when, xxhash64

_SHA256_HEX_LENGTH = 64


def fingerprint(text: Column) -> Column:
    """Return the SHA-256 hex digest, or the text itself if it is shorter than the digest."""
    return when(octet_length(text) < _SHA256_HEX_LENGTH, text).otherwise(
        sha2(text, 256)
    )


def hash_128(*columns: Column | str) -> list[Column]:
    """Return a 128-bit hash of the non-null values as two bigints, which Spark groups and sorts fastest."""
    return [xxhash64(lit(seed), *columns) for seed in range(2)]
