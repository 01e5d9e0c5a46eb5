"""Word shingle sets and their MinHash signatures (Broder, 1997)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from platemart.llm.batches import lengths_to_offsets, concat_ranges
from platemart.llm.words import NON_WHITESPACE_CLASSES, Words, mix64

_ORDER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Limits the size of the intermediate hash matrix for very long texts.
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words produces a
    single shingle containing all of them. Null texts and texts without words produce none.
    """
    words = Words.of(texts, NON_WHITESPACE_CLASSES)
    # Zero-pad each text so that shingles never cross into the next one.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        hashes = hashes * _ORDER_MULTIPLIER + padded[i : i + len(hashes)]
    hashes = mix64(hashes)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(hashes[start : start + size])
        for start, size in zip(offsets.tolist(), sizes.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` 16-bit MinHash values per set. The match rate of two rows estimates Jaccard similarity."""
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)
    min_hashes = np.full((len(sets), n_hashes), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(row, permuted.min(axis=1), out=row)
    return (min_hashes ^ (min_hashes >> np.uint32(16))).astype("<u2")


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
