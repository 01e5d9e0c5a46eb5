"""Feature extraction for the quality classifier: hashed words, structural text statistics and hashed metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from platemart.llm.batches import segment_sums
from platemart.llm.factorisation_machine import SparseRows
from platemart.llm.words import (
    NON_WHITESPACE_CLASSES,
    Words,
    hashes_to_buckets,
    byte_classes,
    mix64,
    translate_bytes,
)

_WORD_BITS, _METADATA_BITS = 18, 14
# Uppercase letters, digits, sentence terminators, clause separators, other ASCII punctuation and UTF-8 lead bytes.
_CHARACTER_PATTERNS = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.?]",
    rb"[,;:]",
    rb"[!-`{-~]",
    rb"[\xC0-\xFF]",
)
_CHARACTER_CLASSES = byte_classes(*_CHARACTER_PATTERNS)
_NON_NEWLINE_CLASSES = byte_classes(rb"[^\n]")
_N_STATISTICS = len(_CHARACTER_PATTERNS) + 6
# Each statistic is interpolated between its two nearest knots, one feature each, so its effect can be non-linear.
_N_KNOTS = 17

_METADATA_OFFSET = 2**_WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + 2**_METADATA_BITS
N_FEATURES = _STATISTICS_OFFSET + _N_STATISTICS * _N_KNOTS

# Sparse matrix entries in coordinate (COO) format: row (text) indices, feature indices and values.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def extract_quality_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build one sparse feature row from each full text. ``metadata`` holds a 64-bit hash per metadata value."""
    words = Words.of(texts, NON_WHITESPACE_CLASSES)
    row_ids, buckets, counts = _count_buckets(
        words.owners(), hashes_to_buckets(words.hashes(), _WORD_BITS), _WORD_BITS
    )
    term_freqs = counts / words.counts[row_ids]
    statistics = _compute_text_statistics(texts, words, row_ids, term_freqs)
    groups = (
        (row_ids, buckets, np.sqrt(term_freqs)),
        _metadata_entries(metadata),
        _statistic_entries(statistics),
    )
    row_ids, features, values = (np.concatenate(column) for column in zip(*groups))
    order = np.argsort(row_ids, kind="stable")
    offsets = row_ids[order].searchsorted(np.arange(len(texts) + 1))
    return SparseRows(
        offsets, features[order].astype(np.int32), values[order].astype(np.float32)
    )


def _count_buckets(
    row_ids: np.ndarray, buckets: np.ndarray, bits: int
) -> SparseEntries:
    keys, counts = np.unique(row_ids << bits | buckets, return_counts=True)
    return keys >> bits, keys & (2**bits - 1), counts


def _compute_text_statistics(
    texts: pa.Array, words: Words, row_ids: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text, scaled to lie mostly between 0 and 1."""
    lines = Words.of(texts, _NON_NEWLINE_CLASSES, lower=False)
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1)
        for n in (np.diff(words.text_offsets), words.counts, lines.counts)
    )
    char_classes = translate_bytes(lines.data, _CHARACTER_CLASSES)
    char_class_ratios = [
        np.diff(
            np.flatnonzero(char_classes == char_class).searchsorted(words.text_offsets)
        )
        / n_bytes
        for char_class in range(1, len(_CHARACTER_PATTERNS) + 1)
    ]
    line_row_ids = lines.owners()
    _, first_indices = np.unique(
        lines.hashes() + mix64(line_row_ids.astype(np.uint64)), return_index=True
    )
    n_duplicate_lines = lines.counts - np.bincount(
        line_row_ids[first_indices], minlength=len(texts)
    )
    return np.column_stack(
        [
            *np.sqrt(char_class_ratios),
            np.log2(1 + words.counts) / 16,
            np.log2(1 + words.counts / n_lines) / 12,
            segment_sums(words.ends - words.starts, words.offsets) / n_words / 16,
            n_duplicate_lines / n_lines,
            np.bincount(row_ids, minlength=len(texts)) / n_words,
            np.sqrt(np.bincount(row_ids, term_freqs**2, len(texts))),
        ]
    )


def _metadata_entries(metadata: pa.ListArray) -> SparseEntries:
    buckets = hashes_to_buckets(
        metadata.flatten().to_numpy().view(np.uint64), _METADATA_BITS
    )
    row_ids, buckets, counts = _count_buckets(
        metadata.value_parent_indices().to_numpy(), buckets, _METADATA_BITS
    )
    return row_ids, _METADATA_OFFSET + buckets, counts


def _statistic_entries(statistics: np.ndarray) -> SparseEntries:
    scaled = np.clip(statistics, 0, 1) * (_N_KNOTS - 1)
    lower = np.minimum(scaled.astype(np.int64), _N_KNOTS - 2)
    features = _STATISTICS_OFFSET + np.arange(_N_STATISTICS) * _N_KNOTS + lower
    row_ids = np.repeat(np.arange(len(statistics)), 2 * _N_STATISTICS)
    return (
        row_ids,
        np.hstack([features, features + 1]).ravel(),
        np.hstack([lower + 1 - scaled, scaled - lower]).ravel(),
    )
