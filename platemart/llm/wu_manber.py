"""Wu-Manber multi-pattern matching (Wu and Manber, 1994), with words as the alphabet.

A window slides over the text. Its suffix block determines how far it can shift without skipping a match, which is
usually almost the full window width, so most words are never hashed. When the shift is zero, the bucket for that
suffix gives a few candidate patterns, which are verified word by word.

Templated items can put thousands of patterns in one bucket, so each bucket is sorted by full-pattern hash and
binary-searched instead of scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platemart.llm.batches import lengths_to_offsets, concat_ranges
from platemart.llm.words import (
    ALPHANUMERIC_CLASSES,
    RangeHasher,
    Words,
    hashes_to_buckets,
    cut,
    mix64,
    to_utf8_buffer,
)

_BLOCK_WORDS = 2
# Each lane of this many words has its own window, and all windows advance in one vectorised step.
_LANE_WORDS = 128


class WindowIndex:
    """An index of every ``width``-word window in the given items. A shorter, non-empty item is a single window.

    Words are runs of letters and digits, and A-Z are lower-cased. Each window length has its own tables, so a short
    item does not reduce the shift distance for the others.
    """

    def __init__(self, items: pa.Array, width: int):
        words = Words.of(items, ALPHANUMERIC_CLASSES)
        encoded = words.spell(np.arange(len(words))).dictionary_encode()
        codes = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        vocab_hashes = np.zeros(len(self._vocabulary), np.uint64)
        vocab_hashes[codes] = words.hashes()

        self._tables = []
        lengths = np.minimum(words.counts, width)
        for length in np.unique(lengths[lengths > 0]):
            item_ids = np.flatnonzero(lengths == length)
            counts = words.counts[item_ids] - length + 1
            windows = codes[
                concat_ranges(words.offsets[item_ids], counts)[:, None]
                + np.arange(length)
            ]
            self._tables.append(
                _PatternTable(windows, np.repeat(item_ids, counts), vocab_hashes)
            )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words covered by a match, and the distinct matching ``(text, item)`` pairs."""
        text_ids = words.owners()
        is_hit = np.zeros(len(words), bool)
        matches = [np.zeros((0, 2), np.int64)]
        for table in self._tables:
            starts, pattern_ids = table.candidates(words)
            positions = starts[:, None] + np.arange(table.length)
            is_equal = (
                self._codes(words, positions) == table.patterns[pattern_ids]
            ).all(axis=1)
            is_match = is_equal & (text_ids[starts] == text_ids[positions[:, -1]])
            is_hit[positions[is_match]] = True
            matches.append(
                table.items_of(text_ids[starts[is_match]], pattern_ids[is_match])
            )
        return is_hit, np.unique(np.concatenate(matches), axis=0)

    def _codes(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return the vocabulary codes of the words at ``positions`` by exact byte match, or -1 for unknown words."""
        unique_positions = np.flatnonzero(np.bincount(positions.ravel()))
        codes = np.zeros(len(words), np.int32)
        if len(unique_positions):
            codes[unique_positions] = (
                pc.index_in(words.spell(unique_positions), self._vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
        return codes[positions]


class _PatternTable:
    """The shift table and hash buckets for the distinct windows of one length."""

    def __init__(
        self, windows: np.ndarray, item_ids: np.ndarray, vocab_hashes: np.ndarray
    ):
        self.patterns, window_pattern_ids = np.unique(
            windows, axis=0, return_inverse=True
        )
        pattern_items = np.unique(
            np.column_stack([window_pattern_ids.ravel(), item_ids]), axis=0
        )
        # Deduplicate the item lists, so the windows of a passage common to many items share one list.
        byte_offsets = (
            lengths_to_offsets(np.bincount(pattern_items[:, 0]))
            * pattern_items.itemsize
        )
        item_lists = cut(
            pattern_items[:, 1].tobytes(), byte_offsets, pa.large_binary()
        ).dictionary_encode()
        buffer, list_offsets = to_utf8_buffer(item_lists.dictionary)
        self._list_of_pattern = item_lists.indices.to_numpy()
        self._item_offsets = list_offsets // pattern_items.itemsize
        self._items = np.frombuffer(buffer, pattern_items.dtype)

        self.length = windows.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._bits = max(16, len(self.patterns).bit_length() + 5)
        max_shift = self.length - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))

        def hash_block_at(start: int, size: int = self._block) -> np.ndarray:
            return _block_hash(
                vocab_hashes[self.patterns[:, start + n]] for n in range(size)
            )

        for start in range(max_shift):
            self._shifts[hashes_to_buckets(hash_block_at(start), self._bits)] = (
                max_shift - 1 - start
            )
        keys = self._bucket_keys(
            hash_block_at(max_shift - 1), hash_block_at(0, self.length)
        )
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern id of each candidate match."""
        hasher = RangeHasher(words.data)

        def hash_block_at(starts: np.ndarray, size: int = self._block) -> np.ndarray:
            return _block_hash(
                hasher(words.starts[starts + n], words.ends[starts + n])
                for n in range(size)
            )

        suffix_offset = self.length - self._block
        limit = len(words) - self.length + 1
        windows = np.arange(0, limit, _LANE_WORDS)
        lane_ends = np.minimum(windows + _LANE_WORDS, limit)
        candidate_starts = [windows[:0]]
        while len(windows):
            shifts = self._shifts[
                hashes_to_buckets(hash_block_at(windows + suffix_offset), self._bits)
            ]
            candidate_starts.append(windows[shifts == 0])
            windows = windows + np.maximum(shifts, 1)
            windows, lane_ends = (
                windows[windows < lane_ends],
                lane_ends[windows < lane_ends],
            )

        starts = np.concatenate(candidate_starts)
        keys = self._bucket_keys(
            hash_block_at(starts + suffix_offset), hash_block_at(starts, self.length)
        )
        first = self._keys.searchsorted(keys)
        sizes = self._keys.searchsorted(keys, "right") - first
        return np.repeat(starts, sizes), self._by_key[concat_ranges(first, sizes)]

    def items_of(self, text_ids: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand ``(text, pattern)`` matches into ``(text, item)`` pairs for the items containing each pattern."""
        text_ids, list_ids = np.unique(
            np.column_stack([text_ids, self._list_of_pattern[pattern_ids]]), axis=0
        ).T
        first = self._item_offsets[list_ids]
        counts = self._item_offsets[list_ids + 1] - first
        return np.column_stack(
            [np.repeat(text_ids, counts), self._items[concat_ranges(first, counts)]]
        )

    @staticmethod
    def _bucket_keys(
        suffix_hashes: np.ndarray, pattern_hashes: np.ndarray
    ) -> np.ndarray:
        """Build sort keys that bucket patterns by suffix hash and order each bucket by full-pattern hash."""
        return (suffix_hashes << np.uint64(32)) | (pattern_hashes >> np.uint64(32))


def _block_hash(word_hashes: Iterator[np.ndarray]) -> np.ndarray:
    combined = next(word_hashes)
    for word_hash in word_hashes:
        combined = mix64(combined) + word_hash
    return combined
