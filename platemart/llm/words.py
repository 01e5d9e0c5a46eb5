"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from platemart.llm.batches import lengths_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of the first matching pattern, or 0 if none match."""
    indexed = list(enumerate(patterns, 1))
    return bytes(
        next((n for n, pattern in indexed if re.match(pattern, bytes([byte]))), 0)
        for byte in range(256)
    )


NON_WHITESPACE_CLASSES = byte_classes(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges ``[starts[i], ends[i])`` of ``data``.

    Text ``t`` spans bytes ``[text_offsets[t], text_offsets[t + 1])`` and words ``[offsets[t], offsets[t + 1])``.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes, *, lower: bool = True) -> Words:
        """Split texts into words: maximal runs of bytes in the same non-zero class. ``lower`` applies to A-Z only."""
        data, text_offsets = to_utf8_buffer(texts)
        class_ids = translate_bytes(data, class_table)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        return cls(
            data.lower() if lower else data,
            text_offsets,
            starts,
            ends,
            starts.searchsorted(text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return RangeHasher(self.data)(self.starts, self.ends)

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return cut(word_bytes.tobytes(), lengths_to_offsets(lengths), pa.large_binary())

    def code_point_offsets(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets relative to the start of the given texts."""
        continuations = np.flatnonzero(is_continuation_byte(self.data))
        starts = self.text_offsets[text_indices]
        return (
            byte_offsets
            - starts
            - (
                continuations.searchsorted(byte_offsets)
                - continuations.searchsorted(starts)
            )
        )


class RangeHasher:
    """Computes 64-bit hashes of byte ranges, eight bytes at a time. Equal bytes hash the same at any offset."""

    def __init__(self, data: bytes):
        self._eight_from = np.ndarray(
            len(data) + 1, "<u8", data + bytes(8), strides=(1,)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        hashes = mix64(self._read(starts, lengths)) + lengths.astype(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ranges] - 1) // 8
        indices = np.repeat(long_ranges, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = self._read(
            starts[indices] + offsets, lengths[indices] - offsets
        ) + mix64(offsets.astype(np.uint64))
        hashes[long_ranges] += np.add.reduceat(
            mix64(tail_blocks), lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index in ``[0, 2 ** bits)``."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``n`` texts and their ``n + 1`` offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def cut(
    data: bytes, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def translate_bytes(data: bytes, table: bytes) -> np.ndarray:
    """Map each byte through a lookup table."""
    return np.frombuffer(data.translate(table), np.uint8)


def is_continuation_byte(data: bytes) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return np.frombuffer(data, np.uint8) & 0xC0 == 0x80
