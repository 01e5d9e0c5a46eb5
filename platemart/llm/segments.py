"""Shared tokeniser utilities: vocabulary loading and a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa

from platemart.llm.words import cut, to_utf8_buffer

_ID_BYTES = 4
# Python's memory overhead for one dict entry, one str and one bytes object, excluding their contents.
_ENTRY_BYTES = 130


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the tokeniser file at ``path``, or ``default_name`` in ``$TOKENIZER_DIR`` if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a tokeniser, or set TOKENIZER_DIR to a folder with {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class SegmentCache:
    """Encodes texts split at boundaries that no token can cross, caching the token ids of each segment.

    Most segments are previously seen words. The cache is cleared whenever it exceeds ``max_bytes``, which affects
    performance but never the output.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = 96 * 2**20,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(
        self, data: bytes, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated texts split at the given byte offsets. Return the ids and each text's offset in them."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = cut(data, boundaries).dictionary_encode()
        encoded_dictionary = self._packed_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, offsets = to_utf8_buffer(encoded_dictionary.take(segments.indices))
        return (
            np.frombuffer(packed, "<i4"),
            offsets[boundaries.searchsorted(text_offsets)] // _ID_BYTES,
        )

    def _packed_ids(self, segments: list[str]) -> pa.Array:
        if self._size > self._max_bytes:
            self._known, self._size = {}, 0
        packed = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([segments[i] for i in cache_misses]), strict=True
        ):
            self._known[segments[i]] = packed[i] = pack(f"<{len(ids)}i", *ids)
            self._size += _ENTRY_BYTES + len(segments[i]) + _ID_BYTES * len(ids)
        return pa.array(packed, pa.large_binary())
