"""A compressed file format for token ids that supports random access.

The ids are split into fixed-size blocks. Each block is transposed into byte planes or bit planes, which hold the same
byte or bit of every id. High-order planes compress far better than low-order ones, so each plane is stored as a
separate Zstandard frame::

    planes       the frames of block 0 from the least significant plane up, then those of block 1, and so on
    chunk index  the start offset of each frame and the end offset of the last, as little-endian 64-bit integers
    documents    an Arrow stream with the id and token count of each document, in order
    footer       see _FOOTER
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

from platemart.llm.batches import lengths_to_offsets

_MAGIC = b"IDPLANE1"
# Chunk index offset, documents offset, id count, ids per block, bits per id, bits per plane, magic bytes.
_FOOTER = struct.Struct("<QQQIBB8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Layout of a block: ``block_ids`` ids below ``2 ** id_bits``, stored in 8-bit or 1-bit planes."""

    block_ids: int
    id_bits: int
    plane_bits: int

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "A plane has 1 or 8 bits of each id, and a block at least one id."
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a block of ids into planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reassemble a block of ``count`` ids from its planes."""
        ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes, strict=True):
            ids |= (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            ).astype("<u4") << shift
        return ids


class PlaneWriter:
    """Writes a file sequentially, buffering less than one block of ids between calls."""

    def __init__(self, file: pa.NativeFile, layout: PlaneLayout):
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.zeros(0, np.uint32)
        self._frame_sizes: list[int] = []
        self._documents: list[pa.RecordBatch] = []
        self.n_ids = self.n_documents = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their ids, token counts and concatenated token ids."""
        # Copy the document ids, since a slice would keep its whole batch in memory.
        self._documents.append(
            pa.record_batch({"id": pa.concat_arrays([doc_ids]), "n_tokens": lengths})
        )
        self.n_ids, self.n_documents = self.n_ids + len(
            token_ids
        ), self.n_documents + len(doc_ids)
        self._pending = np.concatenate([self._pending, token_ids.astype(np.uint32)])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the chunk index, document table and footer."""
        if len(self._pending):
            self._write_block()
        index = lengths_to_offsets(self._frame_sizes).astype("<u8")
        documents_sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents_sink, self._documents[0].schema) as stream:
            stream.write(pa.concat_batches(self._documents))
        layout, index_pos = self._layout, int(index[-1])
        sizes = self.n_ids, layout.block_ids, layout.id_bits, layout.plane_bits
        self._file.write(index.tobytes())
        self._file.write(documents_sink.getvalue())
        self._file.write(
            _FOOTER.pack(index_pos, index_pos + index.nbytes, *sizes, _MAGIC)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            self._frame_sizes.append(self._file.write(self._compressor.compress(plane)))


class PlaneReader:
    """Reads any range of ids, decompressing only the blocks that contain it. Raises on corrupt frames."""

    def __init__(self, file: pa.NativeFile):
        footer_pos = file.size() - _FOOTER.size
        if footer_pos < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_pos)
        ).endswith(_MAGIC):
            raise ValueError("This is no complete file of token ids.")
        index_pos, documents_pos, self.n_ids, *layout, _ = _FOOTER.unpack(footer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._index = np.frombuffer(
            file.read_at(documents_pos - index_pos, index_pos), "<u8"
        ).tolist()
        self.documents = pa.ipc.open_stream(
            file.read_at(footer_pos - documents_pos, documents_pos)
        ).read_next_batch()
        self._decompressor = zstandard.ZstdDecompressor()
        self._block = lru_cache(1)(self._read_block)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``."""
        block_size = self._layout.block_ids
        blocks = [
            self._block(i)
            for i in range(start // block_size, -(-min(stop, self.n_ids) // block_size))
        ]
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        n_planes = len(self._layout.shifts)
        block_size = self._layout.block_ids
        offsets = self._index[block_index * n_planes : (block_index + 1) * n_planes + 1]
        data = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
        frames = (
            data[start - offsets[0] : end - offsets[0]]
            for start, end in zip(offsets, offsets[1:])
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return self._layout.join(
            planes, min(block_size, self.n_ids - block_index * block_size)
        )
