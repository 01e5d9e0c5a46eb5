"""Batch SentencePiece tokenization. The library loads the model and normalizes text; segmentation is done here."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from platemart.llm.batches import to_list_array, lengths_to_offsets
from platemart.llm.segments import SegmentCache
from platemart.llm.streaming_viterbi import MergeSegmenter, Segmenter, UnigramSegmenter
from platemart.llm.words import is_continuation_byte, to_utf8_buffer

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE = _MODEL_TYPE = _ADD_DUMMY_PREFIX = 3
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_SEGMENTERS = {1: UnigramSegmenter, 2: MergeSegmenter}
_PAIR_BITS = 21


class PieceModel:
    """A SentencePiece tokenizer, initialized lazily so that only the serialized model is sent to the executors."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        model = _parse_protobuf_fields(serialized)
        self._types = [
            _read_numeric_field([piece], _PIECE_TYPE) for piece in model[_PIECES]
        ]
        self._model_type = _read_numeric_field(model.get(_TRAINER_SPEC), _MODEL_TYPE)
        self._adds_space = _read_numeric_field(
            model.get(_NORMALIZER_SPEC), _ADD_DUMMY_PREFIX
        )
        if self._model_type not in _SEGMENTERS or {_USER_DEFINED, _UNUSED} & set(
            self._types
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A null text yields an empty list."""
        normalized = [
            self._library.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        data, text_offsets = to_utf8_buffer(pa.array(normalized, pa.large_string()))
        # If no piece contains a pair of adjacent characters, every segmentation breaks there, so it is safe to split.
        is_boundary = ~self._pairs_in_pieces[_pair_slots("".join(normalized))]
        split_offsets = np.flatnonzero(~is_continuation_byte(data))[1:][is_boundary]
        ids, offsets = self._cache.encode(data, text_offsets, split_offsets)
        return (
            to_list_array(offsets, ids)
            if self._byte_ids
            else self._with_unknowns_merged(ids, offsets)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. A null list yields an empty string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self._types)), self._library.unk_id(), ids
        )
        data, token_offsets = to_utf8_buffer(self._surfaces.take(ids))
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        dummy_prefix = b" " if self._adds_space else b""
        return [
            data[start:end].removeprefix(dummy_prefix).decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            self._library.id_to_piece(piece_id): piece_id
            for piece_id, piece_type in enumerate(self._types)
            if piece_type == _NORMAL
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        return (
            [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
            if _BYTE in self._types
            else []
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return _SEGMENTERS[self._model_type](
            {
                piece: self._library.get_score(piece_id)
                for piece, piece_id in self._ids.items()
            }
        )

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(lambda segments: map(self._encode_segment, segments))

    @cached_property
    def _pairs_in_pieces(self) -> np.ndarray:
        """A hashed bitmap of the character bigrams within pieces. A hash collision only skips a possible split."""
        bitmap = np.zeros(2**_PAIR_BITS, bool)
        piece_ends = np.cumsum([len(piece) for piece in self._ids])[:-1]
        bitmap[np.delete(_pair_slots("".join(self._ids)), piece_ends - 1)] = True
        return bitmap

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * len(self._types)
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(_SPACE, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())

    def _encode_segment(self, segment: str) -> list[int]:
        ids, vocab = [], self._ids
        for piece in self._segmenter.pieces(segment):
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._library.unk_id())
        return ids

    def _with_unknowns_merged(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown tokens within each text into one, for models without byte fallback."""
        is_unknown = np.append(ids == self._library.unk_id(), False)
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets] = True
        return to_list_array(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )


def _pair_slots(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) & np.uint32(
        2**_PAIR_BITS - 1
    )


def _read_numeric_field(messages: list[bytes] | None, field_number: int) -> int:
    """Read a numeric field from a nested message. All fields read by this module default to 1."""
    return _parse_protobuf_fields(b"".join(messages or [])).get(field_number, [1])[-1]


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, otherwise bytes."""
    fields: dict[int, list] = {}
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + length], offset + length
        fields.setdefault(field_number, []).append(value)
    return fields
