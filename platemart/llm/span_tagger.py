"""Span tagging with a conditional random field (CRF) over word shape features in a context window."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platemart.llm.chain_crf import OUTSIDE, ChainCrf
from platemart.llm.words import RangeHasher, Words, byte_classes, translate_bytes

# A token is a run of letters and digits, or a run of punctuation.
_TOKEN_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")
_LOWER, _UPPER, _DIGIT, _CAPITALISED = 1, 2, 4, 8
_CHARACTER_FLAGS = bytes(
    (0, _LOWER, _UPPER, _DIGIT)[kind]
    for kind in byte_classes(rb"[a-z]", rb"[A-Z]", rb"[0-9]")
)
# A word's shape is the bitmask of its flags. A punctuation token's shape is its first character.
_N_SHAPES = 128
_LENGTH_CLASS = np.searchsorted([1, 2, 3, 4, 5, 6, 9, 12, 19], np.arange(21))
_N_LENGTHS = int(_LENGTH_CLASS.max()) + 1
# Gap types before a token: no whitespace, whitespace on the same line, or start of line.
_N_GAPS = 3
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
# Words seen at least this often in the training data get their own feature. Rarer words rely on shape alone.
_MIN_CUE_COUNT = 5

_BEYOND_TEXT, _FIRST_BY_GAP = 0, 1
_LENGTH_FEATURE_OFFSET = _FIRST_BY_GAP + _N_SHAPES * _N_GAPS
_CUE_FEATURE_OFFSET = _LENGTH_FEATURE_OFFSET + _N_SHAPES * _N_LENGTHS


class Span(NamedTuple):
    """A character range ``[start, end)`` labelled with the entity type ``kind``."""

    kind: str
    start: int
    end: int


class SpanTagger:
    """A CRF tagger trained on texts with annotated spans. A token belongs to the span in which it starts."""

    def __init__(
        self,
        texts: pa.Array,
        spans: Sequence[Sequence[Mapping]],
        steps: int = 50,
        decay: float = 0.3,
    ):
        self.kinds: list[str] = sorted(
            {span["kind"] for text_spans in spans for span in text_spans}
        )
        tokens = Words.of(texts, _TOKEN_CLASSES, lower=False)
        unique_hashes, counts = np.unique(_token_hashes(tokens), return_counts=True)
        self._cues = pa.array(unique_hashes[counts >= _MIN_CUE_COUNT])
        self._per_neighbour = _CUE_FEATURE_OFFSET + len(self._cues) + 1

        starts = tokens.code_point_offsets(tokens.owners(), tokens.starts)
        states = np.full(len(tokens), OUTSIDE)
        for first, stop, text_spans in zip(tokens.offsets, tokens.offsets[1:], spans):
            for span in text_spans:
                token_range = first + starts[first:stop].searchsorted(
                    [span["start"], span["end"]]
                )
                states[slice(*token_range)] = 1 + self.kinds.index(span["kind"])
        self._field = ChainCrf(
            len(_CONTEXT_OFFSETS) * self._per_neighbour, 1 + len(self.kinds)
        )
        self._field.fit(
            list(self._features(tokens)), states, tokens.offsets, steps, decay
        )

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each predicted span, in order."""
        tokens = Words.of(texts, _TOKEN_CLASSES, lower=False)
        states = self._field.decode(
            self._field.emissions(self._features(tokens)), tokens.offsets
        )
        is_boundary = np.diff(states, prepend=OUTSIDE, append=OUTSIDE) != 0
        is_boundary[tokens.offsets] = True
        firsts, lasts = (
            np.flatnonzero(mask & (states != OUTSIDE))
            for mask in (is_boundary[:-1], is_boundary[1:])
        )
        row_ids = tokens.offsets.searchsorted(firsts, "right") - 1
        starts = tokens.code_point_offsets(row_ids, tokens.starts[firsts])
        ends = tokens.code_point_offsets(row_ids, tokens.ends[lasts])
        for row_id, state, start, end in np.column_stack(
            [row_ids, states[firsts], starts, ends]
        ).tolist():
            yield row_id, Span(self.kinds[state - 1], start, end)

    def _features(self, tokens: Words) -> Iterator[np.ndarray]:
        """Yield three feature arrays per context offset: shape with gap type, shape with length, and cue word."""
        shapes = _token_shapes(tokens)
        length_classes = _LENGTH_CLASS[
            np.minimum(tokens.ends - tokens.starts, len(_LENGTH_CLASS) - 1)
        ]
        cue_ids = (
            pc.index_in(_token_hashes(tokens), self._cues)
            .fill_null(len(self._cues))
            .to_numpy()
        )
        token_features = (
            _FIRST_BY_GAP + shapes * _N_GAPS + _token_gaps(tokens),
            _LENGTH_FEATURE_OFFSET + shapes * _N_LENGTHS + length_classes,
            _CUE_FEATURE_OFFSET + cue_ids.astype(np.int64),
        )
        for context_index, offset in enumerate(_CONTEXT_OFFSETS):
            near_boundary = (
                tokens.offsets[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
            ).ravel()
            without_neighbour = near_boundary[
                (near_boundary >= 0) & (near_boundary < len(tokens))
            ]
            for features in token_features:
                shifted = np.roll(features, -offset)
                shifted[without_neighbour] = _BEYOND_TEXT
                shifted += context_index * self._per_neighbour
                yield shifted


def _token_hashes(tokens: Words) -> np.ndarray:
    return RangeHasher(tokens.data.lower())(tokens.starts, tokens.ends)


def _token_shapes(tokens: Words) -> np.ndarray:
    data = np.frombuffer(tokens.data + b" ", np.uint8)
    flags = translate_bytes(tokens.data, _CHARACTER_FLAGS)
    first = data[tokens.starts]
    second = data[tokens.starts + 1]
    # The two-byte check matches the UTF-8 encoding of the uppercase letters U+00C0 to U+00DE.
    is_capitalised = (flags[tokens.starts] == _UPPER) | (
        (first == 0xC3) & (second < 0x9F)
    )
    word_shapes = (
        np.bitwise_or.reduceat(flags, tokens.starts) + _CAPITALISED * is_capitalised
    )
    return np.where(
        np.frombuffer(_TOKEN_CLASSES, np.uint8)[first] == 1, word_shapes, first
    )


def _token_gaps(tokens: Words) -> np.ndarray:
    previous_bytes = np.frombuffer(tokens.data, np.uint8)[tokens.starts - 1]
    gaps = (previous_bytes <= ord(" ")).astype(np.int64) + (previous_bytes == ord("\n"))
    gaps[tokens.offsets[:-1][tokens.counts > 0]] = _N_GAPS - 1
    return gaps
