"""Batch text encoding with a tokeniser from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from platemart.llm.segments import SegmentCache
from platemart.llm.words import byte_classes, translate_bytes, to_utf8_buffer

# The last class matches the UTF-8 lead bytes that can never start a whitespace character.
_BYTE_CLASSES = byte_classes(
    rb"[0-9A-Za-z]", rb"[!-~]", rb" ", rb"[\t\n\r]", rb"[\xC3-\xE0\xE4-\xF4]"
)
_ALPHANUMERIC, _PUNCTUATION, _SPACE, _BREAK, _VISIBLE_LEAD = range(1, 6)
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
# Byte-level models map each printable Latin-1 byte to itself, and the others to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


class TextEncoder:
    """Produces the same token ids as the library, without special tokens, truncation or padding. Special token
    strings in the input are encoded as ordinary text. Only the tokeniser definition is serialised to the executors.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        tokenizer = Tokenizer.from_buffer(definition)
        self.largest_id: int = max(tokenizer.get_vocab().values())
        self._splits_at_words = _splits_at_words(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty."""
        data, offsets = to_utf8_buffer(texts)
        return self._cache.encode(
            data,
            offsets,
            _find_word_boundaries(data) if self._splits_at_words else offsets,
        )

    @cached_property
    def _cache(self) -> SegmentCache:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        return SegmentCache(
            lambda segments: (
                self._ids_of(segment, tokenizer, model) for segment in segments
            )
        )

    def _ids_of(self, segment: str, tokenizer: Tokenizer, model: Model) -> list[int]:
        """Encode one segment. Plain words skip pre-tokenisation, which accounts for most of the library's cost."""
        if self._splits_at_words and _PLAIN_WORD_PATTERN.fullmatch(segment):
            return [
                token.id
                for token in model.tokenize(
                    charmap_decode(segment.encode(), None, _BYTE_SYMBOLS)[0]
                )
            ]
        return tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0].ids


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokeniser splits raw text with the standard byte-level regex and encodes each match separately."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_standard and only_special and tokenizer.normalizer is None


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return byte offsets where a byte-level regex match starts and splitting leaves the earlier matches unchanged."""
    class_ids = translate_bytes(data, _BYTE_CLASSES)
    is_space = class_ids == _SPACE
    is_break = class_ids == _BREAK
    ends_visible = (class_ids == _ALPHANUMERIC) | (class_ids == _PUNCTUATION)
    begins_visible = ends_visible | (class_ids == _VISIBLE_LEAD)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] |= is_space[:-1] & begins_visible[1:]
    is_boundary[1:] |= ends_visible[:-1] & (is_space[1:] | is_break[1:])
    is_boundary[1:] |= (class_ids[:-1] == _ALPHANUMERIC) & (
        class_ids[1:] == _PUNCTUATION
    )
    is_boundary[2:] |= ends_visible[:-2] & is_break[1:-1] & begins_visible[2:]
    return np.flatnonzero(is_boundary)
