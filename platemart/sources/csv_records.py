"""Find record boundaries in one split of a CSV file. Runs in each task of the staged file reader.

Fields are delimited by commas and records by LF or CRLF. A field that starts with a double quote may contain commas,
line breaks and doubled quotes. Empty lines are skipped.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# A malformed record can span the rest of the file, so it is emitted in chunks of at most this size.
CHUNK_BYTES = 2**20
# Longer records would not fit in a row. They are treated as malformed, which preserves their text in chunks.
MAX_RECORD_BYTES = 2**28
_BLOCK_BYTES = 2**20

# Possessive quantifiers prevent backtracking, so matching takes linear time for fields of any length.
_INSIDE_QUOTES = rb'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = rb"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_VALID_FIELD = rb'(?>"%b"|(?!")%b)' % (_INSIDE_QUOTES, _UNQUOTED)
_ANY_FIELD = rb'(?:"%b"?+)?+%b' % (_INSIDE_QUOTES, _UNQUOTED)
_RECORD_END = rb"\r?\n|\Z"
_REST_FROM_INSIDE_QUOTES = re.compile(
    rb'%b"?+%b(?:,%b)*+' % (_INSIDE_QUOTES, _UNQUOTED, _ANY_FIELD)
)


class RecordChunk(NamedTuple):
    """A valid record, or one chunk of a malformed record. ``chunk`` is the 1-based chunk index."""

    text: bytes
    malformed: bool
    chunk: int


class CsvSplit:
    """An iterable over the records whose first line starts in the byte range ``[start, stop)`` of a file.

    ``starts_inside`` means the split's first line continues a quoted field of a record from an earlier split.
    After iteration, ``ends_inside`` indicates whether the first line after this split continues a quoted field.
    """

    def __init__(
        self,
        file: BinaryIO,
        n_fields: int,
        start: int,
        stop: float,
        starts_inside: bool,
    ):
        valid_record = rb"%b(?:,%b){%d}+" % (_VALID_FIELD, _VALID_FIELD, n_fields - 1)
        any_record = rb"(%b)(?=%b)|%b(?:,%b)*+" % (
            valid_record,
            _RECORD_END,
            _ANY_FIELD,
            _ANY_FIELD,
        )
        self._sound = re.compile(valid_record)
        self._record = re.compile(rb"(?!%b)(?:%b)" % (_RECORD_END, any_record))
        self._file, self._stop, self._at = file, stop, 0
        if start:
            self._at = file.seek(start - 1) + len(file.readline())
        self.ends_inside = self._is_foreign = starts_inside
        # Buffer for a record that continues into the next block, and the number of its chunks already emitted.
        self._open, self._chunks = bytearray(), 0

    def __iter__(self) -> Iterator[RecordChunk]:
        in_quotes = self.ends_inside
        while self._at < self._stop and (
            block := self._next_block(min(_BLOCK_BYTES, self._stop - self._at))
        ):
            offset = 0
            if in_quotes:
                offset = yield from self._continue(block)
                in_quotes = offset == len(block)
            for match in self._record.finditer(block, offset):
                if match[1] and len(match[1]) <= MAX_RECORD_BYTES:
                    yield RecordChunk(match[1], False, 1)
                else:
                    self._open += match[0]
                    in_quotes = match.end() == len(block)
                    yield from () if in_quotes else self._close()
        self.ends_inside = in_quotes
        while (
            in_quotes
            and not self._is_foreign
            and (block := self._next_block(_BLOCK_BYTES))
        ):
            in_quotes = (yield from self._continue(block)) == len(block)
        yield from self._close()

    def _next_block(self, size: int) -> bytes:
        """Read ``size`` bytes, rounded up to a line boundary. A record that consumes the last newline is incomplete."""
        is_first_block = self._at == 0
        block = self._file.read(size - 1) + self._file.readline()
        self._at += len(block)
        return block.removeprefix(codecs.BOM_UTF8) if is_first_block else block

    def _continue(self, block: bytes) -> Iterator[RecordChunk]:
        """Continue parsing the incomplete record in ``block`` and return the number of bytes consumed."""
        end = _REST_FROM_INSIDE_QUOTES.match(block).end()
        if not self._is_foreign:
            self._open += block[:end]
        if end < len(block):
            yield from self._close()
        elif self._chunks or len(self._open) > MAX_RECORD_BYTES:
            yield from self._give_chunks(keep=CHUNK_BYTES)
        return end

    def _close(self) -> Iterator[RecordChunk]:
        if (
            not self._chunks
            and 0 < len(self._open) <= MAX_RECORD_BYTES
            and self._sound.fullmatch(self._open)
        ):
            yield RecordChunk(bytes(self._open), False, 1)
        else:
            yield from self._give_chunks(keep=0)
        self._open, self._chunks, self._is_foreign = bytearray(), 0, False

    def _give_chunks(self, keep: int) -> Iterator[RecordChunk]:
        while len(self._open) > keep:
            size = CHUNK_BYTES
            # Avoid splitting a multi-byte UTF-8 character across chunks.
            while (
                CHUNK_BYTES - 3 < size < len(self._open)
                and self._open[size] & 0xC0 == 0x80
            ):
                size -= 1
            self._chunks += 1
            yield RecordChunk(bytes(self._open[:size]), True, self._chunks)
            del self._open[:size]
