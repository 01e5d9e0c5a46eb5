"""Regex detection of fixed-format personal data: email and IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from platemart.llm.span_tagger import Span

# A match counts only if its capture group matched. This lets the first two patterns consume a non-matching run once
# instead of retrying from each of its characters, which gives the same matches in linear time.
# A repeated group at the end of a pattern is possessive, so it stores no backtracking state.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"([0-9](?:[\x20-]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)
# Matches never span lines, so lines without any of these characters can be skipped.
_PREFILTER_CHARS = "@0123456789"


def pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass :func:`is_plausible`. Different kinds may overlap."""
    if not _may_match(text):
        return
    line_offset = 0
    for line in text.split("\n"):
        if _may_match(line):
            for kind, pattern in _PATTERNS.items():
                matches = (
                    match
                    for match in pattern.finditer(line)
                    if match[1] and is_plausible(kind, match[0])
                )
                yield from (
                    Span(kind, line_offset + match.start(), line_offset + match.end())
                    for match in matches
                )
        line_offset += len(line) + 1


def is_plausible(kind: str, value: str) -> bool:
    """Validate a value for its kind. IP octets must not exceed 255, and names must not repeat a word. Cards need
    14 to 19 digits and a valid Luhn checksum, phone numbers 10 to 15 digits, identity numbers at least 9, and street
    addresses at least one. Other kinds always pass.
    """
    if kind == "name":
        return len(set(value.split())) == len(value.split())
    if kind == "ip":
        return all(
            len(octet) <= 3 and int(octet) <= 255
            for octet in re.findall("[1-9][0-9]*", value)
        )
    n_digits = sum(map(value.count, string.digits))
    if kind == "card":
        return 14 <= n_digits <= 19 and _passes_luhn(value)
    if kind == "phone":
        return 10 <= n_digits <= 15
    return n_digits >= {"id_number": 9, "address": 1}.get(kind, 0)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _may_match(text: str) -> bool:
    return any(character in text for character in _PREFILTER_CHARS)
