"""Chat template for serialising turns of typed parts to a single string and parsing them back.

    [SYSTEM]Be brief.[/SYSTEM][INST]What is this? <|image|>[/INST]<s>A menu.</s>[ROLE]tool[SAYS]42[/ROLE]

Control strings in text are escaped so they cannot be parsed as markers: a backslash is inserted after the first
character, so ``</s>`` becomes ``<\\/s>``. Already escaped sequences get another backslash, making this reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from platemart.llm.chat_parts import Audio, Document, Image, Part, Text

# Control strings: turn delimiters for built-in roles, delimiters for custom roles, and attachment placeholders.
_TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_OF_ROLE = "[/ROLE]"
_PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

_ROLE_BY_OPENER = {opener: role for role, (opener, _) in _TURN_MARKERS.items()}
_CLOSERS = [*(closer for _, closer in _TURN_MARKERS.values()), _END_OF_ROLE]
CONTROL_STRINGS = (*_ROLE_BY_OPENER, _ROLE, _SAYS, *_CLOSERS, *_PLACEHOLDERS.values())


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


_CONTROL_LOOKAHEAD = (
    rf"(?=\\*(?:{_regex_alternation(control[1:] for control in CONTROL_STRINGS)}))"
)
_TO_ESCAPE = re.compile(rf"([\[<]){_CONTROL_LOOKAHEAD}")
_ESCAPED = re.compile(rf"([\[<])\\{_CONTROL_LOOKAHEAD}")
_TURN_PATTERN = re.compile(
    rf"(?:({_regex_alternation(_ROLE_BY_OPENER)})|{re.escape(_ROLE)}(.*?){re.escape(_SAYS)})(.*?)(?:{_regex_alternation(_CLOSERS)})",
    re.DOTALL,
)


@dataclass(frozen=True)
class ChatStyle:
    """Configuration for loss masking and the number of tokens each attachment placeholder expands to.

    Loss is computed on the text of ``loss_roles`` turns, plus their closing markers if ``loss_on_closers`` is set.
    Images use one token per patch, audio ``tokens_per_second`` and documents ``tokens_per_page``. A missing or
    invalid size defaults to one patch, second or page.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closers: bool = False
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn, leaving attachment placeholders in the text."""
    pos = 0
    while pos < len(formatted):
        match = _TURN_PATTERN.match(formatted, pos)
        if not match:
            raise ValueError(f"No turn begins at character {pos}.")
        opener, role, text = match.groups()
        yield _ROLE_BY_OPENER[opener] if opener else unescape(role), unescape(text)
        pos = match.end()


class ConversationFlattener:
    """Part visitor that renders turns to a single string. Writes text and placeholders in order, and records
    loss spans (as character offsets) and the attachment metadata for each placeholder.
    """

    def __init__(self, style: ChatStyle):
        self._style = style
        self._pieces: list[str] = []
        self._length = 0
        self._unwritten_text: list[str] = []
        self._bears_loss = False
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    @property
    def formatted(self) -> str:
        """The formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append a turn, wrapped in the markers for its role."""
        opener, closer = _TURN_MARKERS.get(role) or (
            _ROLE + escape(role) + _SAYS,
            _END_OF_ROLE,
        )
        self._bears_loss = role in self._style.loss_roles
        self._write(opener)
        for part in parts:
            part.accept(self)
        self._write_text()
        self._write(closer, self._bears_loss and self._style.loss_on_closers)

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string could span several parts.
        self._unwritten_text.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        n_cols, n_rows = (
            math.ceil(_size(dim) / self._style.patch_pixels)
            for dim in (part.width, part.height)
        )
        self._attach("image", part.uri, n_cols * n_rows)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_size(part.seconds) * self._style.tokens_per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _size(part.pages) * self._style.tokens_per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_text()
        self.attachments.append(
            {"kind": kind, "uri": uri, "start": self._length, "n_tokens": n_tokens}
        )
        self._write(_PLACEHOLDERS[kind])

    def _write_text(self) -> None:
        self._write(escape("".join(self._unwritten_text)), self._bears_loss)
        self._unwritten_text.clear()

    def _write(self, text: str, include_in_loss: bool = False) -> None:
        if text and include_in_loss:
            self.loss_spans.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self._pieces.append(text)
        self._length += len(text)


def _size(value: float | None) -> float:
    return value if value is not None and 0 < value < 2**31 else 1
