"""Typed content parts of a chat turn."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Protocol

PART_COLUMNS = "kind string, text string, uri string, width int, height int, seconds double, pages int"


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: Text) -> None: ...
    def visit_image(self, part: Image) -> None: ...
    def visit_audio(self, part: Audio) -> None: ...
    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    """Plain text content."""

    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration in seconds."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment that is passed to the model page by page."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES: dict[str, type[Part]] = {
    "text": Text,
    "image": Image,
    "audio": Audio,
    "document": Document,
}


def part_from(values: Mapping[str, object]) -> Part:
    """Build a part from a struct. An unknown kind defaults to ``Document`` if it has a URI, otherwise ``Text``."""
    part_type = _PART_TYPES.get(values.get("kind")) or (
        Document if values.get("uri") else Text
    )
    return part_type(*(values.get(field.name) for field in fields(part_type)))
