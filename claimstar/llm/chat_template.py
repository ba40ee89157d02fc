"""Typed parts of a chat turn, and the template that flattens them into training text.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. An attachment is rendered as a
placeholder such as ``<|image|>``, which a model's input layer expands into many tokens.

Every control token starts with ``<|``. Text is escaped by adding a backslash after any ``<`` that
is followed by zero or more backslashes and a ``|``. This prevents control token injection and is
fully reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Protocol
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_NEEDS_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn. Placeholders are left unchanged."""
    for role, content in _TURN.findall(formatted):
        yield unquote(role), unescape(content)


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...
    def visit_image(self, part: Image) -> None: ...
    def visit_audio(self, part: Audio) -> None: ...
    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_part(fields: Mapping[str, Any]) -> Part:
    """Parse a row into a part. An unknown ``type`` is a document if it has a ``uri``, else text."""
    part_type = fields.get("type")
    uri = fields.get("uri")
    if part_type == "image":
        return Image(uri, fields.get("width"), fields.get("height"))
    if part_type == "audio":
        return Audio(uri, fields.get("seconds"))
    if part_type == "document" or part_type != "text" and uri is not None:
        return Document(uri, fields.get("pages"))
    return Text(fields.get("text"))


@dataclass(frozen=True)
class Template:
    """Settings for which roles are trained on and how many tokens an attachment expands to.

    A missing, non-positive or non-finite dimension, duration or page count uses its default.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    default_image_side: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 256


def _positive_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < math.inf else default


class Flattener:
    """A visitor that renders turns into one string and records loss spans and attachment offsets.

    Offsets are zero-based, in code points, with exclusive ends. ``plain`` collects the text chunks
    to tokenize, and ``control_tokens`` counts the turn delimiters between them.
    """

    def __init__(self, template: Template) -> None:
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[int, str, str | None, int]] = []
        self.plain: list[str] = []
        self.control_tokens = 0
        self._template, self._trained = template, False
        self._written: list[str] = []
        self._pending: list[str] = []
        self._length = 0

    @property
    def formatted(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str | None, parts: Iterable[Part]) -> None:
        self._trained = role in self._template.trained_roles
        self._write(TURN_START)
        self._write_plain(quote(role or "", safe="") + "\n")
        for part in parts:
            part.accept(self)
        self._close_text()
        self._write(TURN_END)
        self._write_plain("\n")
        self.control_tokens += 2

    def visit_text(self, part: Text) -> None:
        self._pending.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        default_side = self._template.default_image_side
        patch_size = self._template.patch_pixels
        patch_counts = (
            math.ceil(_positive_or_default(n, default_side) / patch_size)
            for n in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(patch_counts))

    def visit_audio(self, part: Audio) -> None:
        seconds = _positive_or_default(part.seconds, self._template.default_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self._template.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _positive_or_default(part.pages, 1) * self._template.tokens_per_page,
        )

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self._close_text()
        self.attachments.append((self._length, part_type, uri, n_tokens))
        self._write(f"<|{part_type}|>")

    def _close_text(self) -> None:
        """Flush pending text, escaping adjacent parts together to catch split control tokens."""
        text, self._pending = escape("".join(self._pending)), []
        if text and self._trained:
            self.loss_spans.append((self._length, self._length + len(text)))
        self._write_plain(text)

    def _write_plain(self, text: str) -> None:
        self.plain.append(text)
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)
