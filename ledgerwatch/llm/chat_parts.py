"""Typed chat message parts, and visitors that convert them to column expressions."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from ledgerwatch.llm.expressions import make_struct
from ledgerwatch.llm.words import null_to_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_TYPE = f"array<struct<{','.join(f'{name}:{dtype}' for name, dtype in PART_FIELDS.items())}>>"
ATTACHMENT_TYPES = ("image", "audio", "document")

_ENTITY_PREFIX = "&#"


def text_to_parts(text: Column | str) -> Column:
    """Wrap a plain-text message in a single-element parts array."""
    fields = {name: lit(None).cast(dtype) for name, dtype in PART_FIELDS.items()}
    return array(
        make_struct(**{**fields, "type": lit("text"), "text": null_to_empty(text)})
    )


class PartVisitor(ABC):
    """Maps each part type to a column expression. Null or unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has a `text` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has `uri`, `width` and `height` fields."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has `uri` and `seconds` fields."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has `uri` and `pages` fields."""


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """Defines a chat format's control tokens and renders each part as text or a placeholder.

    Attributes:
        reserved: Additional strings that a tokenizer would interpret as control tokens.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_end: str = "<|end|>"
    image_mark: str = "<|image|>"
    audio_mark: str = "<|audio|>"
    document_mark: str = "<|document|>"
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(re.match(r"[^&#;\d]", control) for control in self.controls()):
            raise ValueError(
                "A control string must not be empty or start like part of an escape"
            )

    def controls(self) -> list[str]:
        placeholders = [self.image_mark, self.audio_mark, self.document_mark]
        return [
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        """Replace the first character of each control string with its `&#<code>;` entity.

        A partial control string at the end of the text is also escaped, since the next part could
        complete it. All other text is unchanged.
        """
        controls = [_ENTITY_PREFIX, *self.controls()]
        for char in self._openers():
            suffixes = [control[1:] for control in controls if control[0] == char]
            truncated = {
                re.escape(suffix[:n]) + r"\z"
                for suffix in suffixes
                for n in range(len(suffix))
            }
            lookahead = "|".join([*map(re.escape, suffixes), *sorted(truncated)])
            text = regexp_replace(
                text, f"{re.escape(char)}(?={lookahead})", _to_char_entity(char)
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in reversed(self._openers()):
            text = replace(text, lit(_to_char_entity(char)), lit(char))
        return text

    def text(self, part: Column) -> Column:
        return self.escape(null_to_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return lit(self.image_mark)

    def audio(self, part: Column) -> Column:
        return lit(self.audio_mark)

    def document(self, part: Column) -> Column:
        return lit(self.document_mark)

    def _openers(self) -> list[str]:
        return [_ENTITY_PREFIX[0], *sorted({control[0] for control in self.controls()})]


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """Estimates the token count of a part. Attachments of unknown size get the minimum cost.

    Attributes:
        text_bytes: Estimated number of UTF-8 bytes per text token.
        tile_pixels, tile_tokens, image_tokens: An image costs `image_tokens`, plus `tile_tokens`
            for each full or partial square tile of side `tile_pixels`.
    """

    text_bytes: int = 4
    tile_pixels: int = 512
    tile_tokens: int = 170
    image_tokens: int = 85
    tokens_per_second: int = 25
    page_tokens: int = 256

    def text(self, part: Column) -> Column:
        return ceil(octet_length(null_to_empty(part["text"])) / self.text_bytes)

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_or_one(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self.image_tokens + self.tile_tokens * tiles_x * tiles_y

    def audio(self, part: Column) -> Column:
        return _ceil_or_one(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return self.page_tokens * _ceil_or_one(part["pages"])


def _to_char_entity(character: str) -> str:
    return f"{_ENTITY_PREFIX}{ord(character)};"


def _ceil_or_one(value: Column) -> Column:
    """Round up, falling back to 1 if the value is null, non-positive or implausibly large."""
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(1)
