"""Chat template for rendering a turn's typed parts as text and parsing that text back."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

Part = Mapping[str, Any]

# Control tokens. Each starts with "<" or "[" and contains neither character anywhere else.
CONVERSATION_START = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
DEFAULT_PLACEHOLDER = "[FILE]"
LOSS_ROLE = "assistant"


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


_ROLE_BY_START_TOKEN = {
    start_token: role for role, (start_token, _) in TURN_DELIMITERS.items()
}
_END_TOKENS = [*(end_token for _, end_token in TURN_DELIMITERS.values()), TURN_END]
_CONTROL_TOKENS = [
    CONVERSATION_START,
    *_ROLE_BY_START_TOKEN,
    *_END_TOKENS,
    ROLE_START,
    ROLE_END,
]
_CONTROL_TOKENS += [*PLACEHOLDERS.values(), DEFAULT_PLACEHOLDER]
_CHAR_REFERENCE_PATTERN = re.compile("&#(38|60|91);")
_ESCAPE_PATTERN = re.compile(
    f"(?={_regex_alternation(_CONTROL_TOKENS)}|{_CHAR_REFERENCE_PATTERN.pattern})."
)
_TURN_PATTERN = re.compile(
    f"(?:({_regex_alternation(_ROLE_BY_START_TOKEN)})|{re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)})"
    f"(.*?)(?:{_regex_alternation(_END_TOKENS)})",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Escape the first character of each control token or existing escape sequence as `&#N;`."""
    return _ESCAPE_PATTERN.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Settings for how many tokens a placeholder expands to. An unknown size counts as one unit."""

    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 512


@dataclass
class TranscriptBuilder:
    """Visits the parts of each turn in order, building text, loss spans and attachments.

    Positions are code point offsets into the formatted text.
    """

    expansion: PlaceholderExpansion
    pieces: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[tuple[str | None, str | None, int, int]] = field(
        default_factory=list
    )
    length: int = 0
    n_turns: int = 0

    def write(self, text: str) -> None:
        """Append text without escaping it."""
        self.pieces.append(text)
        self.length += len(text)

    def add_turn(self, role: str, parts: Iterable[Part | None]) -> None:
        """Append a turn. Adjacent texts are escaped together, as a control token may span them."""
        fallback_delimiters = (f"{ROLE_START}{escape(role)}{ROLE_END}", TURN_END)
        start_token, end_token = TURN_DELIMITERS.get(role, fallback_delimiters)
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self.write(start_token)
        for part_type, group in groupby(
            filter(None, parts), lambda part: part.get("type") or "text"
        ):
            if part_type == "text":
                self.visit_text("".join(part.get("text") or "" for part in group), role)
            else:
                for part in group:
                    visitors.get(part_type, self.visit_other)(part)
        self.write(end_token)
        self.n_turns += 1

    def visit_text(self, text: str, role: str) -> None:
        """Append escaped text, recording a loss span if it is non-empty and from `LOSS_ROLE`."""
        start = self.length
        self.write(escape(text))
        if text and role == LOSS_ROLE:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: Part) -> None:
        """Attach an image, counting one token per full or partial patch."""
        patch_size = self.expansion.image_patch_pixels
        self._attach(
            part,
            _count_units(part.get("width"), patch_size)
            * _count_units(part.get("height"), patch_size),
        )

    def visit_audio(self, part: Part) -> None:
        """Attach audio, counting a fixed number of tokens per second."""
        seconds = part.get("seconds") or 0
        self._attach(
            part, _count_units(seconds * self.expansion.audio_tokens_per_second)
        )

    def visit_document(self, part: Part) -> None:
        """Attach a document, counting a fixed number of tokens per page."""
        self._attach(
            part,
            _count_units(part.get("pages")) * self.expansion.document_tokens_per_page,
        )

    def visit_other(self, part: Part) -> None:
        """Attach a part of unknown type as one token, preserving its position and URI."""
        self._attach(part, 1)

    def _attach(self, part: Part, n_tokens: int) -> None:
        self.attachments.append((part["type"], part.get("uri"), self.length, n_tokens))
        self.write(PLACEHOLDERS.get(part["type"], DEFAULT_PLACEHOLDER))


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Attachments appear as their placeholders."""
    for match in _TURN_PATTERN.finditer(transcript):
        start_token, role, text = match.groups()
        yield (
            _ROLE_BY_START_TOKEN[start_token] if start_token else unescape(role)
        ), unescape(text)


def extract_loss_text(transcript: str, loss_spans: Iterable[Mapping[str, int]]) -> str:
    """Return the concatenated, unescaped text of all loss spans."""
    return "".join(
        unescape(transcript[span["start"] : span["stop"]]) for span in loss_spans
    )


def _count_units(size: float | None, unit: int = 1) -> int:
    return math.ceil(size / unit) if size and 0 < size < math.inf else 1
