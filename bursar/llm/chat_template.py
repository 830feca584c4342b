"""Chat template rendering and parsing, with escaping to ensure a lossless round trip.

    conversation := turn*
    turn         := opening(role) content closing(role)
                  | name_opening content name_closing content other_closing
    content      := any text without a marker, in which "&#N;" encodes an escapable character

The second form of a turn is the fallback for roles that have no dedicated markers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point offsets of its escaped content."""

    role: str
    text: str
    start: int
    end: int


class MalformedChatError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class ChatTemplate:
    """Renders and parses conversation turns delimited by role markers.

    ``roles`` maps each role to its opening and closing markers, and ``other`` holds the three fallback
    markers for any other role. ``reserved`` lists additional special tokens that must never appear
    unescaped in content.
    """

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: tuple[str, ...] = (),
    ) -> None:
        self._roles = dict(roles)
        self._other = other
        self._role_opened_by = {opening: role for role, (opening, _) in roles.items()}
        markers = {
            *other,
            *reserved,
            *(marker for pair in roles.values() for marker in pair),
        }
        if len({*self._role_opened_by, other[0]}) <= len(roles):
            raise ValueError("every role needs an opening marker of its own")
        if any(re.match(r"[&#0-9;]|\Z", marker) for marker in markers):
            raise ValueError(
                "a marker must not be empty, nor begin with a character of an escape"
            )

        marker_pattern = "|".join(
            map(re.escape, sorted(markers, key=lambda marker: (-len(marker), marker)))
        )
        escapable_chars = sorted({"&", *(marker[0] for marker in markers)})
        self._marker = re.compile(marker_pattern)
        self._escape = re.compile(
            f"&#({'|'.join(str(ord(character)) for character in escapable_chars)});"
        )
        # Escaping levels, tried in order: none, the first character of each marker or escape
        # sequence, then every escapable character.
        self._attempts = (
            None,
            re.compile(f"(?={marker_pattern}|{self._escape.pattern}).", re.DOTALL),
            re.compile("|".join(map(re.escape, escapable_chars))),
        )

    def render(self, role: str, text: str) -> str:
        """Render a turn using the lowest escaping level that round-trips exactly."""
        for escape_pattern in self._attempts:
            rendered = self._marked(role, text, escape_pattern)
            try:
                if [turn[:2] for turn in self.parse(rendered)] == [(role, text)]:
                    return rendered
            except MalformedChatError:
                continue
        raise MalformedChatError("the template's markers run into each other")

    def parse(self, formatted: str) -> list[ParsedTurn]:
        """Parse a rendered conversation into turns. One marker of lookahead is always sufficient."""
        turns, pos = [], 0
        while pos < len(formatted):
            opening = self._marker.match(formatted, pos)
            if opening and opening[0] == self._other[0]:
                role, start = self._content(formatted, opening.end(), self._other[1])
                closing = self._other[2]
            elif opening and opening[0] in self._role_opened_by:
                role = self._role_opened_by[opening[0]]
                start = opening.end()
                closing = self._roles[role][1]
            else:
                raise MalformedChatError(f"no turn opens at {pos}")
            text, pos = self._content(formatted, start, closing)
            turns.append(ParsedTurn(role, text, start, pos - len(closing)))
        return turns

    def unescape(self, content: str) -> str:
        return self._escape.sub(lambda match: chr(int(match[1])), content)

    def _marked(self, role: str, text: str, escape_pattern: re.Pattern | None) -> str:
        def escape(content: str) -> str:
            return (
                escape_pattern.sub(lambda match: f"&#{ord(match[0])};", content)
                if escape_pattern
                else content
            )

        if role in self._roles:
            opening, closing = self._roles[role]
            return opening + escape(text) + closing
        name_opening, name_closing, closing = self._other
        return name_opening + escape(role) + name_closing + escape(text) + closing

    def _content(self, formatted: str, start: int, closing: str) -> tuple[str, int]:
        """Return the unescaped text before the next marker, which must be ``closing``, and its end offset."""
        marker = self._marker.search(formatted, start)
        if not marker or marker[0] != closing:
            raise MalformedChatError(
                f"the content at {start} is not closed by {closing}"
            )
        return self.unescape(formatted[start : marker.start()]), marker.end()


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
    reserved=("<s>",),
)
