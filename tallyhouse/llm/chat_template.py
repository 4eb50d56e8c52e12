r"""Chat template that formats each turn as ``### role: text</turn>`` followed by a newline.

Control strings inside roles and texts are backslash-escaped, so content cannot open or close a
turn, and formatting and parsing round-trip exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

TURN_END = "</turn>\n"

# Maps control strings to their escape sequences. A colon needs escaping only in a role.
_ESCAPE_MAP = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e", ":": "\\c"}
_UNESCAPE_MAP = {escaped: control for control, escaped in _ESCAPE_MAP.items()}
_TEXT_CONTROL_PATTERN = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL_PATTERN = re.compile(r"\\|###|</turn>|:")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\.")
_TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str

    def segments(self) -> tuple[str, str, str]:
        """Return the formatted turn as (role header, text, end marker)."""
        return (
            f"### {_escape(_ROLE_CONTROL_PATTERN, self.role)}: ",
            _escape(_TEXT_CONTROL_PATTERN, self.text),
            TURN_END,
        )


def parse(formatted: str) -> list[Turn]:
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[0]], text)


def _escape(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(lambda match: _ESCAPE_MAP[match[0]], text)
