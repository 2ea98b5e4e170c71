"""Chat template: delimit each turn with control strings and escape any that occur in its text."""

from __future__ import annotations

import re

# Opening and closing delimiters for the standard roles. Any other role is named in its opening delimiter.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"

CONTROL_STRINGS = (
    *(tag for delimiters in _ROLE_DELIMITERS.values() for tag in delimiters),
    _ROLE,
    _TEXT,
    _END_ROLE,
)

# Matches the first character of a control string, even if already escaped. The backslash is inserted after it.
_ESCAPE_POINT_PATTERN = "|".join(
    rf"{re.escape(tag[0])}(?=\\*{re.escape(tag[1:])})" for tag in CONTROL_STRINGS
)
_TO_ESCAPE = re.compile(f"({_ESCAPE_POINT_PATTERN})")
_TO_UNESCAPE = re.compile(rf"({_ESCAPE_POINT_PATTERN})\\")


def escape(text: str) -> str:
    """Insert a backslash into each control string, including already escaped ones. Other text is unchanged."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _TO_UNESCAPE.sub(r"\1", text) if "\\" in text else text


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    prefix, suffix = _ROLE_DELIMITERS.get(role) or (
        f"{_ROLE}{escape(role)}{_TEXT}",
        _END_ROLE,
    )
    return prefix, escape(text), suffix


def parse_turn(formatted: str) -> tuple[str, str]:
    """Parse a formatted turn into its role and unescaped text."""
    for role, (prefix, suffix) in _ROLE_DELIMITERS.items():
        if formatted.startswith(prefix) and formatted.endswith(suffix):
            return role, unescape(formatted[len(prefix) : -len(suffix)])
    if not (formatted.startswith(_ROLE) and formatted.endswith(_END_ROLE)):
        raise ValueError(f"not a formatted turn: {formatted[:40]!r}")
    role, _, text = formatted[len(_ROLE) : -len(_END_ROLE)].partition(_TEXT)
    return unescape(role), unescape(text)
