"""The ChatML template, with escaping that prevents text from being parsed as a special token."""

import re
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    r"""Insert a backslash into every ``<|``, and another into ``<\|`` so escaping is reversible."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_role_header(role: str) -> str:
    """Return the role line that follows a start token, with special characters percent-encoded."""
    return f"{quote(role, safe='')}\n"


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn in a formatted window."""
    return [
        (unquote(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(window_text)
    ]
