"""Parse PDF values (ISO 32000-1, 7.3) into Python values.

Names are `str` with a leading slash and keywords are `str` without one. Strings are `bytes`.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Ref(NamedTuple):
    number: int


class Stream(NamedTuple):
    head: dict
    data: bytes


REGULAR_CHAR = rb"[^\0\t\n\f\r ()<>\[\]{}/%]"
WHITESPACE_OR_COMMENTS = rb"[\0\t\n\f\r ]*+(?:%[^\r\n]*+[\0\t\n\f\r ]*+)*+"

_TOKEN = re.compile(
    WHITESPACE_OR_COMMENTS + rb"(?:"
    rb"(?P<name>/" + REGULAR_CHAR + rb"*+)"
    rb"|\((?P<plain>[^()\\\r]*+)\)"
    rb"|(?P<ref>\d++)\s++\d++\s++R(?!" + REGULAR_CHAR + rb")"
    rb"|(?P<real>[+-]?(?:\d++\.\d*+|\.\d++))"
    rb"|(?P<integer>[+-]?\d++)"
    rb"|(?P<open><<|\[)|(?P<dict_end>>>)|(?P<array_end>\])"
    rb"|(?P<literal>\()|<(?P<hex>[0-9A-Fa-f\s]*+)>"
    rb"|(?P<keyword>" + REGULAR_CHAR + rb"++))"
)
_PARENTHESIS = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)|\r\n?", re.DOTALL)
# Backslash escape sequences in literal strings. Any other escaped byte maps to itself.
_ESCAPE_REPLACEMENTS = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
_CONSTANTS = {"true": True, "false": False, "null": None}
_MAX_DEPTH = 100


def _unescape(match: re.Match) -> bytes:
    octal, escaped = match.groups()
    if octal:
        return bytes([int(octal, 8) & 0xFF])
    return b"\n" if escaped is None else _ESCAPE_REPLACEMENTS.get(escaped, escaped)


def _read_literal(data: bytes, start: int) -> tuple[bytes, int]:
    depth = 1
    for match in _PARENTHESIS.finditer(data, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if depth == 0:
            return _ESCAPE.sub(_unescape, data[start : match.start()]), match.end()
    raise ValueError("unclosed string")


def read_value(data: bytes, offset: int) -> tuple[object, int]:
    """Parse the value or keyword at `offset` and return it with its end offset. Raise ValueError if there is none."""
    containers: list[list] = []
    while match := _TOKEN.match(data, offset):
        kind, offset = match.lastgroup, match.end()
        token = match[kind]
        if kind == "name" or kind == "keyword":
            text = token.decode("latin-1")
            value = _CONSTANTS.get(text, text)
        elif kind == "plain":
            value = token
        elif kind == "integer":
            value = int(token)
        elif kind == "ref":
            value = Ref(int(token))
        elif kind == "open":
            if len(containers) == _MAX_DEPTH:
                break
            containers.append([])
            continue
        elif kind == "literal":
            value, offset = _read_literal(data, offset)
        elif kind == "real":
            value = float(token)
        elif kind == "hex":
            digits = "".join(token.decode().split())
            value = bytes.fromhex(digits + "0" * (len(digits) % 2))
        elif containers:
            value = containers.pop()
            if kind == "dict_end":
                value = dict(zip(map(str, value[::2]), value[1::2], strict=True))
        else:
            break
        if not containers:
            return value, offset
        containers[-1].append(value)
    raise ValueError(f"no value at byte {offset}")
