"""Extract page text and geometry, detect images, and decode PDF text encodings."""

from __future__ import annotations

import codecs
import math
import re
from itertools import chain

from quiremill.pdf.reader import PARSE_ERRORS, Page
from quiremill.pdf.syntax import WHITESPACE_OR_COMMENTS, REGULAR_CHAR, read_value

# Matches content stream tokens that can render text or images, or whose bytes could be mistaken for the start of one.
_CONTENT_TOKEN = re.compile(
    rb"(?P<plain>[^(<\[/%B]*+)(?:(?P<operand>[(<\[])"
    rb"|(?P<name>/"
    + REGULAR_CHAR
    + rb"*+)(?P<draw>"
    + WHITESPACE_OR_COMMENTS
    + rb"Do\b)?"
    rb"|(?P<inline_image>\bBI\b.*?\bID\s.*?(?:\sEI(?!\S)|\Z))"
    rb"|%[^\r\n]*+|B)",
    re.DOTALL,
)
_SHOW_TEXT_OPERATOR = re.compile(WHITESPACE_OR_COMMENTS + rb"(?:T[jJ]\b|['\"])")
# Large content streams are scanned incrementally, with this much lookahead always buffered.
_LOOKAHEAD_BYTES = 32 * 1024 * 1024

_WIN_ANSI_ENCODING = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(256)
)
# Code points where PDFDocEncoding (ISO 32000-1, annex D) differs from Latin-1.
_PDF_DOC_ENCODING = {
    **dict(enumerate("˘ˇˆ˙˝˛˚˜", start=0x18)),
    **dict(enumerate("•†‡…—–ƒ⁄‹›−‰„“”‘’‚™ﬁﬂŁŒŠŸŽıłœšž", start=0x80)),
    0xA0: "€",
}


def decode_text_string(value: object) -> str | None:
    """Decode an Info dictionary string, or return None if the value is not a PDF string."""
    if type(value) is not bytes:
        return None
    if value.startswith(b"\xfe\xff"):
        return value[2:].decode("utf-16-be", "replace")
    return value.decode("latin-1").translate(_PDF_DOC_ENCODING)


def get_page_geometry(page: Page) -> tuple[float | None, float | None, int]:
    """Return the MediaBox width and height before rotation, and the rotation in degrees (0 to 359)."""
    find = page.document.find
    raw_rotation = find(page.attributes, "/Rotate")
    rotation = (
        int(raw_rotation % 360)
        if type(raw_rotation) in (int, float) and abs(raw_rotation) < math.inf
        else 0
    )
    try:
        left, bottom, right, top = (
            float(find(edge)) for edge in find(page.attributes, "/MediaBox")
        )
    except PARSE_ERRORS:
        return None, None, rotation
    return abs(right - left), abs(top - bottom), rotation


def _scan_content(
    page: Page, content: bytes, stop: int, lines: list[bytes]
) -> tuple[int, bool]:
    """Append text that starts before `stop` to `lines`. Return the resume offset and whether an image is drawn."""
    offset, has_image = 0, False
    while (match := _CONTENT_TOKEN.match(content, offset)) and match.end(
        "plain"
    ) < stop:
        offset = match.end()
        if match.lastgroup == "operand":
            try:
                operand, offset = read_value(content, offset - 1)
            except ValueError:
                # An unterminated string consumes the remaining content. Other malformed operands are skipped.
                offset = len(content) if match["operand"] == b"(" else offset
                continue
            if _SHOW_TEXT_OPERATOR.match(content, offset):
                parts = operand if type(operand) is list else [operand]
                lines.append(b"".join([part for part in parts if type(part) is bytes]))
        elif match.lastgroup == "draw":
            name = match["name"].decode("latin-1")
            has_image |= (
                page.document.find(
                    page.attributes, "/Resources", "/XObject", name, "/Subtype"
                )
                == "/Image"
            )
        elif match.lastgroup == "inline_image":
            has_image = True
    return max(offset, stop), has_image


def read_page(page: Page) -> tuple[str, bool]:
    """Return the page's embedded text, one line per text-showing operator, and whether it draws an image."""
    lines, has_image, buffer = [], False, bytearray()
    for block in chain(page.content(b"\n"), [None]):
        buffer += block or b""
        if block is None or len(buffer) >= 2 * _LOOKAHEAD_BYTES:
            consumed, found_image = _scan_content(
                page,
                bytes(buffer),
                len(buffer) - (0 if block is None else _LOOKAHEAD_BYTES),
                lines,
            )
            has_image |= found_image
            del buffer[:consumed]
    return (
        codecs.charmap_decode(b"\n".join(lines), "strict", _WIN_ANSI_ENCODING)[0],
        has_image,
    )
