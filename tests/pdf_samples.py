"""Builders for small test PDFs, and a regex-based parser for simple PDFs that is independent of the library's reader."""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def stream(data: bytes, entries: bytes = b"", flate: bool = False) -> bytes:
    if flate:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def assemble(
    objects: dict[int, bytes | None], trailer: bytes = b"", base: bytes = b"%PDF-1.4\n"
) -> bytes:
    """Build a PDF from `objects`, or append them to `base` as an incremental update. None marks an object as free."""
    output = base
    xref_table = b"xref\n0 1\n0000000000 65535 f \n"
    if prev_xref_offsets := re.findall(rb"startxref\n(\d+)", base):
        trailer += b" /Prev " + prev_xref_offsets[-1]
    for obj_num, body in objects.items():
        xref_table += b"%d 1\n%010d 00000 %s \n" % (
            obj_num,
            len(output),
            b"f" if body is None else b"n",
        )
        output += b"" if body is None else b"%d 0 obj\n%s\nendobj\n" % (obj_num, body)
    footer = b"trailer\n<< /Size 999 /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n" % (
        trailer,
        len(output),
    )
    return output + xref_table + footer


def make_page_objects(*contents: bytes) -> dict[int, bytes]:
    """Return the objects for a PDF with one page per content stream. Page i is object 10 + 2i."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * index) for index in range(len(contents)))
    resources = b"/Resources << /Font << /F1 3 0 R >> /XObject << /Im1 4 0 R >> >>"
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d /MediaBox [0 0 612 792] %s >>"
        % (kids, len(contents), resources),
        3: FONT,
        4: stream(
            b"PIXELS",
            b"/Subtype /Image /Width 8 /Height 6 /ColorSpace /DeviceGray /BitsPerComponent 1",
        ),
    }
    for index, content in enumerate(contents):
        objects[10 + 2 * index] = (
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * index)
        )
        objects[11 + 2 * index] = stream(content, flate=index % 2 == 1)
    return objects


def make_text_pdf(*texts: str) -> bytes:
    return assemble(
        make_page_objects(
            *[b"BT /F1 11 Tf (%s) Tj ET" % text.encode("cp1252") for text in texts]
        )
    )


class ReferencePage(NamedTuple):
    content: bytes
    width: float | None
    height: float | None
    rotation: int

    @property
    def text(self) -> str:
        text_ops = re.finditer(
            rb"(%s|\[(?:%s|[-\d.\s])*\])\s*T[jJ]" % (_STRING, _STRING),
            self.content,
            re.S,
        )
        lines = [
            b"".join(map(unquote, re.findall(_STRING, match[1], re.S)))
            for match in text_ops
        ]
        return b"\n".join(lines).decode("cp1252")


class ReferencePdf(NamedTuple):
    verdict: str
    pages: list[ReferencePage] = []
    info: dict[str, bytes] = {}

    @property
    def page_count(self) -> int | None:
        return len(self.pages) if self.verdict == "ok" else None


_STRING = rb"\((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*\)|<[0-9A-Fa-f\s]*>"


def unquote(string: bytes) -> bytes:
    if string.startswith(b"<"):
        return bytes.fromhex(string[1:-1].decode())
    unquoted = re.sub(
        rb"\\\\|\\([()])", lambda match: match[1] or match[0], string[1:-1]
    )
    return unquoted.decode("unicode_escape").encode("latin-1")


def load_stub_recognizer():
    """Return a stub OCR model that reads a comment from the page's content stream and raises if there is none."""
    return (
        lambda page: reference_read_pdf(page).pages[0].content.split(b"%")[1].decode()
    )


def reference_read_pdf(data: bytes) -> ReferencePdf:
    """Parse a PDF by scanning for the last definition of each object, ignoring the cross-reference tables."""
    if not data.startswith(b"%PDF-"):
        return ReferencePdf("not_pdf" if data else "empty")
    if not data.rstrip().endswith(b"%%EOF"):
        return ReferencePdf("truncated")
    trailer = data.rpartition(b"trailer")[2]
    if b"/Encrypt" in trailer:
        return ReferencePdf("encrypted")
    objects = dict(re.findall(rb"(\d+) 0 obj\s(.*?)\sendobj\s", data, re.S))

    def resolve_refs(body: bytes, name: bytes) -> list[bytes]:
        refs = re.search(name + rb"\s*(\[[^\]]*\]|\d+ 0 R)", body)
        return (
            [objects[obj_num] for obj_num in re.findall(rb"(\d+) 0 R", refs[1])]
            if refs
            else []
        )

    def decode_stream(body: bytes) -> bytes:
        header, raw = re.fullmatch(
            rb"(.*?)stream\r?\n(.*)\nendstream", body, re.S
        ).groups()
        return zlib.decompress(raw) if b"/FlateDecode" in header else raw

    def collect_pages(node: bytes, inherited: bytes) -> list[ReferencePage]:
        if b"/Kids" in node:
            return [
                page
                for kid in resolve_refs(node, b"/Kids")
                for page in collect_pages(kid, node + inherited)
            ]
        media_box = re.search(rb"/MediaBox\s*\[(.*?)\]", node + inherited)
        rotate = re.search(rb"/Rotate (-?\d+)", node + inherited)
        coords = media_box and [float(coord) for coord in media_box[1].split()]
        size = (
            (abs(coords[2] - coords[0]), abs(coords[3] - coords[1]))
            if media_box
            else (None, None)
        )
        content = b"".join(
            decode_stream(part) for part in resolve_refs(node, b"/Contents")
        )
        return [ReferencePage(content, *size, int(rotate[1]) % 360 if rotate else 0)]

    try:
        pages = collect_pages(
            resolve_refs(resolve_refs(trailer, b"/Root")[0], b"/Pages")[0], b""
        )
    except (LookupError, RecursionError, zlib.error):
        return ReferencePdf("damaged")
    info_entries = re.findall(
        rb"/(\w+)\s*(%s)" % _STRING, b"".join(resolve_refs(trailer, b"/Info")), re.S
    )
    return ReferencePdf(
        "ok", pages, {name.decode(): unquote(value) for name, value in info_entries}
    )
