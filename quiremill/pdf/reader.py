"""Resolve PDF objects through the cross-reference tables and traverse the page tree."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from quiremill.pdf.syntax import Ref, Stream, read_value

# Exceptions raised when parsing a file with malformed bytes or structure.
PARSE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
    OverflowError,
    RecursionError,
    zlib.error,
)

_INHERITED_PAGE_KEYS = ("/Resources", "/MediaBox", "/CropBox", "/Rotate")
_XREF = re.compile(rb"\s*xref([\s\dnf]*+)trailer")
_OBJECT = re.compile(
    rb"\s*(\d+)\s+\d+\s+obj\s*(<<.{0,400}?>>(?=\s*(?:endobj|stream))|)", re.DOTALL
)
_STREAM = re.compile(rb"\s*stream\r?\n")
_END_STREAM = re.compile(rb"\s*endstream")

# Cache short dictionaries, such as catalogs, fonts and stream headers, which are often byte-identical across files.
_DICTIONARY_CACHE: dict[bytes, dict] = {}
_MAX_CACHED_DICTIONARIES = 20_000

# A few kilobytes can decompress to gigabytes. Streams beyond this per-document cache limit are decoded on each use.
_MAX_CACHED_BYTES = 64 * 1024 * 1024
_BLOCK_BYTES = 1024 * 1024


class UnreadablePdfError(Exception):
    """Raised when a file cannot be read as a PDF. The message gives the cause."""

    def __init__(self, verdict: str, message: str):
        super().__init__(message)
        self.verdict = verdict


class Page(NamedTuple):
    document: Document
    attributes: dict
    """The page dictionary, including inherited entries."""
    contents: list[bytes | Stream]
    """The page's content streams, decoded unless they exceed the cache limit."""

    def content(self, separator: bytes = b"") -> Iterator[bytes]:
        """Yield the decoded content in blocks, with `separator` after each stream."""
        for stream in self.contents:
            yield from (
                [stream] if type(stream) is bytes else self.document.decode(stream)
            )
            yield separator


def _inflate(blocks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for compressed in blocks:
        while not decompressor.eof and (
            block := decompressor.decompress(compressed, _BLOCK_BYTES)
        ):
            yield block
            compressed = decompressor.unconsumed_tail
    if not decompressor.eof:
        raise zlib.error("the compressed data ends too early")


class Document:
    """The latest revision of a PDF, with its page tree and all content streams validated."""

    def __init__(self, data: bytes):
        if not data:
            raise UnreadablePdfError("empty", "the object has no bytes")
        if not data.startswith(b"%PDF-"):
            raise UnreadablePdfError(
                "not_pdf",
                f"the file starts with {data[:8]!r} and not with a PDF header",
            )
        if not data.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
            raise UnreadablePdfError(
                "truncated",
                f"the file stops after {len(data)} bytes without an end marker",
            )
        self.data = data
        self.tree_nodes: set[Ref] = set()
        self._offsets: dict[int, int | None] = {}
        self._objects: dict[int, object] = {}
        self._allowance = _MAX_CACHED_BYTES
        self._reading = "the cross-references"
        try:
            self.trailer = self._read_revision(
                read_value(data, data.rindex(b"startxref") + 9)[0]
            )
            if "/Encrypt" in self.trailer:
                raise UnreadablePdfError(
                    "encrypted",
                    "the trailer has an Encrypt entry, so the file needs a password",
                )
            self._read_older_revisions()
            self.pages = self._read_pages()
        except PARSE_ERRORS as error:
            raise UnreadablePdfError(
                "damaged",
                f"{self._reading} can't be read: {type(error).__name__}: {error}",
            ) from error

    def resolve(self, value: object) -> object:
        """Resolve an indirect reference, raising one of PARSE_ERRORS if the object is missing or malformed."""
        if type(value) is not Ref:
            return value
        if value.number not in self._objects:
            self._objects[value.number] = self.resolve(self._read_object(value.number))
        return self._objects[value.number]

    def find(self, value: object, *path: str) -> object:
        """Look up an optional nested dictionary entry, returning None if it is missing or malformed."""
        try:
            value = self.resolve(value)
            for name in path:
                value = self.resolve(
                    (value.head if type(value) is Stream else value)[name]
                )
            return value
        except PARSE_ERRORS:
            return None

    def decode(self, stream: Stream) -> Iterable[bytes]:
        blocks = [stream.data]
        for name in self._as_list(stream.head.get("/Filter")):
            if name != "/FlateDecode":
                raise ValueError(f"unsupported filter {name}")
            blocks = _inflate(blocks)
        return blocks

    def _checked(self, stream: Stream) -> bytes | Stream:
        """Validate a stream by fully decoding it. Return the bytes if they fit in the cache, else the stream."""
        cached_blocks = []
        for block in self.decode(stream):
            self._allowance -= len(block)
            if self._allowance >= 0:
                cached_blocks.append(block)
        return b"".join(cached_blocks) if self._allowance >= 0 else stream

    def _as_list(self, value: object) -> list:
        value = self.resolve(value)
        if type(value) is list:
            return [self.resolve(item) for item in value]
        return [] if value is None else [value]

    def _read_revision(self, offset: int) -> dict:
        """Load one cross-reference table and return its trailer. Entries from newer revisions take precedence."""
        if not (xref_match := _XREF.match(self.data, offset)):
            raise ValueError(f"no table starts at byte {offset}")
        tokens, index = xref_match[1].split(), 0
        while index < len(tokens):
            first = int(tokens[index])
            count = int(tokens[index + 1])
            entries = tokens[index + 2 : index + 2 + 3 * count]
            for number, object_offset, entry_type in zip(
                range(first, first + count), entries[::3], entries[2::3], strict=True
            ):
                if number not in self._offsets:
                    self._offsets[number] = (
                        int(object_offset) if entry_type == b"n" else None
                    )
            index += 2 + 3 * count
        return read_value(self.data, xref_match.end())[0]

    def _read_older_revisions(self) -> None:
        trailer, seen = self.trailer, set()
        while (offset := trailer.get("/Prev")) is not None:
            if offset in seen:
                raise ValueError("the revisions loop")
            seen.add(offset)
            trailer = self._read_revision(offset)

    def _read_object(self, number: int) -> object:
        if self._offsets.get(number) is None:
            raise ValueError(f"object {number} is missing")
        header = _OBJECT.match(self.data, self._offsets[number])
        if not header or int(header[1]) != number:
            raise ValueError(f"object {number} is not at its offset")
        value = _DICTIONARY_CACHE.get(header[2])
        offset = header.end()
        if value is None:
            value, offset = read_value(self.data, header.start(2))
            if (
                offset == header.end()
                and len(_DICTIONARY_CACHE) < _MAX_CACHED_DICTIONARIES
            ):
                _DICTIONARY_CACHE[header[2]] = value
        if stream_match := _STREAM.match(self.data, offset):
            end = stream_match.end() + self.resolve(value["/Length"])
            if not _END_STREAM.match(self.data, end):
                raise ValueError(f"stream {number} has the wrong length")
            return Stream(value, self.data[stream_match.end() : end])
        return value

    def _read_pages(self) -> list[Page]:
        pages, self._reading = [], "the page tree"
        stack = [(self.resolve(self.trailer["/Root"])["/Pages"], {})]
        while stack:
            node_ref, inherited_attrs = stack.pop()
            node = inherited_attrs | {
                name: value
                for name, value in self.resolve(node_ref).items()
                if value is not None
            }
            node_type = self.resolve(
                node.get("/Type", "/Pages" if "/Kids" in node else "/Page")
            )
            if node_type == "/Page":
                self._reading = f"the content of page {len(pages)}"
                pages.append(
                    Page(
                        self,
                        node,
                        [
                            self._checked(stream)
                            for stream in self._as_list(node.get("/Contents"))
                        ],
                    )
                )
                self._reading = "the page tree"
            elif node_type == "/Pages" and node_ref not in self.tree_nodes:
                child_attrs = {
                    name: node[name] for name in _INHERITED_PAGE_KEYS if name in node
                }
                stack.extend(
                    (child, child_attrs)
                    for child in reversed(self.resolve(node["/Kids"]))
                )
            else:
                raise ValueError("the page tree loops or holds a foreign object")
            self.tree_nodes.add(node_ref)
        return pages


def open_pdf(data: bytes | None) -> tuple[str, Document | None]:
    """Parse a PDF and return its verdict, plus the document if 'ok'. A nonexistent object (None) is 'missing'."""
    if data is None:
        return "missing", None
    try:
        return "ok", Document(data)
    except UnreadablePdfError as error:
        return error.verdict, None
