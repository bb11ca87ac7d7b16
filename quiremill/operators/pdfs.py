"""Operators for PDFs in a `content` column. Other columns pass through, and invalid files never fail the job."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.functions.keys import source_uri
from quiremill.functions.payloads import (
    GZIP_MAGIC,
    compress,
    decompress,
    decompress_gzip,
)
from quiremill.functions.times import parse_pdf_date
from quiremill.operators.expand import format_error, expand_payloads
from quiremill.pdf.content import get_page_geometry, read_page, decode_text_string
from quiremill.pdf.reader import Document, Page, UnreadablePdfError, open_pdf
from quiremill.pdf.writer import write_pdf

PAGE_SEPARATOR = "\f"

PageSplitter = Callable[[bytes], Iterable[bytes]]
"""A function that splits a file into pages in place of the built-in reader, e.g. using a full PDF library.

For text extraction, the pages must be simple PDFs or UTF-8 text. They carry no document metadata.
"""

_MISSING_OBJECT_ERROR = "fetch failed: the bucket has no object of this key"


def _content_md5(pages: Iterable[Page]) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    for page in pages:
        for data in page.content():
            digest.update(data)
    return digest.hexdigest()


def _pages(content: bytes | None) -> list[Page]:
    document = open_pdf(content)[1]
    return document.pages if document else []


def _flat_map_documents(
    documents: DataFrame, func: Callable[[bytes], Iterable[tuple]], record_schema: str
) -> DataFrame:
    """Replace `content` with a `verdict`, an `error` and the records from `func`, discarding partial output on failure.

    The verdict is the first match among 'missing' (null content), 'empty', 'not_pdf', 'truncated', 'encrypted',
    'damaged' (any other exception from `func`) and 'ok', and the error describes the cause. A document with no
    records produces one null-padded row, so a single pass returns both outcomes and records.
    """
    null_record = (None,) * len(record_schema.split(","))

    def apply_safely(content: bytes | None) -> list[tuple]:
        if content is None:
            return [("missing", _MISSING_OBJECT_ERROR, *null_record)]
        try:
            return [("ok", None, *record) for record in func(content)] or [
                ("ok", None, *null_record)
            ]
        except UnreadablePdfError as error:
            return [(error.verdict, f"parse failed: {error}", *null_record)]
        except Exception as error:
            return [("damaged", f"parse failed: {format_error(error)}", *null_record)]

    return expand_payloads(
        documents,
        "content",
        apply_safely,
        f"verdict string, error string, {record_schema}",
    )


def inspect_pdfs(documents: DataFrame, cut: PageSplitter | None = None) -> DataFrame:
    """Replace `content` with a `verdict` and either an `error` or, if it is 'ok', `pages` and `content_md5`.

    The digest covers all pages' decoded content streams, in order. It is null when `cut` is provided.
    """

    def inspect(content: bytes) -> Iterator[tuple]:
        if cut:
            yield sum(1 for _ in cut(content)), None
        else:
            pages = Document(content).pages
            yield len(pages), _content_md5(pages)

    return _flat_map_documents(documents, inspect, "pages bigint, content_md5 string")


def split_pdfs(documents: DataFrame) -> DataFrame:
    """Split each document into one row per page, with a gzipped single-page PDF and its metadata.

    Splitting is all-or-nothing per document. A document with no pages, readable or not, produces a single row
    with its `verdict`, its `error` and a null `page_number`.
    """

    def split(content: bytes) -> Iterator[tuple]:
        for page_number, page in enumerate(Document(content).pages):
            yield page_number, compress(write_pdf([page])), *get_page_geometry(
                page
            ), _content_md5([page])

    record_schema = "page_number bigint, page_bytes binary, width double, height double, rotation int, content_md5 string"
    return _flat_map_documents(documents, split, record_schema)


def splitter(cut: PageSplitter) -> Callable[[DataFrame], DataFrame]:
    """Build a variant of `split_pdfs` that uses `cut`. If it raises, even partway through, the document is 'damaged'."""

    def split(content: bytes) -> Iterator[tuple]:
        return enumerate(map(compress, cut(content)))

    return lambda documents: _flat_map_documents(
        documents, split, "page_number bigint, page_bytes binary"
    )


def to_page_records(pages: DataFrame, bucket: str, *extra_columns: str) -> DataFrame:
    """Select the four columns that the downstream stage reads, followed by any `extra_columns`."""
    key = F.col("s3_key")
    return pages.select(
        key.alias("doc_id"),
        "page_number",
        source_uri(bucket, key).alias("s3_source"),
        "page_bytes",
        *extra_columns,
    )


def _filter_readable(results: DataFrame) -> DataFrame:
    return results.filter(F.col("verdict") == "ok").drop("verdict", "error")


def _get_pages(cut: PageSplitter | None, content: bytes) -> Iterable[Page | bytes]:
    return cut(content) if cut else Document(content).pages


def _read(page: Page | bytes) -> tuple[str, bool]:
    """Return the text of a page from `_get_pages` and whether the page draws an image."""
    if isinstance(page, Page):
        return read_page(page)
    if not page.startswith(b"%PDF-"):
        return page.decode(), False
    results = [read_page(pdf_page) for pdf_page in Document(page).pages]
    return PAGE_SEPARATOR.join(text for text, _ in results), any(
        draws_image for _, draws_image in results
    )


def page_texts(documents: DataFrame, cut: PageSplitter | None = None) -> DataFrame:
    """Return one row per page of each readable document, with `page_num` and its embedded `text`."""

    def extract(content: bytes) -> Iterator[tuple]:
        return enumerate(_read(page)[0] for page in _get_pages(cut, content))

    return _filter_readable(
        _flat_map_documents(documents, extract, "page_num bigint, text string")
    ).dropna(subset="page_num")


def document_texts(documents: DataFrame, cut: PageSplitter | None = None) -> DataFrame:
    """Return each document's `verdict` and either its `error` or, if readable, its metadata and full `text`."""
    return _extract_document_info(documents, with_text=True, cut=cut)


def extract_document_metadata(
    documents: DataFrame, cut: PageSplitter | None = None
) -> DataFrame:
    """Extract the PDF version, page count, title, producer and creation time of each readable document."""
    return _filter_readable(
        _extract_document_info(documents, with_text=False, cut=cut)
    ).drop("text")


def _extract_document_text(document: Document) -> str:
    return PAGE_SEPARATOR.join(read_page(page)[0] for page in document.pages)


def _extract_document_info(
    documents: DataFrame, with_text: bool, cut: PageSplitter | None = None
) -> DataFrame:
    def extract_with_reader(content: bytes) -> Iterator[tuple]:
        document = Document(content)
        info_keys = ("/Title", "/Producer", "/CreationDate")
        info = [
            decode_text_string(document.find(document.trailer, "/Info", key))
            for key in info_keys
        ]
        yield content[5:8].decode("latin-1"), len(document.pages), *info, (
            _extract_document_text(document) if with_text else None
        )

    def extract_with_splitter(content: bytes) -> Iterator[tuple]:
        texts = [_read(page)[0] if with_text else "" for page in cut(content)]
        yield None, len(texts), None, None, None, PAGE_SEPARATOR.join(texts)

    record_schema = "pdf_version string, pages bigint, title string, producer string, created_at string, text string"
    document_info = _flat_map_documents(
        documents, extract_with_splitter if cut else extract_with_reader, record_schema
    )
    return document_info.withColumn("created_at", parse_pdf_date(F.col("created_at")))


def _classify_page(page: Page | bytes) -> tuple[str, str]:
    text, draws_image = _read(page)
    return (
        "text" if text.strip(" \t\r\n") else "scanned" if draws_image else "blank"
    ), text


def classify_pages(documents: DataFrame, cut: PageSplitter | None = None) -> DataFrame:
    """Return one row per page of each readable document, with a `kind` of 'text', 'scanned' or 'blank'.

    `page_bytes` is populated only for scanned pages. A document with no pages produces one row of nulls.
    """

    def classify(content: bytes) -> Iterator[tuple]:
        for page_number, page in enumerate(_get_pages(cut, content)):
            kind, _ = _classify_page(page)
            yield page_number, kind, (
                compress(page if cut else write_pdf([page]))
                if kind == "scanned"
                else None
            )

    return _filter_readable(
        _flat_map_documents(
            documents, classify, "page_number bigint, kind string, page_bytes binary"
        )
    )


def _open_payload(payload: bytes) -> tuple[str, int | None, str | None, Page | None]:
    digest = hashlib.md5(usedforsecurity=False)
    size, decompressed = decompress_gzip(payload, digest.update)
    if size is None:
        return (
            "corrupt" if payload.startswith(GZIP_MAGIC) else "not_gzip",
            None,
            None,
            None,
        )
    pages = _pages(decompressed)
    return (
        "ok" if len(pages) == 1 else "bad_page",
        size,
        digest.hexdigest(),
        pages[0] if len(pages) == 1 else None,
    )


def inspect_payloads(pages: DataFrame) -> DataFrame:
    """Validate each stored `page_bytes` payload by opening it as the downstream stage would.

    The `verdict` is 'not_gzip', 'corrupt', 'bad_page' (not a readable single-page PDF, or too large to open) or
    'ok'. `raw_bytes` and `raw_md5` describe the decompressed bytes, and `content_md5` the page's decoded content.
    """

    def inspect(payload: bytes) -> Iterator[tuple]:
        *fields, page = _open_payload(payload)
        yield *fields, _content_md5([page]) if page else None

    record_schema = (
        "verdict string, raw_bytes bigint, raw_md5 string, content_md5 string"
    )
    return expand_payloads(pages, "page_bytes", inspect, record_schema)


def read_payloads(pages: DataFrame) -> DataFrame:
    """Return each stored page's `verdict` and, if 'ok', its `kind` and `text`. Only scanned pages keep `page_bytes`."""

    def read(payload: bytes) -> Iterator[tuple]:
        verdict, _, _, page = _open_payload(payload)
        kind, text = _classify_page(page) if page else (None, None)
        yield verdict, kind, text, payload if kind == "scanned" else None

    return expand_payloads(
        pages,
        "page_bytes",
        read,
        "verdict string, kind string, text string, page_bytes binary",
    )


def merge_pages_to_pdfs(pages: DataFrame) -> DataFrame:
    """Merge valid, deduplicated pages in page order into one PDF per `doc_id`, returning `content` or an `error`.

    Each group holds one copy of each page of a single document, so it is no larger than the output file.
    """

    def merge(payloads: list[bytes]) -> Iterator[tuple]:
        yield (
            write_pdf(
                page for payload in payloads for page in _pages(decompress(payload))
            ),
        )

    sorted_payloads = F.sort_array(
        F.collect_list(F.struct("page_number", "page_bytes"))
    )["page_bytes"]
    return _flat_map_documents(
        pages.groupBy("doc_id").agg(sorted_payloads.alias("content")),
        merge,
        "content binary",
    ).drop("verdict")
