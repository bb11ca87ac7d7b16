"""Tests for the single-file PDF reader, without Spark. All PDFs are synthetic, and many are deliberately corrupt."""

from __future__ import annotations

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quiremill.functions import payloads
from quiremill.functions.payloads import compress, decompress
from quiremill.pdf import reader
from quiremill.pdf.content import read_page, decode_text_string
from quiremill.pdf.reader import open_pdf
from tests.pdf_samples import assemble, make_page_objects, stream, make_text_pdf

TWO_PAGES = make_page_objects(b"(one) Tj /Im1 Do", b"(two) Tj")
VALID_PDF = assemble(TWO_PAGES)


def make_modified_pdf(overrides: dict) -> bytes:
    return assemble(TWO_PAGES | overrides)


def read_pages(data: bytes) -> list:
    return open_pdf(data)[1].pages


VERDICT_CASES = {
    "no object": (None, "missing"),
    "no bytes": (b"", "empty"),
    "leading space": (b" " + VALID_PDF, "not_pdf"),
    "cut": (VALID_PDF[:-3], "truncated"),
    "trailing white space": (VALID_PDF + b"\r\n \0", "ok"),
    "locked": (assemble(TWO_PAGES, b"/Encrypt 7 0 R"), "encrypted"),
    "locked and damaged": (assemble({}, b"/Encrypt 7 0 R /Prev 3"), "encrypted"),
    "unlocked by a revision": (
        assemble({}, base=assemble(TWO_PAGES, b"/Encrypt 7 0 R")),
        "ok",
    ),
    "shifted offsets": (VALID_PDF.replace(b"\n", b"\n%pad\n", 1), "damaged"),
    "no page tree": (make_modified_pdf({2: None}), "damaged"),
    "page freed by a revision": (assemble({12: None}, base=VALID_PDF), "damaged"),
    "tree loops": (
        make_modified_pdf({12: b"<< /Type /Pages /Kids [2 0 R] >>"}),
        "damaged",
    ),
    "object refers to itself": (make_modified_pdf({13: b"13 0 R"}), "damaged"),
    "font as a page": (make_modified_pdf({12: TWO_PAGES[3]}), "damaged"),
    "content missing": (make_modified_pdf({13: None}), "damaged"),
    "content is no stream": (make_modified_pdf({13: b"<< >>"}), "damaged"),
    "wrong length": (
        make_modified_pdf({13: b"<< /Length 2 >>\nstream\nabcdef\nendstream"}),
        "damaged",
    ),
    "undecodable": (
        make_modified_pdf({13: stream(b"junk", b"/Filter [/FlateDecode]")}),
        "damaged",
    ),
    "endless nesting": (
        make_modified_pdf({12: b"<< /A " + b"[" * 5_000 + b"]" * 5_000 + b" >>"}),
        "damaged",
    ),
    "indirect length": (
        make_modified_pdf(
            {13: b"<< /Length 5 0 R >>\nstream\r\nendstream\nendstream", 5: b"9"}
        ),
        "ok",
    ),
    "font missing": (make_modified_pdf({3: None}), "ok"),
    "no content": (make_modified_pdf({12: b"<< /Type /Page >>"}), "ok"),
    "keyword in a string": (
        make_modified_pdf({12: b"<< /Type /Page /Note (>> endobj) >>"}),
        "ok",
    ),
    "no pages": (make_text_pdf(), "ok"),
}


@pytest.mark.parametrize("case", VERDICT_CASES)
def test_open_pdf_returns_expected_verdict(case):
    data, verdict = VERDICT_CASES[case]
    assert [open_pdf(data)[0] for _ in range(2)] == [verdict, verdict]


@pytest.mark.parametrize(
    ("content", "text", "draws_image"),
    [
        (rb"(a(b)c\)\\\101\0611\q) Tj", "a(b)c)\\A11q", False),
        (b"(a\\\nb\\n\r\nc) Tj", "ab\n\nc", False),
        (b"<80 4>Tj[(a)-120<62>(c)]TJ()Tj", "€@\nabc\n", False),
        (
            b"% (no) Tj\n/Span << /Alt (no) >> BDC (\\(x\\) Tj /Im1 Do) % note\n Tj EMC",
            "(x) Tj /Im1 Do",
            False,
        ),
        (b"[3 1] 0 d (a) ' 1 2 (b) \"", "a\nb", False),
        (b"BI /W 1 /H 1 ID (no) Tj\nEI (a) Tj", "a", True),
        (b"q /Im1 Do Q", "", True),
        (b"/Unknown Do (unclosed", "", False),
        (
            b"(one) Tj "
            + b"[" * 150
            + b"]" * 150
            + b" d [ } ] <zz> Tj <</A>> x (two) Tj",
            "one\ntwo",
            False,
        ),
    ],
)
def test_read_page_extracts_text_and_detects_images(content, text, draws_image):
    assert read_page(read_pages(assemble(make_page_objects(content)))[0]) == (
        text,
        draws_image,
    )


def test_oversize_payload_is_streamed_and_its_size_reported(monkeypatch):
    monkeypatch.setattr(payloads, "MAX_PAGE_BYTES", 100_000)
    blocks = []
    assert payloads.decompress_gzip(compress(bytes(1_000_000)), blocks.append) == (
        1_000_000,
        None,
    )
    assert b"".join(blocks) == bytes(1_000_000) and max(map(len, blocks)) < 100_000


def test_decode_text_string():
    assert decode_text_string(b"\xfe\xff" + "ザ📎".encode("utf-16-be")) == "ザ📎"
    assert decode_text_string(b" \x18\x80\x84\x92\x9e\xa0\xe9") == " ˘•—™ž€é"
    assert (
        decode_text_string(b""),
        decode_text_string(None),
        decode_text_string("/Name"),
    ) == ("", None, None)


@settings(database=None)
@given(st.binary())
def test_gzip_round_trips_and_rejects_truncated_or_trailing_data(payload):
    compressed = compress(payload)
    assert (
        decompress(compressed),
        decompress(compressed[:-1]),
        decompress(compressed + b"junk"),
    ) == (payload, None, None)
