"""Tests for jobs that read PDFs and payloads, checked against a pattern-matching reference reader."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import zlib

import pyarrow.parquet as pq

from quiremill.plans import audits, maintenance, next_stage, pdfs, texts
from tests.helpers import (
    assert_dataframes_equal,
    column,
    group_by_key,
    md5,
    rows,
    read_input_rows,
    read_output_rows,
)
from tests.pdf_samples import reference_read_pdf


def recency(row: dict) -> tuple:
    return row["written_at"], row["chunk_key"], row["row_no"]


def try_decompress(payload: bytes) -> bytes | None:
    try:
        return gzip.decompress(payload) if payload else None
    except (OSError, EOFError, zlib.error):
        return None


def get_successful_keys(defined) -> list[str]:
    return sorted(
        row["s3_key"] for row in defined("key_results") if row["status"] == "success"
    )


def test_validate_pdfs_reports_verdicts_and_quarantines_unreadable_files(
    spark, data_dir, naive_pdfs, tmp_path
):
    sizes = {
        row["s3_key"]: len(row["content"])
        for row in read_input_rows(data_dir, "pdf_objects")
    }
    expected = [
        dict(
            s3_key=key, verdict=pdf.verdict, pages=pdf.page_count, size_bytes=sizes[key]
        )
        for key, pdf in naive_pdfs.items()
    ]
    assert_dataframes_equal(pdfs.validate_pdfs(spark, data_dir, tmp_path), expected)
    quarantined = column(
        read_output_rows(spark, tmp_path, "quarantine/unreadable_objects"), "s3_key"
    )
    assert quarantined == sorted(
        key for key, pdf in naive_pdfs.items() if pdf.verdict != "ok"
    )


def test_split_pages_are_self_contained_copies(spark, data_dir, naive_pdfs):
    split_pages = rows(pdfs.split_pdf_pages(spark, data_dir))
    expected = {
        (key, page_num): page
        for key, pdf in naive_pdfs.items()
        for page_num, page in enumerate(pdf.pages)
    }
    assert sorted((row["doc_id"], row["page_number"]) for row in split_pages) == sorted(
        expected
    )
    for row in split_pages:
        source = expected[row["doc_id"], row["page_number"]]
        page_pdf = gzip.decompress(row["page_bytes"])
        assert reference_read_pdf(page_pdf).pages == [source]
        assert (row["content_md5"], row["width"], row["height"], row["rotation"]) == (
            md5(source.content),
            *source[1:],
        )
        assert row["s3_source"] == "s3://example-intake/" + row["doc_id"]
        assert b"/F1" not in source.content or b"/Helvetica" in page_pdf
        assert (b"/Im1 Do" in source.content) == (b"/Image" in page_pdf)


def test_extract_page_text_matches_reference(spark, data_dir, naive_pdfs):
    expected = [
        dict(s3_key=key, page_num=page_num, text=page.text)
        for key, pdf in naive_pdfs.items()
        for page_num, page in enumerate(pdf.pages)
    ]
    assert_dataframes_equal(pdfs.extract_page_text(spark, data_dir), expected)


def test_extract_pdf_metadata_matches_reference(spark, data_dir, naive_pdfs):
    def decode_text(raw: bytes | None) -> str | None:
        if raw is None:
            return None
        return (
            raw.decode("utf-16")
            if raw.startswith(b"\xfe\xff")
            else raw.decode("latin-1")
        )

    def parse_timestamp(raw: bytes) -> dt.datetime | None:
        try:
            digits, tz_offset = re.fullmatch(r"D:(\d+)(.*)", decode_text(raw)).groups()
            padded = (
                digits
                + "0101000000"[len(digits) - 4 :]
                + (tz_offset.replace("'", "") or "Z")
            )
            return dt.datetime.strptime(padded, "%Y%m%d%H%M%S%z")
        except (AttributeError, ValueError):
            return None

    versions = {
        row["s3_key"]: row["content"][5:8]
        for row in read_input_rows(data_dir, "pdf_objects")
    }
    expected = [
        {
            "s3_key": key,
            "pdf_version": versions[key].decode(),
            "pages": len(pdf.pages),
            "title": decode_text(pdf.info.get("Title")),
            "producer": decode_text(pdf.info.get("Producer")),
            "created_at": parse_timestamp(pdf.info.get("CreationDate", b"")),
        }
        for key, pdf in naive_pdfs.items()
        if pdf.verdict == "ok"
    ]
    assert_dataframes_equal(pdfs.extract_pdf_metadata(spark, data_dir), expected)


def test_only_scans_without_text_are_routed_to_ocr(
    spark, data_dir, naive_pdfs, tmp_path
):
    expected = []
    for key, pdf in naive_pdfs.items():
        textless_pages = [
            (page_num, page)
            for page_num, page in enumerate(pdf.pages)
            if not page.text.strip(" \t\r\n")
        ]
        ocr_pages = [
            page_num for page_num, page in textless_pages if b" Do" in page.content
        ]
        counts = dict(
            text_pages=len(pdf.pages) - len(textless_pages),
            scanned_pages=len(ocr_pages),
        )
        if pdf.verdict == "ok":
            expected.append(
                dict(
                    s3_key=key,
                    **counts,
                    blank_pages=len(textless_pages) - len(ocr_pages),
                    ocr_pages=ocr_pages,
                )
            )
    assert_dataframes_equal(
        pdfs.route_pages_to_ocr(spark, data_dir, tmp_path), expected
    )

    records = read_output_rows(spark, tmp_path, "scanned_pages")
    expected_keys = sorted(
        (row["s3_key"], page_num) for row in expected for page_num in row["ocr_pages"]
    )
    assert (
        sorted((row["doc_id"], row["page_number"]) for row in records) == expected_keys
    )
    assert all(b"/Image" in gzip.decompress(row["page_bytes"]) for row in records)


def test_verify_stored_pages_reports_verdicts_and_quarantines_invalid_pages(
    spark, data_dir, tmp_path
):
    expected = []
    for row in read_input_rows(data_dir, "chunk_pages"):
        key_fields = {
            name: row[name] for name in ("chunk_key", "row_no", "doc_id", "page_number")
        }
        if (raw := try_decompress(row["page_bytes"])) is None:
            verdict = (
                "corrupt" if row["page_bytes"].startswith(b"\x1f\x8b") else "not_gzip"
            )
            expected.append(
                dict(**key_fields, verdict=verdict, raw_bytes=None, raw_md5=None)
            )
        else:
            verdict = "ok" if len(reference_read_pdf(raw).pages) == 1 else "bad_page"
            expected.append(
                dict(
                    **key_fields, verdict=verdict, raw_bytes=len(raw), raw_md5=md5(raw)
                )
            )
    assert_dataframes_equal(
        audits.verify_stored_pages(spark, data_dir, tmp_path), expected
    )
    invalid_rows = [row for row in expected if row["verdict"] != "ok"]
    assert_dataframes_equal(
        read_output_rows(spark, tmp_path, "quarantine/stored_pages"), invalid_rows
    )


def test_audit_page_copies_reports_duplicates(spark, data_dir):
    expected = []
    for page_key, copies in group_by_key(
        read_input_rows(data_dir, "chunk_pages"),
        lambda r: (r["doc_id"], r["page_number"]),
    ).items():
        contents = [try_decompress(copy["page_bytes"]) for copy in copies]
        expected.append(
            {
                "doc_id": page_key[0],
                "page_number": page_key[1],
                "copies": len(copies),
                "chunks": len({copy["chunk_key"] for copy in copies}),
                "unreadable": contents.count(None),
                "versions": len(set(contents) - {None}),
                "spare_bytes": sum(
                    len(copy["page_bytes"]) for copy in sorted(copies, key=recency)[:-1]
                ),
            }
        )
    assert_dataframes_equal(
        audits.audit_page_copies(spark, data_dir),
        [row for row in expected if row["copies"] > 1],
    )


def test_documents_are_reassembled_from_latest_valid_pages(spark, data_dir, tmp_path):
    latest_pages = {}
    for row in sorted(read_input_rows(data_dir, "chunk_pages"), key=recency):
        if (
            len(
                pages := reference_read_pdf(
                    try_decompress(row["page_bytes"]) or b""
                ).pages
            )
            == 1
        ):
            latest_pages[row["doc_id"], row["page_number"]] = pages[0]
    documents = {
        row["s3_key"]: [
            latest_pages.get((row["s3_key"], page_num))
            for page_num in range(row["total_pages"])
        ]
        for row in read_input_rows(data_dir, "file_state")
        if row["status"] == "done" and (row["total_pages"] or 0) >= 1
    }
    complete_docs = {
        key: pages for key, pages in documents.items() if None not in pages
    }
    expected = [
        dict(
            doc_id=key,
            pages=len(pages),
            content_md5=md5(b"".join(page.content for page in pages)),
        )
        for key, pages in complete_docs.items()
    ]
    assert_dataframes_equal(audits.reassemble_pdfs(spark, data_dir, tmp_path), expected)
    rebuilt = read_output_rows(spark, tmp_path, "rebuilt_pdfs")
    assert {
        row["doc_id"]: reference_read_pdf(row["content"]).pages for row in rebuilt
    } == complete_docs
    assert column(
        read_output_rows(spark, tmp_path, "incomplete_documents"), "doc_id"
    ) == sorted(documents.keys() - complete_docs.keys())


def test_gzipped_pages_round_trip_and_have_zero_mtime(spark, data_dir, defined):
    page_texts = {
        (row["s3_key"], row["page_num"]): row["text"]
        for row in defined("write_text_pages")
    }
    compressed = rows(texts.gzip_pages(spark, data_dir))
    assert len(compressed) == len(page_texts)
    for row in compressed:
        text = page_texts[row["s3_key"], row["page_num"]]
        payload = row["page_bytes"]
        stats = (row["gzip_bytes"], row["raw_bytes"], row["raw_md5"])
        if text is None:
            assert (payload, *stats) == (None, None, None, None)
        else:
            assert gzip.decompress(payload) == text.encode() and payload[4:8] == bytes(
                4
            )
            assert stats == (len(payload), len(text.encode()), md5(text))


def test_missing_pages_are_repaired_from_unchanged_sources_only(
    spark, data_dir, naive_pdfs, defined
):
    pages_by_doc = group_by_key(read_input_rows(data_dir, "chunk_pages"), "doc_id")
    expected = []
    overwritten_keys = column(defined("reprocess_overwritten_documents"), "s3_key")
    for document in read_input_rows(data_dir, "file_state"):
        key, copies = document["s3_key"], pages_by_doc.get(document["s3_key"], [])
        valid_pages = {
            c["page_number"]
            for c in copies
            if reference_read_pdf(try_decompress(c["page_bytes"]) or b"").page_count
            == 1
        }
        missing_pages = set(range(document["total_pages"] or 0)) - valid_pages
        if document["status"] != "done" or not missing_pages:
            continue
        if key not in naive_pdfs:
            action = "source_gone"
        elif key in overwritten_keys or naive_pdfs[key].page_count not in (
            None,
            document["total_pages"],
        ):
            action = "source_changed"
        else:
            action = (
                "repaired" if naive_pdfs[key].verdict == "ok" else "source_unreadable"
            )
        new_row_count = len(copies) + len(missing_pages) * (action == "repaired")
        expected.append(
            dict(
                s3_key=key,
                lost_pages=len(missing_pages),
                action=action,
                old_rows=len(copies),
                rows_now=new_row_count,
            )
        )
    assert_dataframes_equal(maintenance.repair_lost_pages(spark, data_dir), expected)


def test_consume_announced_chunks_produces_text_records(
    spark, data_dir, defined, tmp_path
):
    pages_by_chunk = group_by_key(
        sorted(read_input_rows(data_dir, "chunk_pages"), key=lambda row: row["row_no"]),
        "chunk_key",
    )
    statuses = {
        entry["chunk_key"]: entry["status"]
        for entry in read_input_rows(data_dir, "chunk_registry")
    }
    expected, total_scanned = [], 0
    for key in (
        row["chunk_key"] for row in defined("reconcile_chunks") if row["announcements"]
    ):
        outcome = (
            "skipped"
            if statuses.get(key) == "done"
            else "done" if key in pages_by_chunk else "failed"
        )
        stats = [None] * 4
        if outcome == "done":
            parsed_payloads = [
                reference_read_pdf(try_decompress(row["page_bytes"]) or b"").pages
                for row in pages_by_chunk[key]
            ]
            pages = [
                payload_pages[0]
                for payload_pages in parsed_payloads
                if len(payload_pages) == 1
            ]
            scanned_count = sum(
                not page.text.strip(" \t\r\n") and b" Do" in page.content
                for page in pages
            )
            stats = [
                len(pages),
                scanned_count,
                len(parsed_payloads) - len(pages),
                md5("\f".join(page.text for page in pages)),
            ]
            total_scanned += scanned_count
        if key in statuses and outcome != "skipped":
            statuses[key] = outcome
        column_names = (
            "chunk_key",
            "outcome",
            "records",
            "scanned_pages",
            "bad_pages",
            "text_md5",
        )
        expected.append(dict(zip(column_names, [key, outcome, *stats])))

    assert_dataframes_equal(
        next_stage.consume_announced_chunks(spark, data_dir, tmp_path), expected
    )
    assert {
        entry["chunk_key"]: entry["status"]
        for entry in read_output_rows(spark, tmp_path, "chunk_registry")
    } == statuses
    assert len(read_output_rows(spark, tmp_path, "scanned_pages")) == total_scanned
    dlq_keys = sorted(
        json.loads(message["body"])["s3_key"]
        for message in read_output_rows(spark, tmp_path, "dead_letters")
    )
    assert dlq_keys == column(group_by_key(expected, "outcome")["failed"], "chunk_key")
