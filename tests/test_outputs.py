"""Tests for job side outputs: quarantine tables, outboxes and exports."""

from __future__ import annotations

import csv
import json

import pytest

from quiremill.plans import (
    chunks,
    inventory,
    manifest,
    outcomes,
    pdfs,
    recovery,
    state,
    texts,
)
from quiremill.settings import Settings
from tests.helpers import (
    assert_dataframes_equal,
    at,
    column,
    group_by_key,
    md5,
    rows,
    read_input_rows,
    write_tables,
    read_output_rows,
)
from tests.pdf_samples import assemble, make_page_objects


def read_json_lines(table_dir) -> list[dict]:
    return [
        json.loads(line)
        for path in table_dir.glob("*/*.json")
        for line in path.read_bytes().splitlines()
    ]


def read_message_bodies(spark, output_dir, table: str) -> list[dict]:
    return [
        json.loads(row["body"]) for row in read_output_rows(spark, output_dir, table)
    ]


def test_every_inventory_line_is_skipped_parsed_or_quarantined(
    spark, awkward_dir, tmp_path
):
    objects = rows(inventory.read_inventory(spark, awkward_dir, tmp_path))
    expected_objects, malformed_rows = set(), []
    for row in read_input_rows(awkward_dir, "inventory_lines"):
        record = row["line"].removeprefix("\ufeff").removesuffix("\r")
        fields = next(csv.reader([record]))
        if not record.strip() or record == "bucket,key":
            continue
        if len(fields) == 2 and all(fields) and record.count('"') % 2 == 0:
            expected_objects.add(
                (row["listed_on"], fields[0].removeprefix("s3://"), fields[1])
            )
        else:
            malformed_rows.append(row)
    assert sorted(
        (row["listed_on"], row["bucket"], row["object_key"]) for row in objects
    ) == sorted(expected_objects)
    assert_dataframes_equal(
        read_output_rows(spark, tmp_path, "quarantine/inventory_lines"), malformed_rows
    )
    assert len(list(tmp_path.glob("inventory/*/listed_on=*"))) == 3


def test_invalid_manifest_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, tmp_path
):
    parsed = rows(manifest.read_manifest(spark, awkward_dir, tmp_path))
    invalid_keys = {
        (row["file_name"], row["line_no"]) for row in parsed if not row["valid"]
    }
    expected = [
        row
        for row in read_input_rows(awkward_dir, "manifest_lines")
        if (row["file_name"], row["line_no"]) in invalid_keys
    ]
    assert_dataframes_equal(
        read_output_rows(spark, tmp_path, "quarantine/manifest_lines"), expected
    )


def test_append_manifest_writes_one_based_pages_and_unescaped_unicode(spark, tmp_path):
    duplicate_pages = [
        ("chunk", row_no, 'é"📎', 0, "s", b"", at(9 - row_no)) for row_no in (0, 1)
    ]
    manifest.append_manifest(
        spark, write_tables(tmp_path / "data", chunk_pages=duplicate_pages), tmp_path
    )
    lines = b"".join(path.read_bytes() for path in tmp_path.glob("manifest/*/part-*"))
    assert (
        lines.decode() == '{"s3_key":"é\\"📎","page":1,"ts":"2025-03-10T00:00:08Z"}\n'
    )


def test_page_texts_with_invalid_page_number_are_quarantined(
    spark, awkward_dir, tmp_path
):
    texts.write_text_pages(spark, awkward_dir, tmp_path)
    rejected = [
        row
        for row in read_input_rows(awkward_dir, "page_texts")
        if row["page_num"] in (None, -1)
    ]
    assert_dataframes_equal(
        read_output_rows(spark, tmp_path, "quarantine/page_texts"), rejected
    )


def test_each_assembled_document_has_a_metadata_record(spark, awkward_dir, tmp_path):
    documents_df = texts.assemble_document_text(spark, awkward_dir, tmp_path)
    assert_dataframes_equal(
        read_json_lines(tmp_path / "document_text_metadata"), documents_df.drop("text")
    )


def test_state_items_have_type_descriptors_and_omit_nulls(spark, awkward_dir, tmp_path):
    state.migrate_state_items(spark, awkward_dir, tmp_path)
    type_descriptors = {str: "S", int: "N"}
    expected = [
        {
            name: {type_descriptors[type(value)]: str(value)}
            for name, value in row.items()
            if value is not None
        }
        for row in read_input_rows(awkward_dir, "file_state")
    ]
    assert_dataframes_equal(read_json_lines(tmp_path / "state_items"), expected)


def test_latest_pages_are_written_with_their_payloads(spark, awkward_dir, tmp_path):
    digests = column(
        chunks.latest_stored_pages(spark, awkward_dir, tmp_path), "payload_md5"
    )
    assert (
        sorted(
            md5(row["page_bytes"])
            for row in read_output_rows(spark, tmp_path, "latest_pages")
        )
        == digests
    )


def test_retry_schedule_preserves_message_bodies(spark, awkward_dir, tmp_path):
    outcomes.retry_schedule(spark, awkward_dir, tmp_path)
    input_bodies = {
        row["receipt_handle"]: row["body"]
        for row in read_input_rows(awkward_dir, "queue_messages")
    }
    retries = read_output_rows(spark, tmp_path, "retry_schedule")
    assert retries and all(
        row["body"] == input_bodies[row["receipt_handle"]] for row in retries
    )


def test_drain_retries_writes_one_dead_letter_per_failed_message(
    spark, awkward_dir, tmp_path
):
    dlq_df = outcomes.drain_retries(spark, awkward_dir, tmp_path).filter(
        "outcome = 'dlq'"
    )
    assert column(
        read_output_rows(spark, tmp_path, "dead_letters"), "message_id"
    ) == column(dlq_df, "message_id")


def test_redriven_documents_are_resent_once_or_parked(spark, awkward_dir, tmp_path):
    rows_by_action = group_by_key(
        rows(recovery.redrive_dead_letters(spark, awkward_dir, tmp_path)), "action"
    )
    assert_dataframes_equal(
        read_message_bodies(spark, tmp_path, "outbox/work"),
        [{"s3_keys": [row["s3_key"]]} for row in rows_by_action["resend"]],
    )
    assert_dataframes_equal(
        read_output_rows(spark, tmp_path, "parked_documents"), rows_by_action["park"]
    )
    assert read_output_rows(spark, tmp_path, "quarantine/document_letters")


def test_redriven_chunks_are_written_to_outbox_and_marked_enqueued(
    spark, awkward_dir, tmp_path
):
    actions_df = recovery.redrive_chunk_letters(spark, awkward_dir, tmp_path)
    resent_keys = column(actions_df.filter("action = 'resend'"), "chunk_key")
    assert_dataframes_equal(
        read_message_bodies(spark, tmp_path, "outbox/chunks"),
        [{"s3_key": key} for key in resent_keys],
    )
    statuses = {
        row["chunk_key"]: row["status"]
        for row in read_output_rows(spark, tmp_path, "chunk_registry")
    }
    assert {statuses[key] for key in resent_keys} == {"enqueued"}


def test_stuck_documents_are_requeued_or_dead_lettered(spark, awkward_dir, tmp_path):
    rows_by_action = group_by_key(
        rows(recovery.reclaim_stuck_documents(spark, awkward_dir, tmp_path)), "action"
    )
    for table, field, action in (
        ("outbox/work", "s3_keys", "requeue"),
        ("dead_letters", "failed_keys", "dead_letter"),
    ):
        assert column(read_message_bodies(spark, tmp_path, table), field) == [
            [key] for key in column(rows_by_action[action], "s3_key")
        ]


def test_ocr_processes_only_new_or_changed_scans(spark, tmp_path):
    def run_ocr(first_page: bytes) -> list[tuple]:
        content = assemble(
            make_page_objects(first_page, b"(typed) Tj", b"/Im1 Do %kept", b"/Im1 Do")
        )
        data_dir = write_tables(tmp_path / "data", pdf_objects=[("a", at(0), content)])
        pdfs.route_pages_to_ocr(spark, data_dir, tmp_path)
        settings = Settings(recognizer="tests.pdf_samples:load_stub_recognizer")
        ocr_df = pdfs.recognize_scanned_pages(spark, data_dir, tmp_path, settings)
        return sorted(ocr_df.select("page_num", "text").collect())

    assert run_ocr(b"/Im1 Do %old") == [(0, "old"), (2, "kept")]
    assert run_ocr(b"/Im1 Do %rescanned") == [(0, "old"), (0, "rescanned"), (2, "kept")]
    assert column(
        read_output_rows(spark, tmp_path, "quarantine/scanned_pages"), "page_num"
    ) == [3]
    with pytest.raises(ValueError, match="recognizer"):
        pdfs.recognize_scanned_pages(spark, tmp_path)
