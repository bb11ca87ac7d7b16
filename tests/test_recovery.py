"""Tests for recovery and idempotency: a job interrupted after any write, or run twice, must match a single run."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter

import pytest
from quiremill.operators import routing
from quiremill.operators.messages import decode_deliveries
from quiremill.operators.pdfs import splitter
from quiremill.plans import (
    audits,
    chunks,
    maintenance,
    manifest,
    state,
)
from quiremill.settings import Settings
from quiremill.sinks.tables import Table
from quiremill.workspace import Workspace
from tests.helpers import (
    assert_dataframes_equal,
    at,
    column,
    make_delivery,
    rows,
    update,
    write_tables,
)

NONDETERMINISTIC_COLUMNS = (
    "draft_key",
    "stored_at",
    "written_at",
    "sent_at",
    "ts",
    "last_updated",
    "dead_at",
)
NONDETERMINISTIC_COLUMNS += ("began_at", "event_time", "logged_at")
SHARED_TABLES = (
    "outbox/",
    "dead_letters",
    "file_state",
    "chunk_registry",
    "chunk_catalogue",
    "manifest",
    "text_",
)
SHARED_TABLES += ("state_events", "page_text_records", "scanned_pages")


def contents(
    spark, output_dir, prefixes: tuple[str, ...] = ("",)
) -> dict[str, Counter]:
    """Return the rows of each output table matching `prefixes`, excluding write timestamps and draft keys."""
    table_names = {
        str(marker.parent.parent.relative_to(output_dir))
        for marker in output_dir.glob("**/_SUCCESS")
    }
    formats = {"manifest": "text"}
    tables = {
        name: Table(spark, output_dir / name, format=formats.get(name, "parquet"))
        for name in table_names
    }
    if "file_state" in tables:
        tables["file_state"] = Workspace(spark, None, output_dir).state
    return {
        name: Counter(map(repr, rows(table.read().drop(*NONDETERMINISTIC_COLUMNS))))
        for name, table in tables.items()
        if name.startswith(prefixes)
    }


def test_only_failed_keys_are_retried(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        queue_messages=[
            make_delivery("1", ["good", "flaky"]),
            make_delivery("2", ["bad"]),
        ],
    )
    keys_per_attempt = []

    def process(keys_df):
        keys_per_attempt.append(column(keys_df, "s3_key"))
        successful_keys = {"good", "flaky"} if len(keys_per_attempt) > 1 else {"good"}
        verdicts = [
            (key, "ok" if key in successful_keys else "missing")
            for key in keys_per_attempt[-1]
        ]
        return spark.createDataFrame(verdicts, ["s3_key", "verdict"])

    result_df = routing.process_with_retries(
        decode_deliveries(Workspace(spark, data_dir).input("queue_messages")),
        process,
        Settings(),
    )
    assert sorted(result_df.select("rounds", "disposition").collect()) == [
        (2, "ack"),
        (3, "dlq"),
    ]
    assert keys_per_attempt == [["bad", "flaky", "good"], ["bad", "flaky"], ["bad"]]


def test_merge_state_events_resumes_from_previous_merge(spark, tmp_path):
    events = [
        update(1, "start", 0),
        update(2, "page", 1),
        update(3, "page", 2),
        update(4, "start", 3, key="b"),
    ]
    state.merge_state_events(
        spark,
        write_tables(tmp_path / "early", state_events=events[:2]),
        tmp_path / "output",
    )
    merged_df = state.merge_state_events(
        spark,
        write_tables(tmp_path / "late", state_events=events * 2),
        tmp_path / "output",
    )
    assert sorted(
        merged_df.select("s3_key", "pages_processed", "change").collect()
    ) == [
        ("a", 2, "updated"),
        ("b", 0, "inserted"),
    ]


def test_purge_and_compaction_preserve_pages_and_keep_registry_in_sync(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, awkward_dir, tmp_path)
    failed_df = (
        workspace.state.read()
        .filter("status = 'failed'")
        .selectExpr("s3_key as doc_id")
    )

    def get_retained_pages():
        retained_df = workspace.chunks.pages().join(failed_df, "doc_id", "left_anti")
        return rows(
            retained_df.groupBy("doc_id", "page_number").agg({"written_at": "max"})
        )

    def count_findings():
        return Counter(
            column(audits.reconcile_chunks(spark, awkward_dir, tmp_path), "finding")
        )

    pages_before = get_retained_pages()
    findings_before = count_findings()
    purged = rows(
        maintenance.purge_failed_pages(spark, awkward_dir, tmp_path).filter(
            "action = 'removed'"
        )
    )
    moved = rows(
        maintenance.compact_chunks(spark, awkward_dir, tmp_path).filter("moved")
    )
    assert_dataframes_equal(get_retained_pages(), pages_before)
    assert count_findings()["unregistered"] <= findings_before["unregistered"]

    obsolete_keys = {*column(purged, "chunk_key"), *column(moved, "old_chunk_key")}
    assert moved and not obsolete_keys & set(
        column(workspace.registry.read(), "chunk_key")
    )
    unused_now, unused_later = (
        set(
            column(
                maintenance.list_unused_chunk_files(
                    spark, awkward_dir, tmp_path, Settings(now=now)
                ),
                "file_key",
            )
        )
        for now in (
            None,
            (dt.datetime.now(dt.UTC) + dt.timedelta(hours=25)).isoformat(),
        )
    )
    assert obsolete_keys <= unused_later and obsolete_keys - unused_now == {
        key for key in obsolete_keys if (tmp_path / key).exists()
    }
    assert rows(workspace.chunk_outbox.read()) == []
