"""Streams across batch borders, restarts and late arrivals."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from quiremill.settings import Settings
from quiremill.sinks.tables import Table
from quiremill.streaming import intake, pages, updates
from quiremill.workspace import Workspace
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    make_arrow_table,
    assert_dataframes_equal,
    at,
    column,
    make_delivery,
    group_by_key,
    get_lane,
    rows,
    read_input_rows,
    update,
    write_tables,
    read_output_rows,
)
from tests.pdf_samples import make_text_pdf


def append_input_file(data_dir, name: str, records: list[tuple]) -> None:
    """Add a complete file to a table that is a folder."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, records), folder / ".draft")
    (folder / ".draft").rename(folder / f"{time.time_ns()}.parquet")


@pytest.mark.parametrize(
    "job",
    [
        updates.stream_state,
        updates.stream_metrics,
        updates.stream_stalled_work,
        pages.stream_chunk_handoff,
        pages.stream_completion_events,
    ],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_a_stop_in_every_batch_changes_nothing(
    spark, data_dir, defined, tmp_path, with_stops, side_by_side, job
):
    result, stops = side_by_side(
        lambda job: with_stops(partial(job, spark, data_dir), tmp_path / job.__name__)
    )
    assert stops >= 3
    assert_dataframes_equal(result, defined(job.__name__))


@pytest.mark.parametrize(
    "job",
    [
        intake.ingest_stream,
        updates.stream_state,
        updates.stream_metrics,
        updates.stream_stalled_work,
        pages.stream_pack_pages,
        pages.stream_chunk_handoff,
        pages.stream_completion_events,
    ],
    ids=lambda job: job.__name__,
)
def test_a_single_file_that_has_grown_gives_the_result_of_a_fresh_run(
    spark, tmp_path, side_by_side, job
):
    tables = generate_edge_case_tables(2)
    early = {
        name: own if name in ("pdf_objects", "file_state") else own[::9]
        for name, own in tables.items()
    }

    def run_both_ways(job) -> list:
        folder = tmp_path / job.__name__
        job(spark, write_tables(folder / "data", **early), folder / "a")
        data_dir = write_tables(folder / "data", **tables)
        # A page's place in the packing depends on the order of arrival.
        return [
            rows(job(spark, data_dir, folder / output).drop("chunk_no", "slot"))
            for output in "ab"
        ]

    assert_dataframes_equal(*side_by_side(run_both_ways))


def done(key: str, total_pages: int) -> tuple:
    return key, "done", 0, total_pages, total_pages, None, None


def test_a_completion_is_sent_once_whether_text_or_state_comes_first(spark, tmp_path):
    def announced_after(states: list[tuple], texts: list[tuple]) -> list[str]:
        append_input_file(tmp_path, "file_state", states)
        if texts:
            append_input_file(
                tmp_path, "page_texts", [(*page, "text", at(0)) for page in texts]
            )
        return column(
            pages.stream_completion_events(spark, tmp_path, tmp_path / "output"),
            "s3_key",
        )

    assert (
        announced_after(
            [done("state first", 2)], [("state first", 0), ("text first", 0)]
        )
        == []
    )
    assert announced_after([done("text first", 1)], []) == ["text first"]
    assert announced_after([], [("state first", 1), ("text first", 0)]) == [
        "state first",
        "text first",
    ]


def test_a_running_stream_notices_new_state_and_a_grown_file(spark, tmp_path):
    def write_texts(*keys: str) -> None:
        pq.write_table(
            make_arrow_table("page_texts", [(key, 0, "text", at(0)) for key in keys]),
            tmp_path / ".draft",
        )
        (tmp_path / ".draft").rename(tmp_path / "page_texts.parquet")

    append_input_file(tmp_path, "file_state", [done("state first", 1)])
    write_texts("text first")
    output = tmp_path / "output"
    waiting, outbox = (
        Table(spark, output / name, "s3_key string")
        for name in ("waiting_pages", "outbox/completions")
    )
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            pages.stream_completion_events,
            spark,
            tmp_path,
            output,
            Settings(poll_seconds=1),
        )

        def wait_for(table: Table, key: str) -> None:
            deadline = time.monotonic() + 120
            while key not in column(table.read(), "s3_key"):
                assert not running.done() and time.monotonic() < deadline
                time.sleep(0.3)

        try:
            wait_for(waiting, "text first")
            append_input_file(tmp_path, "file_state", [done("text first", 1)])
            wait_for(outbox, "text first")
            write_texts("text first", "state first")
            wait_for(outbox, "state first")
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert column(running.result(), "s3_key") == ["state first", "text first"]


def test_open_chunks_survive_batches_and_stops(spark, data_dir, tmp_path, with_stops):
    result, stops = with_stops(
        partial(pages.stream_pack_pages, spark, data_dir), tmp_path
    )
    results = rows(result)
    assert stops >= 3
    assert sorted(
        (row["chunk_key"], row["row_no"], row["lane"], row["page_size"])
        for row in results
    ) == sorted(
        (
            row["chunk_key"],
            row["row_no"],
            get_lane(row["doc_id"]),
            len(row["page_bytes"]) + 1_360,
        )
        for row in read_input_rows(data_dir, "chunk_pages")
    )
    for lane in group_by_key(results, "lane").values():
        chunks = group_by_key(sorted(lane, key=lambda row: row["slot"]), "chunk_no")
        assert sorted(chunks) == list(range(len(chunks)))
        for number, members in chunks.items():
            sizes = [row["page_size"] for row in members]
            assert column(members, "slot") == list(range(len(members)))
            assert sum(sizes[:-1]) < 65_536 and (
                sum(sizes) >= 65_536 or number == len(chunks) - 1
            )


def test_an_alert_is_raised_when_due_and_taken_back_by_a_late_event(spark, tmp_path):
    def alerts_after(*events: tuple) -> list[int]:
        append_input_file(tmp_path, "state_events", list(events))
        return column(
            updates.stream_stalled_work(spark, tmp_path, tmp_path / "output"),
            "event_id",
        )

    assert alerts_after(update(1, "start", 10), update(2, "ping", 70, key="b")) == []
    assert alerts_after(update(3, "ping", 71, key="b")) == [1]
    assert alerts_after(update(4, "done", 70)) == []


def test_a_late_done_can_unset_the_page_counter_without_a_look_at_the_log(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Workspace, "input")

    def counter_after(*events: tuple) -> list:
        append_input_file(tmp_path, "state_events", list(events))
        return column(
            updates.stream_state(spark, tmp_path, tmp_path / "output"),
            "pages_processed",
        )

    assert counter_after(
        *[
            update(n, kind, n)
            for n, kind in enumerate(["done", "fail", "start", "done"])
        ]
    ) == [0]
    assert counter_after(update(9, "done", 1.5)) == [None]
    assert "RocksDB" in (tmp_path / "output/checkpoints/state/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_captured_deliveries_are_typed_and_kept_once(spark, tmp_path, with_stops):
    attributes = {
        "ApproximateReceiveCount": "2",
        "SentTimestamp": "1741564800001",
        "SenderId": "s",
    }
    first = dict(
        MessageId="m",
        ReceiptHandle="h1",
        Body="",
        ReceivedAt="2025-03-10T00:00:01.000002Z",
    )
    second = dict(
        MessageId="m",
        ReceiptHandle="h2",
        Attributes=attributes,
        ReceivedAt="2025-03-10T00:00:40Z",
    )
    capture = tmp_path / "capture"
    capture.mkdir()
    for number, captured in enumerate([first, second, first]):
        (capture / f"{number}.json").write_text(
            json.dumps(captured) + '\n{"ReceiptHandle": "h2", "Bo\n'
        )

    result, stops = with_stops(
        partial(intake.stream_message_intake, spark, capture), tmp_path
    )
    assert stops == 6
    assert sorted(tuple(row.values()) for row in rows(result)) == [
        ("h1", "m", "", 1, None, None, at(1.000002)),
        ("h2", "m", None, 2, at(0.001), "s", at(40)),
    ]
    assert read_output_rows(spark, tmp_path, "quarantine/captured_lines") == [
        {"line": '{"ReceiptHandle": "h2", "Bo'}
    ]


def test_a_running_ingest_serves_deliveries_as_they_arrive(spark, tmp_path):
    append_input_file(
        tmp_path,
        "pdf_objects",
        [("a", at(0), make_text_pdf("1", "2")), ("b", at(0), make_text_pdf("1"))],
    )
    append_input_file(tmp_path, "queue_messages", [make_delivery("1", ["a", "gone"])])
    state = Table(spark, tmp_path / "output/file_state")

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            intake.ingest_stream,
            spark,
            tmp_path,
            tmp_path / "output",
            Settings(poll_seconds=1),
        )

        def wait_for_batches(count: int) -> None:
            deadline = time.monotonic() + 180
            while (
                len(state.commits()) < count
                and not running.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)

        try:
            wait_for_batches(1)
            append_input_file(
                tmp_path,
                "queue_messages",
                [
                    make_delivery("1", ["a", "gone"]),
                    make_delivery("2", ["a", "b", "gone"], 5),
                ],
            )
            wait_for_batches(2)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()

    final = running.result().select("s3_key", "status", "attempts", "stored_pages")
    assert sorted(final.collect()) == [
        ("a", "done", 0, 2),
        ("b", "done", 0, 1),
        ("gone", "failed", 2, 0),
    ]
