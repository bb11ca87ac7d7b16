"""Compare sketch estimates with exact results, and validate the output of the ML models."""

from __future__ import annotations

import datetime as dt
import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

from quiremill.plans import failures, metrics
from tests.helpers import (
    at,
    column,
    group_by_key,
    get_lane,
    rows,
    read_input_rows,
    update,
    write_tables,
    read_output_rows,
)


def to_utc_date(timestamp: dt.datetime) -> dt.date:
    return timestamp.astimezone(dt.UTC).date()


def assert_quantile(estimate, values: list, percentile: int) -> None:
    values = sorted(values)
    target_rank = len(values) * percentile / 100
    tolerance = 0.005 * len(values) + 1
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def assert_hot_keys(estimates: list[dict], counts: Counter) -> None:
    total = counts.total()
    assert {key for key, count in counts.items() if count >= total / 1_000} <= set(
        column(estimates, "s3_key")
    )
    for row in estimates:
        assert row["total"] == total and counts[row["s3_key"]] >= total / 2_000
        assert abs(row["occurrences"] - counts[row["s3_key"]]) <= total / 2_000


def test_distinct_documents(spark, data_dir):
    events_by_day = group_by_key(
        read_input_rows(data_dir, "state_events"),
        lambda event: to_utc_date(event["event_time"]),
    )
    estimates = rows(metrics.approx_distinct_documents(spark, data_dir))
    assert column(estimates, "day") == sorted(events_by_day)
    for row in estimates:
        for name, window_days in (("documents", 1), ("documents_7d", 7)):
            exact = len(
                {
                    e["s3_key"]
                    for day in events_by_day
                    if 0 <= (row["day"] - day).days < window_days
                    for e in events_by_day[day]
                }
            )
            assert abs(row[name] - exact) <= max(2, 0.05 * exact)


def test_latency_quantiles(spark, data_dir, defined):
    finished = [
        attempt
        for attempt in defined("processing_attempts")
        if attempt["outcome"] != "open"
    ]
    groups = group_by_key(
        finished, lambda attempt: (to_utc_date(attempt["ended_at"]), attempt["outcome"])
    )
    estimates = rows(metrics.approx_latency_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        latencies = column(groups[row["day"], row["outcome"]], "seconds")
        assert row["attempts"] == len(latencies)
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}"], latencies, percentile)


def test_page_size_quantiles(spark, data_dir):
    pages_by_lane = group_by_key(
        read_input_rows(data_dir, "chunk_pages"), lambda page: get_lane(page["doc_id"])
    )
    estimates = rows(metrics.approx_page_size_quantiles(spark, data_dir))
    assert column(estimates, "lane") == sorted(pages_by_lane)
    for row in estimates:
        sizes = [len(page["page_bytes"]) for page in pages_by_lane[row["lane"]]]
        assert (row["pages"], row["total_bytes"], row["max_bytes"]) == (
            len(sizes),
            sum(sizes),
            max(sizes),
        )
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}_bytes"], sizes, percentile)


def test_retry_predictions_cover_recent_failures(spark, data_dir):
    events = {
        event["event_id"]: event for event in read_input_rows(data_dir, "state_events")
    }.values()
    cutoff = max(event["event_time"] for event in events) - dt.timedelta(days=7)
    sorted_events = sorted(
        events, key=lambda event: (event["event_time"], event["event_id"])
    )
    labels = {
        event["event_id"]: next_event and next_event["kind"] == "done"
        for outcomes in group_by_key(
            [e for e in sorted_events if e["kind"] in ("done", "fail")], "s3_key"
        ).values()
        for event, next_event in zip(outcomes, [*outcomes[1:], None])
        if event["kind"] == "fail" and event["event_time"] >= cutoff
    }
    predictions = rows(failures.predict_retry_success(spark, data_dir))
    assert sorted((row["event_id"], row["label"]) for row in predictions) == sorted(
        labels.items()
    )
    assert all(0 <= row["probability"] <= 1 for row in predictions)


def test_retry_predictions_beat_base_rate_on_held_out_failures(
    spark, large_dir, tmp_path
):
    held_out = rows(
        failures.predict_retry_success(spark, large_dir, tmp_path).filter(
            "label is not null"
        )
    )
    (overall,) = (
        row
        for row in read_output_rows(spark, tmp_path, "retry_model")
        if row["cause"] is None
    )
    baseline_brier_score = mean(
        (row["label"] - overall["recovered"] / overall["retried"]) ** 2
        for row in held_out
    )
    assert (
        mean((row["label"] - row["probability"]) ** 2 for row in held_out)
        <= 0.85 * baseline_brier_score
    )


def test_errors_cluster_by_template_and_new_cluster_is_flagged(spark, tmp_path):
    # These error messages are synthetic.
    templates = [
        "fetch failed: status {n} for '{name}'",
        "fetch failed: no answer after {n} ms for '{name}'",
        "upload failed: status {n}, request {n}",
        "Zeitüberschreitung beim Lesen von Knoten node-{n}.invalid",
    ]
    rng = random.Random(2)
    events = []
    template_by_id = {}
    for event_id in range(600):
        template_by_id[event_id] = rng.choice(templates)
        name = rng.choice(
            ["x/a.pdf"] * 6 + ["x/My old report (1).pdf", "x/final draft of it.pdf"]
        )
        stack_trace = rng.choice(
            [""] * 8
            + [f"\n  in {step} at line {event_id}" * 30 for step in ("load", "send")]
        )
        error = (
            template_by_id[event_id].format(n=rng.randrange(999), name=name)
            + stack_trace
        )
        events.append(update(event_id, "fail", event_id * 3_000, error=error))
    template_by_id[600] = "disk quota exceeded on volume 3"
    events.append(update(600, "fail", 600 * 3_000, error=template_by_id[600]))

    data_dir = write_tables(tmp_path / "data", state_events=events + events[:50])
    clusters = rows(failures.cluster_error_texts(spark, data_dir, tmp_path))
    events_by_cluster = group_by_key(
        read_output_rows(spark, tmp_path, "failure_families"), "family_id"
    )
    clustered_event_ids = sorted(
        column(members, "event_id") for members in events_by_cluster.values()
    )
    assert clustered_event_ids == sorted(
        group_by_key(template_by_id, template_by_id.get).values()
    )
    assert [row["template"] for row in clusters if row["is_new"]] == [
        "disk quota exceeded on volume *"
    ]


def test_identifier_heavy_errors_form_separate_clusters(spark, tmp_path):
    # These error messages are synthetic.
    errors = [
        "KeyError('Root')",
        "zlib.error(-3)",
        "java.lang.OutOfMemoryError: Java heap space",
    ]
    errors += [
        "ssl.SSLError: certificate verify failed",
        "503 Slow Down",
        "KeyError('Kids')",
        *["404"] * 9,
    ]
    events = [
        update(event_id, "fail", event_id, error=error)
        for event_id, error in enumerate(errors)
    ]
    clusters_df = failures.cluster_error_texts(
        spark, write_tables(tmp_path, state_events=events)
    )
    expected = {
        "KeyError *": 2,
        "zlib.error *": 1,
        errors[2]: 1,
        errors[3]: 1,
        "* Slow Down": 1,
        "*": 9,
    }
    assert dict(clusters_df.select("template", "failures").collect()) == expected


def test_error_cluster_sizes_match_masked_cause_counts(spark, large_dir):
    clusters_df = failures.cluster_error_texts(spark, large_dir)
    assert column(clusters_df, "failures") == column(
        failures.failure_causes(spark, large_dir), "failures"
    )
