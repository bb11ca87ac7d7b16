"""Tests for parallel bin packing against a sequential reference implementation."""

from __future__ import annotations

import json
import random
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quiremill.operators.packing import (
    CloseAtLimit,
    StayWithinLimits,
    Transfer,
    get_last_bins,
    pack_bins,
)
from quiremill.plans.chunks import write_page_chunks
from quiremill.plans.inventory import enqueue_inventory
from quiremill.settings import Settings
from tests.helpers import (
    assert_dataframes_equal,
    column,
    group_by_key,
    get_lane,
    rows,
    read_output_rows,
)

RULES = [
    CloseAtLimit(100),
    CloseAtLimit(2_500),
    StayWithinLimits(100, 4),
    StayWithinLimits(4_000, 90),
]


def pack_sequentially(rule, sizes: list[int]) -> list[tuple[int, int, int]]:
    """Return (bin number, running bin size including the item, index within the bin) for each item."""
    assignments = []
    bin_no = 0
    bin_size = 0
    item_count = 0
    for item_size in sizes:
        if isinstance(rule, CloseAtLimit):
            is_full = bin_size >= rule.limit
        else:
            is_full = item_count > 0 and (
                bin_size + item_size > rule.limit or item_count == rule.max_items
            )
        if is_full:
            bin_no, bin_size, item_count = bin_no + 1, 0, 0
        bin_size = bin_size + item_size
        item_count = item_count + 1
        assignments.append((bin_no, bin_size, item_count - 1))
    return assignments


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.builds(CloseAtLimit, st.integers(1, 60))
    | st.builds(StayWithinLimits, st.integers(1, 60), st.integers(1, 9)),
    st.lists(
        st.lists(st.integers(0, 25), min_size=1, max_size=7), min_size=2, max_size=7
    ),
)
def test_composed_transfers_match_sequential_final_bin_state(rule, slices):
    first, *rest = (Transfer.of_items(rule, np.cumsum([0, *sizes])) for sizes in slices)
    bin_no, bin_size, slot = pack_sequentially(rule, sum(slices, []))[-1]
    state_after_first = first.apply(np.zeros((1, 3), dtype=int))
    assert reduce(Transfer.then, rest).apply(state_after_first).tolist() == [
        [bin_no, bin_size, slot + 1]
    ]


@pytest.mark.parametrize("rule", RULES, ids=repr)
def test_incremental_sliced_packing_matches_sequential_packing(spark, rule):
    rng = random.Random(5)
    items = [
        (rng.choice("aaaabc"), seq_no, rng.choice([1, 7, 20, 33, 150]))
        for seq_no in range(1_200)
    ]
    expected = [
        dict(
            lane=lane,
            turn=seq_no,
            size=size,
            bin_no=bin_no,
            running_size=running_size,
            slot=slot,
        )
        for lane_items in group_by_key(items, lambda item: item[0]).values()
        for (lane, seq_no, size), (bin_no, running_size, slot) in zip(
            lane_items, pack_sequentially(rule, [item[2] for item in lane_items])
        )
    ]
    items_df = spark.createDataFrame(
        rng.sample(items, len(items)), "lane string, turn long, size long"
    )
    first_batch_df = pack_bins(items_df.filter("turn < 100"), ["turn"], "size", rule)
    second_batch_df = pack_bins(
        items_df.filter("turn >= 100"),
        ["turn"],
        "size",
        rule,
        get_last_bins(first_batch_df),
        slice_items=60,
        fan_in=3,
    )
    assert_dataframes_equal(rows(first_batch_df) + rows(second_batch_df), expected)


@pytest.mark.parametrize("limit", [20_000, Settings().chunk_bytes])
def test_written_chunks_match_sequential_packing(spark, data_dir, defined, limit):
    pages = sorted(
        defined("latest_copies"), key=lambda page: (page["doc_id"], page["page_number"])
    )
    for group in group_by_key(pages, lambda page: get_lane(page["doc_id"])).values():
        sizes = [len(page["page_bytes"]) + 1_360 for page in group]
        for page, assignment in zip(
            group, pack_sequentially(CloseAtLimit(limit), sizes)
        ):
            page["chunk"] = get_lane(page["doc_id"]), assignment[0]
    expected = [
        {
            "lane": lane,
            "chunk_no": chunk_no,
            "pages": len(group),
            "documents": len({page["doc_id"] for page in group}),
            "payload_bytes": sum(len(page["page_bytes"]) for page in group),
        }
        for (lane, chunk_no), group in group_by_key(pages, "chunk").items()
    ]
    chunks = rows(
        write_page_chunks(spark, data_dir, settings=Settings(chunk_bytes=limit))
    )
    assert len({chunk.pop("chunk_key") for chunk in chunks}) == len(chunks)
    assert_dataframes_equal(chunks, expected)


def test_chunk_keys_are_deterministic(spark, awkward_dir):
    assert_dataframes_equal(
        write_page_chunks(spark, awkward_dir), write_page_chunks(spark, awkward_dir)
    )


def test_work_messages_respect_key_count_and_body_size_limits(
    spark, awkward_dir, tmp_path
):
    def enqueue_and_read_bodies(subdir: str, settings: Settings) -> list[str]:
        enqueue_inventory(spark, awkward_dir, tmp_path / subdir, settings)
        return column(read_output_rows(spark, tmp_path / subdir, "outbox/work"), "body")

    def extract_keys(bodies: list[str]) -> list[str]:
        return [key for body in bodies for key in json.loads(body)["s3_keys"]]

    bodies = enqueue_and_read_bodies(
        "tight", Settings(max_message_keys=3, max_body_bytes=60)
    )
    assert max(len(body.encode()) for body in bodies) <= 60
    assert max(len(extract_keys([body])) for body in bodies) == 3
    oversize_keys = column(
        read_output_rows(spark, tmp_path / "tight", "quarantine/oversize_keys"),
        "s3_key",
    )
    assert all(len(key.encode()) > 40 for key in oversize_keys)
    assert sorted(extract_keys(bodies) + oversize_keys) == sorted(
        extract_keys(enqueue_and_read_bodies("roomy", Settings()))
    )
