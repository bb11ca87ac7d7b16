"""Tests for jobs that look up payloads by key, with input on a file system that only Spark's readers can access."""

from __future__ import annotations

import pytest

from quiremill.operators import joins
from quiremill.plans import audits, chunks, maintenance, next_stage, outcomes
from tests.helpers import assert_dataframes_equal, rows


@pytest.fixture(scope="module")
def mounted_dir(spark, awkward_dir):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./data", f"file://{awkward_dir}"
    )
    return "viewfs://tables/data"


@pytest.mark.parametrize(
    "job",
    [
        audits.reassemble_pdfs,
        chunks.latest_stored_pages,
        chunks.write_page_chunks,
        maintenance.compact_chunks,
        maintenance.purge_failed_pages,
        next_stage.consume_announced_chunks,
        outcomes.key_results,
    ],
    ids=lambda job: job.__name__,
)
def test_remote_and_local_input_produce_same_results(
    spark, awkward_dir, mounted_dir, monkeypatch, side_by_side, job
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    remote_rows, local_rows = side_by_side(
        lambda job: [
            rows(job(spark, input_dir)) for input_dir in (mounted_dir, awkward_dir)
        ]
    )
    assert local_rows
    assert_dataframes_equal(remote_rows, local_rows)
