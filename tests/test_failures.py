"""Test that bad documents fail in isolation with their original error, consistently across jobs. Files are synthetic."""

from __future__ import annotations

import gzip
import json
import zlib

import pyarrow.parquet as pq
import pytest
from quiremill.plans import (
    pdfs,
    state,
)
from quiremill.settings import Settings
from tests.helpers import at, column, rows, update, write_tables
from tests.pdf_samples import assemble


def test_text_metadata_and_ocr_routing_use_configured_splitter(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", pdf_objects=[("a", at(0), b"one\n\ntwo")]
    )
    settings = Settings(splitter="builtins:bytes.splitlines")
    page_text_df = pdfs.extract_page_text(spark, data_dir, settings)
    assert page_text_df.select("page_num", "text").collect() == [
        (0, "one"),
        (1, ""),
        (2, "two"),
    ]
    assert column(
        pdfs.extract_pdf_metadata(spark, data_dir, None, settings), "pages"
    ) == [3]
    assert pdfs.route_pages_to_ocr(spark, data_dir, None, settings).collect() == [
        ("a", 2, 0, 1, [])
    ]


@pytest.mark.parametrize("stopping", [False, True])
def test_late_updates_are_merged_exactly_once(spark, tmp_path, with_stops, stopping):
    def merge_events(run_name: str, events: list[tuple]) -> list[int]:
        data_dir = write_tables(tmp_path / run_name, state_events=events)

        def run_job(output_dir):
            return column(
                state.merge_state_events(spark, data_dir, output_dir), "pages_processed"
            )

        return (
            with_stops(run_job, tmp_path / "output")[0]
            if stopping
            else run_job(tmp_path / "output")
        )

    first_event = update(9, "page", 9)
    same_time_lower_id = (*update(8, "page", 8)[:-1], at(9))
    assert merge_events("early", [first_event]) == [1]
    for run_name in ("late", "again"):
        assert merge_events(
            run_name, [first_event, same_time_lower_id, update(2, "page", 2)]
        ) == [3]
