"""Compare job output with the reference SQL on the sample and edge-case tables."""

from __future__ import annotations

import pytest

from quiremill.plans import (
    chunks,
    maintenance,
    state,
)
from quiremill.streaming import intake, pages
from tests.helpers import assert_dataframes_equal, rows


def test_streaming_ingest_state_matches_reference(spark, data_dir, defined):
    state_df = intake.ingest_stream(spark, data_dir)
    assert_dataframes_equal(state_df.drop("last_error"), defined("ingested_state"))


def test_compacted_rows_match_reference(spark, data_dir, defined):
    compacted = rows(maintenance.compact_chunks(spark, data_dir))
    assert all(
        (row.pop("chunk_key") != row["old_chunk_key"]) == row["moved"]
        for row in compacted
    )
    assert_dataframes_equal(compacted, defined("compacted_rows"))
