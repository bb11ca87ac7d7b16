"""Test the CLI and run the jobs it exposes on empty input."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq
import pytest

from quiremill import cli
from tests.helpers import at, rows, write_tables

RAW_FILE_JOBS = (
    "import_inventory_files",
    "import_manifest_files",
    "stream_message_intake",
)
JOBS_WITHOUT_MODEL = {
    name: job
    for name, job in cli.get_jobs().items()
    if name != "recognize_scanned_pages"
}


def test_rejects_invalid_setting(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["pack_pages", "--data-dir", "anywhere", "--chunk-bytes", "0"])
    assert "chunk_bytes must be at least 1" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", JOBS_WITHOUT_MODEL.values(), ids=list(JOBS_WITHOUT_MODEL)
)
def test_empty_input_produces_no_rows(spark, tmp_path, side_by_side, job):
    empty_files_dir = tmp_path / "files"
    empty_tables_dir = write_tables(tmp_path / "tables")
    empty_files_dir.mkdir()

    def run(job) -> list[dict]:
        return rows(
            job(
                spark,
                empty_files_dir if job.__name__ in RAW_FILE_JOBS else empty_tables_dir,
            )
        )

    assert side_by_side(run) == []
