from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from quiremill.definitions import get_sql_definition
from quiremill.session import build_session
from quiremill.sinks.tables import Table
from quiremill.sources.tables import SCHEMAS, table_path
from tests import pdf_samples
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import read_input_rows, write_tables
from tests.pdf_samples import reference_read_pdf

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving and a half-hour offset to verify that no result depends on the session's zone.
    config = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    # Pickle by value so that tasks can use the stub recognizer regardless of the working directory.
    cloudpickle.register_pickle_by_value(pdf_samples)
    session = build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(int(os.environ.get("TEST_SEED", "1"))),
    )


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def given_dir():
    return _sample_dir(os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of a sample dataset large enough for model training."""
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session", params=["given", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def naive_pdfs(data_dir):
    """Parse each PDF object with the reference reader and return the results by S3 key."""
    return {
        row["s3_key"]: reference_read_pdf(row["content"])
        for row in read_input_rows(data_dir, "pdf_objects")
    }


@pytest.fixture(scope="session")
def defined(data_dir, naive_pdfs):
    """Return a function that runs a named SQL definition on the input tables in DuckDB and returns its rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    verdicts = [
        {"s3_key": key, "verdict": pdf.verdict, "pages": pdf.page_count}
        for key, pdf in naive_pdfs.items()
    ]
    connection.register("pdf_verdicts", pa.Table.from_pylist(verdicts))
    return (
        lambda name: connection.sql(get_sql_definition(name))
        .to_arrow_table()
        .to_pylist()
    )


@pytest.fixture(scope="session")
def finished_work():
    return {}


@pytest.fixture
def side_by_side(request, finished_work):
    """Return a function that gets the result of `run_job(job)` for a test parametrized by `job`.

    Query planning dominates the runtime on small tables, so the first case runs all selected cases' jobs concurrently.
    """

    def get_group_key(item) -> tuple:
        return item.function, item.callspec.params.get("data_dir")

    def get_result(run_job):
        group_key = get_group_key(request.node)
        if group_key not in finished_work:
            cases = [
                item
                for item in request.session.items
                if hasattr(item, "callspec") and get_group_key(item) == group_key
            ]
            with ThreadPoolExecutor(6) as pool:
                finished_work[group_key] = {
                    case: pool.submit(run_job, case.callspec.params["job"])
                    for case in cases
                }
        return finished_work[group_key][request.node].result()

    return get_result


@pytest.fixture
def with_stops(monkeypatch):
    """Return a function that retries a job on an output directory, injecting a failure after each new batch commit.

    The function returns the result of the successful attempt and the number of injected failures.
    """
    original_write, watched_dirs = Table._write, []

    def write_then_fail(table, df, batch, *args, **kwargs):
        should_fail = (
            batch
            and any(f"{directory}/" in table.path for directory in watched_dirs)
            and not table.has(batch)
        )
        result = original_write(table, df, batch, *args, **kwargs)
        if should_fail:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return result

    def run_with_retries(
        job: Callable[[Path], object], output_dir: Path
    ) -> tuple[object, int]:
        watched_dirs.append(output_dir)
        for failure_count in range(30):
            try:
                return job(output_dir), failure_count
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
        raise AssertionError("the job makes no progress")

    monkeypatch.setattr(Table, "_write", write_then_fail)
    return run_with_retries
