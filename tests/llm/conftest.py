from __future__ import annotations

import duckdb
import pytest

from quiremill.definitions import get_sql_definition
from quiremill.llm import documents
from quiremill.sources.tables import table_path
from tests.helpers import configured


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that joins use the same strategy as on a large corpus."""
    monkeypatch.setattr(documents, "BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def stated(given_dir):
    """Return a function that runs a named SQL definition on the sample corpus in DuckDB and returns its rows."""
    connection = duckdb.connect()
    for name in ("embeddings", "pages"):
        connection.read_parquet(table_path(given_dir, name)).create_view(name)
    return (
        lambda name: connection.sql(get_sql_definition(name))
        .to_arrow_table()
        .to_pylist()
    )
