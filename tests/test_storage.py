"""Tests for output tables, chunk files, object folders and raw text files."""

from __future__ import annotations

import datetime as dt
import gzip
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quiremill import files
from quiremill.plans.inventory import import_inventory_files
from quiremill.plans.manifest import append_manifest, import_manifest_files
from quiremill.session import materialize, run_concurrently, scratch_path, scratch_scope
from quiremill.settings import Settings
from quiremill.sinks.chunks import build_catalogue_entries
from quiremill.sinks.tables import KeyedTable, Table
from quiremill.sources.objects import ObjectFolder, Wanted
from quiremill.workspace import Workspace
from tests.awkward_tables import KEYS
from tests.helpers import column, configured, rows, read_input_rows

PAGE_SCHEMA = "doc_id string, page_number long, s3_source string, page_bytes binary"


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, tmp_path, "id long")
    assert rows(table.read()) == []
    table.append(spark.range(2), "first")
    assert column(table.append(spark.range(5, 9), "first"), "id") == [0, 1]
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).select(
                F.expr("if(id = 8, raise_error('broken'), id) as id")
            ),
            "second",
        )
    assert table.has("first") and not table.has("second")
    assert column(table.append_new(spark.range(4), "id"), "id") == [2, 3]

    snapshot_df = table.read()
    table.replace(spark.range(7, 8), "second")
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == (
        [0, 1, 2, 3],
        [7],
    )


@pytest.mark.parametrize("small_bytes", [0, 10**9])
def test_upsert_results_match_for_copy_on_write_and_merge_on_read(
    spark, tmp_path, small_bytes
):
    initial_df = spark.createDataFrame([("a", 0), ("b", 0)], "key string, value long")
    table = KeyedTable(
        spark,
        tmp_path,
        initial_df.schema,
        ["key"],
        initial_df,
        small_bytes,
        max_parts=2,
    )
    expected = {"a": 0, "b": 0}
    for i, (upsert_key, delete_key) in enumerate(
        [("c", "b"), ("b", "a"), ("a", "x"), ("d", "c"), ("a", "d")]
    ):
        changes_df = spark.createDataFrame(
            [(upsert_key, i, False), (delete_key, 0, True)], ["key", "value", "deleted"]
        )
        table.upsert(changes_df, f"batch-{i}")
        table.upsert(initial_df, "batch-0")
        expected = {
            key: value for key, value in expected.items() if key != delete_key
        } | {upsert_key: i}
        assert sorted(table.read().collect()) == sorted(expected.items())
    returned_keys = column(table.read_for(initial_df.filter("key = 'b'")), "key")
    assert returned_keys == (sorted(expected) if small_bytes else ["b"])
    assert [commit.whole for commit in table.commits()] == [
        small_bytes > 0 or n % 3 == 0 for n in range(5)
    ]


def test_chunk_files_roll_over_at_size_limit_and_are_hidden_until_commit(
    spark, tmp_path
):
    store = Workspace(spark, None, tmp_path / "out dir é").chunks
    records = [
        ("a", page_number, "s", bytes([page_number]) * 640) for page_number in range(5)
    ]
    pages_df = spark.createDataFrame(
        [*records[:4], ("bad", None, "s", None), records[4]], PAGE_SCHEMA
    ).coalesce(1)
    receipts_df = Table(spark, tmp_path / "receipts").append(
        store.write(pages_df, "run", F.lit(0), limit=4_000)
    )
    entries_df = build_catalogue_entries(receipts_df)
    assert rows(store.pages()) == [] and not list(tmp_path.glob("*/page-chunks/*"))
    assert column(store.listing(), "file_key") == column(entries_df, "draft_key")

    store.commit(entries_df, "run")
    row_counts = [
        pq.read_table(tmp_path / "out dir é" / key).num_rows
        for key in column(entries_df, "file_key")
    ]
    assert sorted(row_counts) == [1, 2, 2]
    committed_rows = (
        store.pages()
        .select("doc_id", "page_number", "s3_source", "page_bytes", "row_no")
        .collect()
    )
    assert sorted(committed_rows) == [(*record, record[1] % 2) for record in records]
    assert column(store.listing(), "file_key") == column(entries_df, "file_key")


def test_unfinished_run_blocks_other_jobs(spark, tmp_path):
    workspace = Workspace(spark, None, tmp_path)
    with pytest.raises(KeyError), workspace.run("ingest") as failed_run:
        raise KeyError
    with pytest.raises(RuntimeError, match="unfinished"), workspace.run("compact"):
        pass
    with workspace.run("ingest") as resumed_run:
        assert resumed_run == failed_run
    with workspace.run("compact") as next_run:
        assert next_run > resumed_run


EDGE_CASE_KEYS = [
    *KEYS,
    "",
    ".",
    "..",
    "+",
    "nul\0",
    "k/" * 900 + "k",
    "a.gz",
    "a" * 253 + "..",
    "a" * 253,
]
MISSING_KEYS = ["y", "a.pdf/b", "x/?.pdf", "x/A.pdf", "x%2Fa.pdf"]


def make_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], ["s3_key"])


def test_flat_layout_round_trips_any_key_without_collisions(spark, tmp_path):
    objects = {key: key.encode() * (len(key) % 3) for key in EDGE_CASE_KEYS}
    bucket = ObjectFolder(spark, tmp_path / "bucket", Settings(flat_objects=True))
    bucket.put(
        spark.createDataFrame(list(objects.items()), "s3_key string, content binary")
    )
    expected = objects | dict.fromkeys([*MISSING_KEYS, "./a.pdf", "x/../a.pdf"])
    assert sorted(
        bucket.fetch(Wanted.of(make_keys_df(spark, expected))).collect()
    ) == sorted((key, content, None) for key, content in expected.items())
    assert dict(bucket.fetch_all().drop("fetch_error").collect()) == objects
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


def test_nested_layout_uses_literal_paths_and_rejects_invalid_keys(spark, tmp_path):
    invalid_keys = {
        "",
        ".",
        "..",
        "nul\0",
        "/x/a.pdf",
        "x//a.pdf",
        "x/",
        "../up.pdf",
        "y/" + "ü" * 200 + ".pdf",
    }
    # Exclude "x" because its path would have to be both a file and a directory.
    objects = {
        key: key.encode()
        for key in EDGE_CASE_KEYS
        if key not in {*invalid_keys, "x", "k/" * 900 + "k"}
    }
    bucket = ObjectFolder(spark, tmp_path / "bucket")
    bucket.put(
        spark.createDataFrame(list(objects.items()), "s3_key string, content binary")
    )
    assert {key: (tmp_path / "bucket" / key).read_bytes() for key in objects} == objects

    fetched_rows = rows(
        bucket.fetch(
            Wanted.of(make_keys_df(spark, [*objects, *invalid_keys, *MISSING_KEYS]))
        )
    )
    assert {row["s3_key"]: row["content"] for row in fetched_rows} == dict.fromkeys(
        [*invalid_keys, *MISSING_KEYS]
    ) | objects
    assert {row["s3_key"] for row in fetched_rows if row["fetch_error"]} == invalid_keys
    with pytest.raises(Exception, match="names no file"):
        bucket.put(make_keys_df(spark, ["../up.pdf"]).withColumn("content", F.lit("")))
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


def test_append_io_does_not_grow_with_commit_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "SHELF_ENTRIES", 3)
    table = Table(spark, tmp_path, "id long")
    original_matching = files.matching
    original_load = Table._load
    io_counts = []

    def spy_matching(*args):
        io_counts[-1] += len(matches := original_matching(*args))
        return matches

    def spy_load(self, commits, schema=None):
        io_counts[-1] += len(commits)
        return original_load(self, commits, schema)

    monkeypatch.setattr(files, "matching", spy_matching)
    monkeypatch.setattr(Table, "_load", spy_load)
    for i in range(38):
        io_counts.append(0)
        table.append_new(spark.range(0, i + 1, 1, 1), "id", f"batch-{i}")
    assert max(io_counts[20:]) <= max(io_counts[:20])
    assert column(table.read(), "id") == list(range(38))


def test_read_from_watermark_skips_older_commits(spark, tmp_path):
    table = Table(spark, tmp_path, "id long")
    for watermark in (5, 9, 7, 12):
        table.append(spark.range(watermark, watermark + 1), mark=watermark)
    assert [column(table.read_from(watermark), "id") for watermark in (6, 10, 13)] == [
        [7, 9, 12],
        [12],
        [],
    ]


def test_inventory_import_preserves_line_numbers_across_splits(spark, tmp_path):
    lines = ["bucket,key\r", "", *[f"b,é{number}" for number in range(3_000)]]
    (tmp_path / "2025-03-17").mkdir()
    (tmp_path / "2025-03-17/a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "2025-03-17/b.csv.gz").write_bytes(gzip.compress(b"b,zipped\n"))
    (tmp_path / "2025-03-17/checksum.txt").write_text("0")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        imported_rows = (
            import_inventory_files(spark, tmp_path)
            .select("line_no", "line", "listed_on")
            .collect()
        )
    numbered_lines = [*enumerate(lines, start=1), (1, "b,zipped")]
    assert sorted(imported_rows) == sorted(
        (*line, dt.date(2025, 3, 17)) for line in numbered_lines
    )


def test_append_manifest_preserves_existing_lines(spark, awkward_dir, tmp_path):
    append_manifest(spark, awkward_dir, tmp_path)
    (initial_manifest_dir,) = (tmp_path / "manifest").glob("*.given.*")
    manifest_df = import_manifest_files(spark, initial_manifest_dir)
    assert column(manifest_df, "line") == column(
        read_input_rows(awkward_dir, "manifest_lines"), "line"
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "inner")
        )
        assert files.exists(spark, inner_df.inputFiles()[0])
    assert files.exists(spark, outer_df.inputFiles()[0]) and not files.exists(
        spark, inner_df.inputFiles()[0]
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "rows").startswith("hdfs:///shared/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
