"""Skew handling and efficiency at scale, as far as query plans and artificially low thresholds can verify them."""

from __future__ import annotations

import random
import re
from operator import length_hint

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.operators import joins, ordered
from quiremill.operators.components import connected_components
from quiremill.operators.expand import expand_payloads
from quiremill.operators.joins import lookup_join
from quiremill.operators.pdfs import split_pdfs
from quiremill.plans import chunks, inventory, maintenance, metrics, pdfs, state
from quiremill.session import materialize
from quiremill.settings import Settings
from quiremill.sinks.chunks import (
    PAGE_COLUMNS,
    _write_staged_chunk,
    build_catalogue_entries,
)
from quiremill.sources.objects import ObjectFolder, ObjectTable, Wanted, open_objects
from quiremill.sources.payloads import origin, with_payloads
from quiremill.sources.tables import read_table
from quiremill.workspace import Workspace
from tests.helpers import (
    assert_dataframes_equal,
    column,
    configured,
    group_by_key,
    rows,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with configured(spark, NO_BROADCAST | small_partition_conf):
        facts_df = spark.range(0, 90_000, 1, 8).withColumn(
            "key", F.expr("if(id % 3 = 0, 0, id)")
        )
        min_ids_df = facts_df.groupBy("key").agg(F.min("id").alias("first"))
        result_df = (
            lookup_join(facts_df, min_ids_df, "key")
            .groupBy("key")
            .agg(F.max(F.col("id") - F.col("first")))
        )
        assert dict(result_df.collect())[0] == 89_997
        assert "skew=true" in get_executed_plan(result_df)


def test_time_slices_split_skewed_timestamp(spark):
    event_time = F.timestamp_seconds(F.expr("if(event_id % 3 = 0, 1000, event_id)"))
    events_df = (
        spark.range(900_000).toDF("event_id").withColumn("event_time", event_time)
    )
    slice_counts_df = events_df.groupBy(
        ordered.time_slices(events_df, ["event_time", "event_id"])
    ).count()
    assert max(column(slice_counts_df, "count")) < 9_000


@pytest.mark.parametrize(
    ("identity", "collapsed"), [("if(id % 3 = 0, 0, id)", True), ("id div 2", False)]
)
def test_deduplicates_before_shuffle_only_when_heavily_duplicated(
    spark, identity, collapsed
):
    events_df = spark.range(900_000).selectExpr(
        f"{identity} as event_id", "timestamp_seconds(event_id) as event_time"
    )
    deduplicated_df = ordered.slice_and_deduplicate(
        events_df, [], ["event_time", "event_id"]
    )
    assert ("HashAggregate" in get_executed_plan(deduplicated_df)) == collapsed
    assert deduplicated_df.count() == events_df.distinct().count()


@pytest.mark.parametrize(
    "job",
    [
        state.merge_state_events,
        state.state_history,
        state.state_at_delivery,
        metrics.processing_attempts,
        metrics.overlapping_attempts,
        metrics.worker_concurrency,
    ],
)
@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_splitting_bursts_preserves_results(
    spark, data_dir, defined, monkeypatch, side_by_side, job
):
    monkeypatch.setattr(ordered, "TASK_ROWS", 0)
    monkeypatch.setattr(ordered, "_SAMPLE_ROWS", 150)
    monkeypatch.setattr(ordered, "_BURST_SAMPLE_ROWS", 5)
    assert_dataframes_equal(
        side_by_side(lambda job: rows(job(spark, data_dir))), defined(job.__name__)
    )


@pytest.mark.parametrize("task_edges", [0, 60, 10_000])
def test_connected_components_of_chains_and_stars(spark, task_edges):
    nodes = [f"n{node_id}" for node_id in random.Random(4).sample(range(10_000), 330)]
    chain = nodes[:120]
    star = nodes[120:300]
    pairs = list(zip(nodes[300::2], nodes[301::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *pairs,
        *pairs,
    ]
    result_rows = rows(
        connected_components(
            spark.createDataFrame(edges, "a string, b string"), task_edges
        )
    )
    components = [
        column(members, "node")
        for members in group_by_key(result_rows, "component").values()
    ]
    assert sorted(components) == sorted(map(sorted, [chain, star, *pairs]))


@pytest.mark.parametrize(
    "job",
    [
        state.state_at_delivery,
        state.daily_status_backlog,
        metrics.run_metrics,
        inventory.inventory_changes,
    ],
)
def test_temporal_queries_avoid_cross_joins_and_forced_broadcasts(
    spark, awkward_dir, job
):
    with configured(spark, NO_BROADCAST):
        plan = get_executed_plan(job(spark, awkward_dir))
    assert "Cartesian" not in plan and "Broadcast" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", [state.fold_state, metrics.processing_attempts])
def test_event_log_and_its_summaries_are_each_shuffled_once(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert plan.count("Exchange") == 2 and plan.count("Sort [") == 2


def test_status_only_reports_avoid_window_functions(spark, awkward_dir):
    assert "Window" not in get_executed_plan(
        inventory.inventory_coverage(spark, awkward_dir)
    )


def test_bucket_fetch_shuffles_keys_only(spark, awkward_dir, tmp_path):
    requests = Wanted.of(read_table(spark, awkward_dir, "file_state"))
    post_shuffle, _, pre_shuffle = get_executed_plan(
        split_pdfs(ObjectFolder(spark, tmp_path).fetch(requests))
    ).partition("Exchange")
    assert (
        "content#" in post_shuffle
        and "content#" not in pre_shuffle
        and "Exchange" not in pre_shuffle
    )


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the query plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("in_files", [True, False])
def test_fetches_only_requested_objects_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch, in_files
):
    objects_df = read_table(spark, awkward_dir, "pdf_objects")
    source = (
        open_objects(spark, awkward_dir, Settings())
        if in_files
        else ObjectTable(objects_df)
    )
    keys_df = read_table(spark, awkward_dir, "file_state")
    broadcast_df = source.fetch(Wanted.of(keys_df))
    assert not any(
        "content" in columns for columns in get_shuffled_columns(broadcast_df)
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    with configured(spark, NO_BROADCAST):
        shuffled_df = source.fetch(Wanted.of(keys_df))
        assert "Broadcast" in get_executed_plan(
            broadcast_df
        ) and "Broadcast" not in get_executed_plan(shuffled_df)
        assert (
            any("content" in columns for columns in get_shuffled_columns(shuffled_df))
            != in_files
        )
        assert column(shuffled_df, "s3_key") == column(keys_df, "s3_key")
    assert_dataframes_equal(broadcast_df, shuffled_df)


@pytest.mark.parametrize("job", [pdfs.split_pdf_pages, pdfs.extract_page_text])
def test_full_scan_pdf_jobs_avoid_shuffles_and_use_all_cores(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and result_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_bucket_fetch_spreads_large_objects_across_partitions(spark, tmp_path):
    for i in range(20):
        (tmp_path / str(i)).write_bytes(bytes(100_000))
    requests = Wanted.of(spark.range(20).selectExpr("string(id) as s3_key"))
    fetched_dfs = [
        ObjectFolder(spark, tmp_path, Settings(lane_bytes=size)).fetch(requests)
        for size in (10**9, 200_000)
    ]
    assert [df.rdd.getNumPartitions() for df in fetched_dfs] == [1, 10]


def test_repack_shuffles_payloads_once_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    workspace = Workspace(spark, awkward_dir)
    with configured(spark, NO_BROADCAST):
        selected_df = workspace.chunks.places().selectExpr(
            "*", "'' lane", "1 page_size"
        )
        receipts_df = chunks.repack(
            workspace, selected_df, workspace.chunks.with_payloads, "run"
        )
        assert (
            sum(
                "page_bytes" in columns for columns in get_shuffled_columns(receipts_df)
            )
            == 1
        )


def test_reads_payloads_from_selected_files_and_row_groups_only(spark, tmp_path):
    table_dir = tmp_path / "odd %41 é"
    table_dir.mkdir()
    for file_index in range(3):
        ids = range(100 * file_index, 100 * file_index + 100)
        arrow_table = pa.table(
            {"id": ids, "payload": [b"%d" % row_id for row_id in ids]}
        )
        pq.write_table(
            arrow_table, table_dir / f"{file_index}.parquet", row_group_size=7
        )
    selected_df = (
        spark.read.parquet(str(table_dir))
        .select("id", origin())
        .filter("id < 200 and id % 23 < 2")
    )
    selected_df = materialize(selected_df.union(selected_df.filter("id = 0")), "chosen")
    (table_dir / "2.parquet").write_bytes(b"damaged on purpose")
    expected = [
        (row_id, b"%d" % row_id) for row_id in [0, *range(200)] if row_id % 23 < 2
    ]
    assert sorted(with_payloads(selected_df, "payload").collect()) == expected


def test_purge_reads_payloads_from_affected_chunk_only(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", file_state=[("0", "failed", 1, 1, None, None, None)]
    )
    store = Workspace(spark, data_dir, tmp_path / "out").chunks
    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) doc_id",
        "0L page_number",
        "'' s3_source",
        "binary(string(id)) page_bytes",
        "id div 2 as lane",
    )
    store.commit(
        build_catalogue_entries(
            materialize(store.write(pages_df, "fill", F.col("lane")), "receipts")
        ),
        "fill",
    )

    # Corrupt the payloads of all other chunks so that reading any of them fails.
    for path in (tmp_path / "out/page-chunks").glob("*.parquet"):
        chunk = pq.ParquetFile(path)
        content = bytearray(path.read_bytes())
        if "0" not in chunk.read()["doc_id"].to_pylist():
            col_meta = chunk.metadata.row_group(0).column(
                chunk.schema.names.index("page_bytes")
            )
            start = col_meta.dictionary_page_offset or col_meta.data_page_offset
            size = col_meta.total_compressed_size
            content[start : start + size] = bytes(size)
            path.write_bytes(content)

    report_df = maintenance.purge_failed_pages(spark, data_dir, tmp_path / "out")
    assert column(report_df, "action") == ["rewritten"] + ["untouched"] * 99
    assert column(report_df, "rows_after") == [1] + [2] * 99
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.pages().collect()


def test_payload_arrow_batches_stay_small_when_session_limit_is_unset(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    documents_df = spark.range(0, 400, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 50_000, "x").alias("content")
    )
    with configured(spark, {conf_key: "1g"}):
        spark.conf.unset(conf_key)
        pages_df = expand_payloads(
            documents_df, "content", lambda content: [(content,)], "page string"
        )
        batch_sizes = [
            row["size"]
            for row in pages_df.mapInArrow(get_batch_sizes, "size long").collect()
        ]
    assert sum(batch_sizes) >= 400 * 50_000 and max(batch_sizes) < 3_000_000


def test_chunk_writer_does_not_buffer_rows_with_null_pages(tmp_path):
    def make_batch(page_number: int) -> pa.RecordBatch:
        values = [
            ["a.pdf", "gone.pdf"],
            [page_number, None],
            ["s3://b/a.pdf", None],
            [b"page", None],
            ["0", "0"],
        ]
        return pa.record_batch(values, [*PAGE_COLUMNS, "_group"])

    page_numbers = iter(range(50))
    receipts = _write_staged_chunk(
        map(make_batch, page_numbers),
        LocalFileSystem(),
        str(tmp_path),
        "chunks",
        "run",
        [*PAGE_COLUMNS],
    )
    (tmp_path / "chunk_drafts").mkdir()
    first_batch = next(receipts)
    assert (
        first_batch["doc_id"].to_pylist() == ["gone.pdf"]
        and length_hint(page_numbers) == 49
    )
    rows_by_doc_id = group_by_key(
        pa.Table.from_batches([first_batch, *receipts]).to_pylist(), "doc_id"
    )
    assert [
        (row["page_number"], row["file_row"]) for row in rows_by_doc_id["a.pdf"]
    ] == list(enumerate(range(50)))
    assert [
        (row["file_key"], row["file_row"]) for row in rows_by_doc_id["gone.pdf"]
    ] == [(None, None)] * 50
