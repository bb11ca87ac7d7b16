"""The service's input tables and their declared schemas.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Deliveries from the work queue. A redelivery has the same message_id and a new receipt_handle.
    "queue_messages": (
        "receipt_handle string, message_id string, body string, "
        "attributes struct<approximate_receive_count: string, sent_timestamp: string, sender_id: string>, "
        "received_at timestamp"
    ),
    # Objects in the input bucket.
    "pdf_objects": "s3_key string, last_modified timestamp, content binary",
    # Plain-text documents.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Raw lines of the CSV bucket listings.
    "inventory_lines": "file_name string, line_no bigint, listed_on date, line string",
    # One row per known document; last_updated is an ISO 8601 string.
    "file_state": (
        "s3_key string, status string, attempts bigint, pages_processed bigint, total_pages bigint, "
        "last_error string, last_updated string"
    ),
    # Event log of the start, page, done and fail updates reported by workers.
    "state_events": (
        "event_id bigint, s3_key string, kind string, n bigint, total_pages bigint, error string, "
        "worker_id bigint, event_time timestamp, logged_at timestamp"
    ),
    # Rows of the chunk files written so far; page_number is 0-based.
    "chunk_pages": (
        "chunk_key string, row_no bigint, doc_id string, page_number bigint, s3_source string, "
        "page_bytes binary, written_at timestamp"
    ),
    # Chunks handed off to the downstream stage; ts is in epoch seconds.
    "chunk_registry": "chunk_key string, status string, ts bigint",
    # Chunk notifications on the downstream queue.
    "chunk_messages": "message_id string, body string, sent_at timestamp",
    # The dead-letter queues of both stages.
    "dead_letters": "message_id string, source_queue string, body string, dead_at timestamp",
    # Raw lines of the JSON Lines page manifests; page numbers are 1-based.
    "manifest_lines": "file_name string, line_no bigint, line string",
    # Page text as returned by OCR; page_num is 0-based.
    "page_texts": "s3_key string, page_num bigint, text string, extracted_at timestamp",
    # A listing of the output bucket. For chunk files, file_key equals chunk_key.
    "chunk_files": "file_key string, size_bytes bigint, last_modified timestamp",
    # Change log of the chunk statuses set by the downstream stage.
    "chunk_status_changes": (
        "change_id bigint, chunk_key string, status string, changed_at timestamp, logged_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
