"""Shared job settings. Each setting is also exposed as a command-line option."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, fields

# Per-page overhead in a Parquet chunk, in addition to the payload: keys, framing and statistics.
PAGE_OVERHEAD_BYTES = 1_360
MAX_ERROR_CHARS = 1_024


def _setting(default, help_text: str, value_type: type | None = None):
    return field(
        default=default,
        metadata={"help": help_text, "type": value_type or type(default)},
    )


@dataclass(frozen=True)
class Settings:
    bucket: str = _setting("example-intake", "bucket that holds the source documents")
    key_prefix: str = _setting(
        "", "only inventory keys that start with this text are processed"
    )
    object_root: str | None = _setting(
        None, "fetch documents from this folder or bucket URI, not from a table", str
    )
    flat_objects: bool = _setting(
        False, "files in the object root are named by their whole percent-encoded keys"
    )
    processed_bucket: str = _setting(
        "example-processed", "bucket named in completion messages"
    )

    chunk_prefix: str = _setting(
        "page-chunks", "folder of the output that receives chunk files"
    )
    chunk_bytes: int = _setting(
        134_217_728, "a chunk closes once its estimated size reaches this"
    )
    lane_documents: int = _setting(
        10_000, "documents that one task fetches from a bucket"
    )
    lane_bytes: int = _setting(
        1_073_741_824, "bytes that one task fetches from a bucket"
    )
    splitter: str | None = _setting(
        None,
        "read files with this module:function from their bytes to their pages'",
        str,
    )
    recognizer: str | None = _setting(
        None, "module:function that loads a model from a one-page PDF to its text", str
    )
    text_page_chars: int = _setting(
        1_800, "code points per page of a plain-text document"
    )

    max_receives: int = _setting(
        3, "a message that still fails at this receive count is given up"
    )
    retry_delay_seconds: int = _setting(
        30, "wait before a failed message becomes visible again"
    )
    visibility_seconds: int = _setting(
        60, "how long the queue hides a message that a worker took"
    )
    max_message_keys: int = _setting(10_000, "most keys in one work message")
    max_body_bytes: int = _setting(256_000, "most UTF-8 bytes in one message body")
    worker_slots: int = _setting(
        6, "documents that one worker or task may have in hand at once"
    )

    grace_hours: int = _setting(
        24,
        "a chunk file that is younger may belong to a running job, and isn't called unused",
    )
    now: str | None = _setting(
        None, "ISO time at which files' ages are judged, if not the clock's", str
    )

    files_per_batch: int = _setting(1_000, "most input files in one batch of a stream")
    poll_seconds: int | None = _setting(
        None, "keep a stream running and look for input this often", int
    )

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            if type(value) is int and value < 1:
                raise ValueError(f"{setting.name} must be at least 1, not {value}")
        if not self.chunk_prefix.strip("/"):
            raise ValueError("chunk_prefix must name a folder")
        if self.now is not None and dt.datetime.fromisoformat(self.now).tzinfo is None:
            raise ValueError(f"now must name its time zone, which {self.now} doesn't")


DEFAULTS = Settings()

# Defaults for planning-only jobs, since packing plans are easier to inspect with small chunks.
SMALL_CHUNKS = Settings(chunk_bytes=65_536)
