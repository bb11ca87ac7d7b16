"""Page payload utilities: per-value gzip, which Spark lacks, and page size estimates for packing."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quiremill.settings import PAGE_OVERHEAD_BYTES

GZIP_MAGIC = b"\x1f\x8b"
# Guards against decompression bombs. Larger pages are still measured and hashed, but never fully held in memory.
MAX_PAGE_BYTES = 256 * 1024 * 1024
_CHUNK_BYTES = 64 * 1024


def compress(payload: bytes) -> bytes:
    """Compress to a single gzip member with no timestamp, so the output is deterministic across runs."""
    return gzip.compress(payload, compresslevel=6, mtime=0)


def decompress_gzip(
    payload: bytes | None, on_chunk: Callable[[bytes], object] = len
) -> tuple[int | None, bytes | None]:
    """Decompress in chunks, passing each to `on_chunk`. Return (size, data), with data None above `MAX_PAGE_BYTES`.

    Both are None unless the payload is a complete gzip stream with a valid checksum.
    """
    if not payload or not payload.startswith(GZIP_MAGIC):
        return None, None
    size, chunks = 0, []
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(payload)) as stream:
            while chunk := stream.read1(_CHUNK_BYTES):
                on_chunk(chunk)
                if (size := size + len(chunk)) <= MAX_PAGE_BYTES:
                    chunks.append(chunk)
    except (OSError, EOFError, zlib.error):
        return None, None
    return size, b"".join(chunks) if size <= MAX_PAGE_BYTES else None


def decompress(payload: bytes | None) -> bytes | None:
    return decompress_gzip(payload)[1]


@F.arrow_udf(BinaryType())
def gzipped(payloads: pa.Array) -> pa.Array:
    """Apply `compress` to a column, preserving nulls."""
    return pa.array(
        [None if raw is None else compress(raw) for raw in payloads.to_pylist()],
        pa.binary(),
    )


@F.arrow_udf(BinaryType())
def gunzipped(payloads: pa.Array) -> pa.Array:
    """Apply `decompress` to a column."""
    return pa.array(
        [decompress(payload) for payload in payloads.to_pylist()], pa.binary()
    )


@F.arrow_udf(BinaryType())
def unzipped_digest(payloads: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each decompressed payload without sending the decompressed bytes back to the JVM."""

    def hash_payload(payload: bytes | None) -> bytes | None:
        hasher = hashlib.sha256()
        return (
            None
            if decompress_gzip(payload, hasher.update)[0] is None
            else hasher.digest()
        )

    return pa.array(
        [hash_payload(payload.as_py()) for payload in payloads], pa.binary()
    )


def byte_length(payload: Column | str) -> Column:
    return F.octet_length(payload).cast("long")


def page_size(payload: Column | str) -> Column:
    """Estimate the number of bytes a page adds to a chunk file."""
    return byte_length(payload) + PAGE_OVERHEAD_BYTES
