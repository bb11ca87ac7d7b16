"""Document sources: a table of objects, or a directory or bucket with one file per object.

Both return one row per requested key: `s3_key`, `content` and `fetch_error`. The content is null if the object
is missing or the read failed. For a failed read, `fetch_error` holds the error.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiremill import files
from quiremill.operators.expand import ExpandFn, format_error, expand_payloads
from quiremill.operators.joins import SizeEstimate, estimate_size, filter_by_keys
from quiremill.session import materialize
from quiremill.settings import DEFAULTS, Settings
from quiremill.sources.payloads import origin, payloads_from
from quiremill.sources.tables import read_table

_MIN_LANE_DOCUMENTS = 100
_SMALL_TABLE_BYTES = 32 * 1024 * 1024

_OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "gcs")
_MAX_KEY_BYTES = 1_024
_MAX_NAME_BYTES = 255
# Percent-encoding always escapes this character. In the flat layout it marks a name continued in a subdirectory.
_PATH_CONTINUATION_MARKER = "+"


@dataclass(frozen=True)
class Wanted:
    """Rows with distinct `s3_key` values to fetch, materialized with a size estimate so a source can plan the read."""

    rows: DataFrame
    size: SizeEstimate

    @classmethod
    def of(cls, df: DataFrame) -> Wanted:
        materialized = materialize(df, "wanted")
        return cls(materialized, estimate_size(materialized.select("s3_key")))

    @property
    def keys(self) -> DataFrame:
        return self.rows.select("s3_key")


def _to_fetch_results(objects: DataFrame) -> DataFrame:
    return objects.select(
        "s3_key", "content", F.lit(None).cast("string").alias("fetch_error")
    )


def propagate_fetch_errors(results: DataFrame) -> DataFrame:
    """Merge `fetch_error` into a reader's `verdict` and `error`, since readers treat null content as missing."""
    verdict = F.when(F.col("fetch_error").isNull(), F.col("verdict")).otherwise(
        "fetch_error"
    )
    return results.withColumns(
        {"verdict": verdict, "error": F.coalesce("fetch_error", "error")}
    ).drop("fetch_error")


class ObjectTable:
    """Objects stored as rows of `s3_key`, `content` and `last_modified`, processed in size-based scan splits."""

    can_change = False

    def __init__(self, objects: DataFrame):
        self.objects = objects

    def with_last_modified(self, df: DataFrame) -> DataFrame:
        """Add `last_modified` to rows with distinct keys, null for a missing object. No content is read."""
        return df.join(self.objects.select("s3_key", "last_modified"), "s3_key", "left")

    def fetch_all(self) -> DataFrame:
        return _to_fetch_results(self._contents())

    def fetch(self, requests: Wanted) -> DataFrame:
        """Fetch the requested objects. With too many keys to broadcast, use `origin` if present to avoid a shuffle."""
        if requests.size.can_broadcast or "origin" not in self.objects.columns:
            found = filter_by_keys(
                self._contents(requests.size.rows // _MIN_LANE_DOCUMENTS),
                requests.keys,
                requests.size,
            )
        else:
            locations = filter_by_keys(
                self.objects.select("s3_key", "origin"), requests.keys, requests.size
            )
            found = payloads_from(self.objects, "content", locations)
        existing_keys = filter_by_keys(
            self.objects.select("s3_key"), requests.keys, requests.size
        )
        missing_keys = requests.keys.join(existing_keys, "s3_key", "left_anti")
        return _to_fetch_results(
            found.unionByName(missing_keys, allowMissingColumns=True)
        )

    @cached_property
    def _idle_cores_per_file(self) -> int:
        spark = self.objects.sparkSession
        paths = self.objects._jdf.inputFiles()
        cores = spark.sparkContext.defaultParallelism // max(len(paths), 1)
        is_small = (
            cores > 1
            and sum(files.size_bytes(spark, unquote(path)) for path in paths)
            <= _SMALL_TABLE_BYTES
        )
        return cores - 1 if is_small else 0

    def _contents(self, max_shards: float = math.inf) -> DataFrame:
        """Return keys and contents without a shuffle.

        A table of a few megabytes would be scanned by a single task, but parsing its documents costs far more than
        reading them. To parallelize the work, each idle core also scans the table and keeps one hash shard.
        """
        contents = self.objects.select("s3_key", "content")
        num_shards = min(max_shards, self._idle_cores_per_file + 1)
        if num_shards <= 1:
            return contents
        shard_id = F.pmod(F.xxhash64("s3_key"), F.lit(num_shards))
        return reduce(
            DataFrame.union, [contents.filter(shard_id == i) for i in range(num_shards)]
        )


def _encode_flat_path(key: str) -> str:
    """Percent-encode a key, splitting it across directory levels if it is too long for one file name."""
    name = quote(key, safe="") if key.strip(".") else _PATH_CONTINUATION_MARKER + key
    step = _MAX_NAME_BYTES - 2
    return f"{_PATH_CONTINUATION_MARKER}/{_PATH_CONTINUATION_MARKER}".join(
        name[start : start + step] for start in range(0, len(name), step)
    )


def _decode_flat_path(path: str) -> str:
    return unquote(path.replace(_PATH_CONTINUATION_MARKER, "").replace("/", ""))


def _write(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    with filesystem.open_output_stream(path, compression=None) as target:
        target.write(content)


class _ObjectFileClient:
    """Executor-side client for individual objects. Each operation yields the response records for one request."""

    def __init__(
        self, root: str, flat: bool, connect: Callable[[str], tuple[fs.FileSystem, str]]
    ):
        self.root = root
        self.flat = flat
        self._connect = connect
        self.is_bucket = root.split(":")[0] in _OBJECT_STORES
        self._opened: tuple[fs.FileSystem, str] | None = None

    def _open(self) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or self._connect(self.root)
        return self._opened

    def _locate(self, request: dict) -> tuple[fs.FileSystem, str]:
        if request["refusal"]:
            raise OSError(request["refusal"])
        filesystem, root = self._opened
        return (
            filesystem,
            f"{root}/{_encode_flat_path(request['s3_key']) if self.flat else request['s3_key']}",
        )

    def entries(self, directory: str) -> Iterator[tuple]:
        filesystem, root = self._open()
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{directory}".rstrip("/"))
        ):
            path = entry.path[len(root) + 1 :]
            yield (
                (_decode_flat_path(path) if self.flat else path, entry.size, None)
                if entry.is_file
                else (None, None, path)
            )

    def head(self, request: dict) -> Iterator[tuple]:
        self._open()
        try:
            filesystem, path = self._locate(request)
            info = filesystem.get_file_info(path)
        except OSError:
            info = None
        yield (info.mtime, info.size) if info and info.is_file else (None, None)

    def get(self, request: dict) -> Iterator[tuple]:
        # A connection failure is not specific to one key, so let it fail the task.
        self._open()
        content = error = None
        try:
            filesystem, path = self._locate(request)
            with filesystem.open_input_stream(path, compression=None) as source:
                content = source.read()
        except (FileNotFoundError, NotADirectoryError):
            pass
        except (OSError, MemoryError) as exc:
            error = (
                None
                if "is a directory" in str(exc)
                else f"fetch failed: {format_error(exc)}"
            )
        yield content, error

    def put(self, request: dict) -> Iterator[tuple]:
        self._open()
        filesystem, path = self._locate(request)
        if self.is_bucket:
            _write(filesystem, path, request["content"])
        else:
            parent_dir = path.rsplit("/", 1)[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
            filesystem.create_dir(parent_dir)
            _write(filesystem, temp_path, request["content"])
            filesystem.move(temp_path, path)
        yield (len(request["content"]),)


class ObjectFolder:
    """Objects stored as files. Tasks open their keys directly, so fetching by key never lists the directory.

    A key is used verbatim as the path relative to `root`; `refusal` flags keys that aren't valid paths. With
    `flat_objects` the key is percent-encoded instead, so a file system can hold any key, including both "a" and
    "a/b" as a bucket can. Tasks call `connect` to get the Arrow file system and path for the root.
    """

    can_change = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULTS,
        connect: Callable[[str], tuple[fs.FileSystem, str]] = files.open_in_task,
    ):
        self.spark, self.settings = spark, settings
        self._files = _ObjectFileClient(
            files.qualify_path(spark, root), settings.flat_objects, connect
        )

    def refusal(self, key: Column) -> Column:
        """Return the validation error for a key the store can't hold or address, or null if the key is valid."""
        if self._files.flat:
            return F.lit(None).cast("string")
        limit = _MAX_KEY_BYTES if self._files.is_bucket else _MAX_NAME_BYTES
        names = F.array(key) if self._files.is_bucket else F.split(key, "/")
        too_long = F.exists(names, lambda name: F.octet_length(name) > limit)
        return F.when(too_long, f"the store takes no name of over {limit} bytes").when(
            key.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"),
            "a key with a NUL or an empty, . or .. part names no file",
        )

    def with_last_modified(self, df: DataFrame) -> DataFrame:
        """Add `last_modified` to rows with distinct keys, null for an inaccessible object. No content is read."""
        return self._heads(Wanted.of(df)).drop("size_bytes")

    def fetch(self, requests: Wanted) -> DataFrame:
        """Fetch the requested objects. Sizes are looked up first so that large objects are spread over more tasks."""
        (total_bytes,) = (
            self._heads(Wanted(requests.keys, requests.size))
            .agg(F.sum("size_bytes"))
            .first()
        )
        return self._read(requests.keys, requests.size.rows, total_bytes)

    def fetch_all(self) -> DataFrame:
        """Fetch every object, listing directories breadth-first on the executors."""
        directories = self.spark.range(1).select(F.lit("").alias("request"))
        listings = []
        while num_dirs := directories.count():
            partitioned = directories.repartition(
                min(num_dirs, self.spark.sparkContext.defaultParallelism), "request"
            )
            entries = self._send(
                partitioned,
                self._files.entries,
                "s3_key string, size_bytes bigint, folder string",
            )
            listings.append(materialize(entries, "listing"))
            directories = listings[-1].select(F.col("folder").alias("request")).dropna()
        objects = reduce(DataFrame.union, listings).dropna(subset="s3_key")
        return self._read(
            objects.select("s3_key"),
            *objects.agg(F.count("*"), F.sum("size_bytes")).first(),
        )

    def put(self, objects: DataFrame) -> None:
        """Atomically write each row's `content` under its `s3_key`. Keys must pass the `refusal` check."""
        request = self._request(F.col("content").cast("binary").alias("content"))
        results = self._send(
            objects.select(request), self._files.put, "size_bytes bigint"
        )
        results.write.format("noop").mode("append").save()

    def _heads(self, requests: Wanted) -> DataFrame:
        head_requests = self._in_lanes(requests.rows, requests.size.rows).select(
            "*", self._request()
        )
        return self._send(
            head_requests,
            self._files.head,
            "last_modified timestamp, size_bytes bigint",
        )

    def _read(self, keys: DataFrame, count: int, total_bytes: int | None) -> DataFrame:
        requests = self._in_lanes(keys, count, total_bytes or 0).select(
            "s3_key", self._request()
        )
        return self._send(
            requests, self._files.get, "content binary, fetch_error string"
        )

    def _request(self, *extra_columns: Column) -> Column:
        return F.struct(
            "s3_key", self.refusal(F.col("s3_key")).alias("refusal"), *extra_columns
        ).alias("request")

    def _send(
        self, requests: DataFrame, operation: ExpandFn, response_schema: str
    ) -> DataFrame:
        """Apply `operation` to each request, running several concurrently per task to hide storage latency."""
        return expand_payloads(
            requests, "request", operation, response_schema, self.settings.worker_slots
        )

    def _in_lanes(self, df: DataFrame, count: int, total_bytes: int = 0) -> DataFrame:
        """Repartition to meet the document and byte limits on average. Use all cores unless partitions get tiny."""
        required = math.ceil(
            max(
                count / self.settings.lane_documents,
                min(count, total_bytes / self.settings.lane_bytes),
            )
        )
        num_partitions = max(
            1,
            required,
            min(
                self.spark.sparkContext.defaultParallelism, count // _MIN_LANE_DOCUMENTS
            ),
        )
        return df.repartition(num_partitions, "s3_key").sortWithinPartitions("s3_key")


ObjectSource = ObjectTable | ObjectFolder


def open_objects(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ObjectSource:
    """Open the directory or bucket at `settings.object_root`, falling back to the `pdf_objects` table if unset."""
    if settings.object_root:
        return ObjectFolder(spark, settings.object_root, settings)
    return ObjectTable(read_table(spark, data_dir, "pdf_objects").select("*", origin()))
