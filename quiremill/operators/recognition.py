"""Run a user-supplied OCR model on scanned pages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiremill.functions.payloads import decompress
from quiremill.operators.expand import expand_payloads
from quiremill.settings import MAX_ERROR_CHARS


def run_ocr(
    scanned_pages: DataFrame, load_model: Callable[[], Callable[[bytes], str]]
) -> DataFrame:
    """Replace `page_bytes` with the recognized `text` or the model's `error`, and add `extracted_at`.

    Each task loads the model once and calls it with one decompressed single-page PDF at a time. A failure to
    load the model fails the job, since it is not a page-level error.
    """
    model_cache = []

    def recognize_text(payload: bytes) -> Iterator[tuple]:
        if not model_cache:
            model_cache.append(load_model())
        try:
            record = model_cache[0](decompress(payload)), None
        except Exception as error:
            record = None, repr(error)[:MAX_ERROR_CHARS]
        yield record

    records = expand_payloads(
        scanned_pages, "page_bytes", recognize_text, "text string, error string"
    )
    return records.withColumn("extracted_at", F.current_timestamp())
