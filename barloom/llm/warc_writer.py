"""Write web pages to WARC archives, deduplicating identical payloads with revisit records."""

import gzip
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, length, sha2, struct, unhex

from barloom.errors import InputError
from barloom.llm.columns import sanitize_text
from barloom.llm.skew import salted_left_join
from barloom.llm.warc_format import (
    format_records,
    build_http_response,
    payload_digest,
    record_id,
)
from barloom.operators.distribution import BROADCAST_LIMIT_BYTES
from barloom.sources.folders import Folder
from barloom.workspace import materialize

# WARC extension header that stores a record's page ID.
PAGE_ID_FIELD = "WARC-Page-ID"

_PAGE_BATCH_SIZE = 64


@dataclass(frozen=True)
class ArchiveLayout:
    """Segmentation, chunking, deduplication and compression settings for WARC output.

    Blocks are split into segments of ``segment_bytes``, and payloads into HTTP chunks of ``chunk_bytes``.
    Payloads smaller than ``min_revisit_bytes`` are never deduplicated.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 0
    compression_level: int = 3


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    *,
    captured_at: datetime | None = None,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Among pages with identical payloads, the one with the lowest ID is written as a ``response`` and the rest as
    ``revisit`` records. Ties are broken by URL, and NULL IDs sort last. NULL HTML becomes an empty payload, a
    missing URL becomes ``about:blank``, and characters not allowed in headers are percent-encoded. Duplicate rows
    are written as identical records. Other columns are ignored, and empty input leaves the folder empty. Records
    are timestamped with ``captured_at``, which defaults to the current time.

    Each task stages one ``.warc.gz`` file, with a gzip member per record, and moves it into place once
    complete, so task retries are idempotent. The pages are not shuffled as long as the lookup table of
    responses that have revisits fits within ``broadcast_bytes``.
    """
    folder = Folder.at(pages.sparkSession, path)
    if any(entry.is_file for entry in folder.entries()):
        raise InputError(
            f"The folder {path} already holds files, which would be read along with the new archives."
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = folder.open()
        staging_path = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with filesystem.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for row in _iter_rows(batches):
                for record in _format_page_records(row, date, layout):
                    stream.write(
                        gzip.compress(record, layout.compression_level, mtime=0)
                    )
            bytes_written = stream.tell()
        if bytes_written:
            filesystem.move(staging_path, f"{root}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

    pages_with_originals = _with_originals(
        pages, layout.min_revisit_bytes, broadcast_bytes
    )
    with folder.drafts() as staging_dir:
        pages_with_originals.mapInArrow(
            write_partition, "file_name STRING"
        ).write.format("noop").mode("append").save()


def _with_originals(
    pages: DataFrame, min_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for duplicate payloads, the canonical page (``original``)."""
    page = struct(
        expr("page_id IS NULL AS nameless"),
        expr("page_id AS id"),
        sanitize_text("url").alias("url"),
    )
    payloads = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    originals = materialize(
        payloads.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    if (
        originals.selectExpr(
            "coalesce(sum(octet_length(string(original)) + 128), 0)"
        ).first()[0]
        <= broadcast_bytes
    ):
        return payloads.join(broadcast(originals), "digest", "left").drop("digest")
    return salted_left_join(payloads, originals, "digest", "page").drop("digest")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            yield from batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()


def _format_page_records(
    row: dict[str, Any], date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    page = row["page"]
    original = row["original"]
    digest = payload_digest(row["payload"])
    is_revisit = original not in (None, page)

    def build_record_id(page_info: dict[str, Any]) -> str:
        return record_id(f"{page_info['id']!r} {page_info['url']} {digest} {date}")

    def build_target_uri(page_info: dict[str, Any]) -> str:
        return quote(page_info["url"], safe=string.punctuation) or "about:blank"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        PAGE_ID_FIELD: None if page["nameless"] else quote(str(page["id"]), safe=""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    block = build_http_response(
        None if is_revisit else row["payload"], layout.chunk_bytes
    )
    return format_records(fields, block, layout.segment_bytes)
