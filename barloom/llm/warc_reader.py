"""Read WARC archives: parse records, reassemble segments, decode payloads and resolve revisits.

Corrupt data never fails the job. It produces a row with the error in its ``fault`` column.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    try_url_decode,
)

from barloom.llm.columns import with_struct_fields
from barloom.llm.skew import salted_left_join
from barloom.llm.texts import SLICE_BYTES, slice_by_size
from barloom.llm.warc_format import (
    FramingError,
    extract_http_payload,
    measure_payload,
    parse_records,
    payload_digest,
)
from barloom.llm.warc_writer import PAGE_ID_FIELD
from barloom.operators.grouped import arrow_schema
from barloom.sources.folders import Folder, require_folder
from barloom.workspace import materialize

# Mappings from column name to WARC header field, for record metadata and segment metadata.
RECORD_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": PAGE_ID_FIELD,
    "content_type": "Content-Type",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
}
SEGMENT_FIELDS = {
    "origin_id": "WARC-Segment-Origin-ID",
    "segment_number": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}

_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_SCHEMA = ", ".join(
    [
        *(
            f"{name} STRING"
            for name in ["file_name", *RECORD_FIELDS, *SEGMENT_FIELDS, "fault"]
        ),
        "block BINARY",
    ]
)
_PAYLOAD_SCHEMA = "payload BINARY, payload_digest STRING, fault STRING"
_PAYLOAD_STATS_SCHEMA = (
    "STRUCT<payload_bytes LONG, payload_digest STRING, fault STRING>"
)
_RECORD_TOO_LONG_FAULT = "record too long"
# Estimated size of a record's header fields, added to its block size when batching.
_FIELD_BYTES = 512


def read_captures(
    spark: SparkSession, path: str, *, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read a folder of archives into one row per logical record, with its ``payload`` decoded and verified.

    The archives are scanned once for unsegmented records and once for segments, and only segments are shuffled.
    A segmented record larger than ``max_record_bytes`` still has its size computed and its digest verified, but
    its ``payload`` is NULL and its ``fault`` reports that it is too long.
    """
    unsegmented = read_records(spark, path, segments=False).drop(*SEGMENT_FIELDS)
    reassembled = reassemble_segments(
        materialize(read_records(spark, path, segments=True)), max_record_bytes
    )
    return decode_payloads(
        unsegmented.unionByName(reassembled, allowMissingColumns=True)
    )


def read_records(
    spark: SparkSession, path: str, *, segments: bool | None = None
) -> DataFrame:
    """Read raw records from a folder's ``.warc`` and ``.warc.gz`` files.

    Set ``segments`` to True to return only segments, or False to exclude them.

    Tasks stream the files, so file size is not limited. A truncated or corrupt file yields the records before
    the error, followed by one row with a ``fault``. An empty folder produces an empty DataFrame.
    """
    require_folder(spark, path)
    folder = Folder.at(spark, path)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = (
            name for batch in batches for name in batch["file_name"].to_pylist()
        )
        records = (
            record for name in file_names for record in _read_file_records(folder, name)
        )
        filtered_records = (
            record
            for record in records
            if segments in (None, record.get("segment_number") is not None)
        )
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in _batch_records(filtered_records)
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    records = files.selectExpr(
        "substring_index(path, '/', -1) AS file_name"
    ).mapInArrow(read_partition, _RECORD_SCHEMA)
    return records.withColumn("page_id", try_url_decode("page_id"))


def reassemble_segments(
    segments: DataFrame, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Concatenate each first segment with its continuations, regardless of source file or input order.

    Segment numbers must be contiguous from 1, and block lengths must sum to the total declared by the last
    segment. Otherwise the record has a ``fault`` and a NULL block. Segments are deduplicated, and a valid
    record is emitted once per copy of its first segment.

    Validation uses only segment numbers, lengths and digests. Blocks are collected only for valid records of
    at most ``max_record_bytes``, so no single record can exhaust a task's memory. Oversized records are flagged,
    their payload statistics (``measured``) are computed by streaming, and their segments remain available from
    :func:`read_records`. The ``segments`` DataFrame is scanned multiple times.
    """
    metadata_cols = ["file_name", *RECORD_FIELDS]
    keyed_segments = segments.selectExpr(
        "coalesce(origin_id, record_id, '') AS origin",
        "try_cast(segment_number AS LONG) AS number",
        "try_cast(total_length AS LONG) AS total",
        f"IF(origin_id IS NULL, struct({', '.join(metadata_cols)}), NULL) AS head",
        "block",
    )
    validation_results = materialize(
        _validate_segments(keyed_segments, max_record_bytes)
    )
    valid_origins = validation_results.where("fault IS NULL").selectExpr(
        "origin", "true AS sound"
    )
    # Spark strings can hold arbitrary bytes, and joining strings takes linear time, unlike concatenating binaries.
    sorted_blocks_expr = (
        "sort_array(collect_set(struct(number, string(block) AS block))).block"
    )
    blocks = (
        salted_left_join(
            keyed_segments.select("origin", "number", "block"),
            valid_origins,
            "origin",
            "number",
        )
        .where("sound IS NOT NULL")
        .groupBy("origin")
        .agg(expr(f"binary(array_join({sorted_blocks_expr}, '')) AS block"))
    )
    return (
        _measure_long_records(keyed_segments, validation_results)
        .join(blocks, "origin", "left")
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(1, IF(fault <> '{_RECORD_TOO_LONG_FAULT}', 1, copies)))"
            ),
        )
        .select("head.*", "origin", "fault", "block", "measured")
        .withColumn("record_id", col("origin"))
        .drop("origin")
    )


def decode_payloads(records: DataFrame) -> DataFrame:
    """Replace the ``block`` column with ``payload``, ``payload_bytes`` and ``payload_digest``.

    The payload is the dechunked body for HTTP messages and the raw block for other records. Revisits have no
    payload. Malformed framing or a mismatch with the declared SHA-1 is reported in ``fault``. For oversized
    records, the ``measured`` statistics from :func:`reassemble_segments` are used instead of the block.
    """
    schema = arrow_schema(_PAYLOAD_SCHEMA)

    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for blocks, http_flags in batches:
            for row_slice in slice_by_size(
                pc.binary_length(blocks).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                rows = list(
                    map(
                        _decode_payload,
                        blocks[row_slice].to_pylist(),
                        http_flags[row_slice].to_pylist(),
                    )
                )
                yield pa.RecordBatch.from_pylist(rows, schema).to_struct_array()

    block = expr("IF(record_type = 'revisit', NULL, block)")
    decoded = arrow_udf(decode_batches, _PAYLOAD_SCHEMA)(
        block, expr("content_type ILIKE 'application/http%'")
    )
    digest_mismatch = "stated_digest ILIKE 'sha1:%' AND upper(substr(stated_digest, 6)) <> payload_digest"
    if "measured" not in records.columns:
        records = records.withColumn("measured", lit(None).cast(_PAYLOAD_STATS_SCHEMA))
    return (
        with_struct_fields(records.withColumnRenamed("fault", "earlier_fault"), decoded)
        .withColumn(
            "payload_digest", coalesce("payload_digest", "measured.payload_digest")
        )
        .selectExpr(
            "* EXCEPT (block, measured, earlier_fault, fault)",
            "coalesce(bigint(length(payload)), measured.payload_bytes) AS payload_bytes",
            f"coalesce(fault, measured.fault, IF({digest_mismatch}, 'wrong payload digest', earlier_fault)) AS fault",
        )
    )


def index_captures(captures: DataFrame) -> DataFrame:
    """Return capture metadata with payloads dropped and revisits resolved.

    A revisit inherits ``payload_bytes`` and ``payload_digest`` from the referenced record, whose page ID becomes
    ``refers_to``. If that record is missing or invalid, the revisit gets a ``fault``. The join is salted to avoid
    skew from heavily revisited records. The "record too long" fault is cleared, since payloads are not included.
    """
    metadata = materialize(
        captures.drop("payload").withColumn(
            "fault", nullif("fault", lit(_RECORD_TOO_LONG_FAULT))
        )
    )
    originals = (
        metadata.where("payload_digest IS NOT NULL AND fault IS NULL")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(expr("min(struct(page_id, payload_bytes, payload_digest)) AS original"))
    )
    revisits = salted_left_join(
        metadata.where("record_type = 'revisit'"),
        originals,
        "refers_to_record",
        "record_id",
    )
    resolved = revisits.selectExpr(
        "* EXCEPT (original, payload_bytes, payload_digest, fault)",
        "original.payload_bytes",
        "original.payload_digest",
        "coalesce(fault, IF(original IS NULL, 'revisit of an absent record', NULL)) AS fault",
        "original.page_id AS refers_to",
    )
    return metadata.where("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _validate_segments(keyed_segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return, per origin, the first segment's metadata (``head``) and count (``copies``), and any ``fault``."""
    fault_expr = f"""CASE
        WHEN any(conflicting) THEN 'conflicting segments'
        WHEN NOT (min(number) = 1 AND max(number) = count(*) AND count(number) = count(*))
            OR min(head) IS NULL OR max_by(total, number) IS NULL THEN 'missing segment'
        WHEN sum(length) <> max_by(total, number) THEN 'wrong total length'
        WHEN sum(length) > {max_record_bytes} THEN '{_RECORD_TOO_LONG_FAULT}'
    END"""
    return (
        keyed_segments.selectExpr(
            "* EXCEPT (block)", "length(block) AS length", "sha2(block, 256) AS digest"
        )
        .groupBy("origin", "number")
        .agg(
            F.min("head").alias("head"),
            count("head").alias("copies"),
            F.max("total").alias("total"),
            F.max("length").alias("length"),
            expr("min(digest) <> max(digest) OR min(total) <> max(total)").alias(
                "conflicting"
            ),
        )
        .groupBy("origin")
        .agg(
            F.min("head").alias("head"),
            F.sum("copies").alias("copies"),
            expr(fault_expr).alias("fault"),
        )
    )


def _measure_long_records(
    keyed_segments: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Add payload statistics (``measured``) to ``validation_results`` for oversized but otherwise valid records."""
    oversized = validation_results.where(col("fault") == _RECORD_TOO_LONG_FAULT)
    if oversized.isEmpty():
        return validation_results.withColumn(
            "measured", lit(None).cast(_PAYLOAD_STATS_SCHEMA)
        )
    output_ddl = f"origin STRING, measured {_PAYLOAD_STATS_SCHEMA}"
    schema = arrow_schema(output_ddl)

    def compute_payload_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_size(
                pc.binary_length(batch["block"]).to_numpy(), SLICE_BYTES
            )
            for row in batch[row_slice].to_pylist()
        )
        for (origin, is_http), segments in groupby(
            rows, itemgetter("origin", "is_http")
        ):
            blocks = (
                next(duplicates)["block"]
                for _, duplicates in groupby(segments, itemgetter("number"))
            )
            try:
                stats = dict(
                    zip(
                        ("payload_bytes", "payload_digest"),
                        measure_payload(blocks, is_http),
                    )
                )
            except FramingError as error:
                stats = {"fault": str(error)}
            yield pa.RecordBatch.from_pylist(
                [{"origin": origin, "measured": stats}], schema
            )

    http_flags = oversized.selectExpr(
        "origin", "(head.content_type ILIKE 'application/http%') IS TRUE AS is_http"
    )
    payload_stats = (
        salted_left_join(
            keyed_segments.select("origin", "number", "block"),
            http_flags,
            "origin",
            "number",
        )
        .where("is_http IS NOT NULL")
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(compute_payload_stats, output_ddl)
    )
    return validation_results.join(payload_stats, "origin", "left")


def _read_file_records(folder: Folder, file_name: str) -> Iterator[dict[str, Any]]:
    filesystem, root = folder.open()
    column_to_field = {
        column: field.lower()
        for column, field in (RECORD_FIELDS | SEGMENT_FIELDS).items()
    }
    with io.BufferedReader(
        filesystem.open_input_stream(f"{root}/{file_name}", compression=None), 1 << 20
    ) as stream:
        try:
            for fields, block in parse_records(
                gzip.open(stream) if stream.peek(2)[:2] == _GZIP_MAGIC else stream
            ):
                yield {"file_name": file_name, "block": block} | {
                    column: fields.get(field)
                    for column, field in column_to_field.items()
                }
        except FramingError as error:
            yield {"file_name": file_name, "fault": str(error)}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"file_name": file_name, "fault": "broken compression"}


def _batch_records(records: Iterable[dict[str, Any]]) -> Iterator[list[dict[str, Any]]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("block", b"")) + _FIELD_BYTES
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _decode_payload(block: bytes | None, is_http: bool | None) -> dict[str, Any]:
    if block is None:
        return {}
    try:
        payload = extract_http_payload(block) if is_http else block
    except FramingError as error:
        return {"fault": str(error)}
    return {"payload": payload, "payload_digest": payload_digest(payload)}
