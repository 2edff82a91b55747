"""Tests for WARC reading and writing. All pages and archives are synthetic; several are deliberately corrupted."""

import gzip
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from barloom.errors import InputError
from barloom.llm.warc_format import (
    FramingError,
    extract_http_payload,
    measure_payload,
    payload_digest,
)
from barloom.llm.warc_reader import index_captures, read_captures, read_records
from barloom.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_warc_record(block: bytes, **fields: object) -> bytes:
    headers = "".join(
        f"warc-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def first(record_id: str, block: bytes) -> bytes:
    return make_warc_record(
        block, type="resource", record_id=record_id, segment_number=1
    )


def make_continuation_record(
    origin_id: str, segment_number: object, block: bytes, **fields: object
) -> bytes:
    return make_warc_record(
        block,
        type="continuation",
        record_id="other",
        segment_origin_id=origin_id,
        segment_number=segment_number,
        **fields,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_pages_round_trip_and_duplicate_payloads_refer_to_lowest_id(
    spark, tmp_path, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "0\r\n\r\nWARC/1.1\r\n\r\n",
        generate_prose(0, 30_000),
        "x" * 3000,
        "one",
    ]
    rows = [
        (index, f"https://example.org/{index} é\r\nX: y", text)
        for index, text in enumerate(texts)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["page", "payload", "digest"], lit(1))
    )
    layout = ArchiveLayout(segment_bytes=70, chunk_bytes=33)
    write_archives(pages, str(tmp_path), layout, broadcast_bytes=broadcast_bytes)
    captures = read_captures(spark, str(tmp_path))
    revisits = {1: 0, 13: 10, 14: 3}
    payloads = [(text or "").encode() for text in texts]
    assert {int(row.page_id): row.payload for row in captures.collect()} == {
        index: None if index in revisits else payload
        for index, payload in enumerate(payloads)
    }
    for row in index_captures(captures).collect():
        index = int(row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (
            len(payloads[index]),
            payload_digest(payloads[index]),
        )
        expected = (
            ("revisit", str(revisits[index]))
            if index in revisits
            else ("response", None)
        )
        assert (row.record_type, row.refers_to, row.fault) == (*expected, None)
        assert row.url == f"https://example.org/{index}%20%C3%A9%0D%0AX:%20y"


def test_round_trip_preserves_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (1, None, "a"),
        *[(2, "u", "b" * 500)] * 2,
        *[(3, "u", "c")] * 2,
    ]
    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        str(tmp_path),
        ArchiveLayout(segment_bytes=200),
    )
    index_df = index_captures(read_captures(spark, str(tmp_path))).select(
        "page_id", "url", "refers_to", "payload_bytes"
    )
    assert Counter(map(tuple, index_df.collect())) == {
        (None, "about:blank", "1", 1): 1,
        ("1", "about:blank", None, 1): 1,
        ("2", "u", None, 500): 2,
        ("3", "u", None, 1): 2,
    }


def test_writes_standard_reproducible_archives_and_rejects_non_empty_directory(
    spark, tmp_path
):
    pages = spark.createDataFrame([(1, "u", "é" * 100)], PAGE_SCHEMA).coalesce(1)
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    for name in ("one", "two"):
        write_archives(
            pages,
            str(tmp_path / name),
            ArchiveLayout(segment_bytes=200),
            captured_at=captured_at,
        )
    [first_archive], [second_archive] = (
        list((tmp_path / name).iterdir()) for name in ("one", "two")
    )
    content = gzip.decompress(first_archive.read_bytes())
    assert first_archive.read_bytes() == second_archive.read_bytes()
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"2020-01-02T00:00:00Z" in content
    )
    records_df = read_records(spark, str(first_archive.parent)).select(
        "record_type", "segment_number", "total_length"
    )
    assert records_df.collect() == [
        ("response", "1", None),
        ("continuation", "2", "298"),
    ]
    with pytest.raises(InputError, match="already holds files"):
        write_archives(pages, str(first_archive.parent))


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    reversed_segments = [
        make_continuation_record("sound", number, bytes([250 - number]))
        for number in range(11, 1, -1)
    ]
    files = {
        "a.warc": [
            make_continuation_record("sound", 12, b"\xff", segment_total_length=12),
            *reversed_segments,
            first("no end", b"a"),
        ],
        "b.warc": [
            first("sound", b"\x00"),
            reversed_segments[0],
            make_continuation_record("no start", 2, b"a", segment_total_length=1),
        ],
        "c.warc": [
            first("gap", b"a"),
            make_continuation_record("gap", 3, b"c", segment_total_length=2),
        ],
        "d.warc": [
            first("short", b"a"),
            make_continuation_record("short", 2, b"b", segment_total_length=9),
        ],
        "e.warc": [
            first("twice", b"a"),
            first("twice", b"b"),
            make_continuation_record("twice", 2, b"c", segment_total_length=2),
        ],
        "f.warc": [
            first("huge", b"a" * 99),
            make_continuation_record("huge", 2, b"b", segment_total_length=100),
        ],
        "g.warc": [
            first("unnumbered", b"a"),
            make_continuation_record("unnumbered", "two", b"b", segment_total_length=2),
        ],
        "h.warc": [
            make_warc_record(b"a", record_id="altered", payload_digest="sha1:AAAA"),
            make_warc_record(b"long", record_id="x")[:-6],
        ],
        "i.warc.gz": [
            gzip.compress(make_warc_record(b"kept", record_id="before the damage")),
            b"\x1f\x8b\x08 damage",
        ],
        "notes.txt": [b"not an archive"],
    }
    for name, parts in files.items():
        (tmp_path / name).write_bytes(b"".join(parts))
    captures = read_captures(spark, str(tmp_path), max_record_bytes=50).collect()
    assert {
        row.record_id or row.file_name: row.fault or row.payload for row in captures
    } == {
        "sound": bytes([0, *range(248, 238, -1), 255]),
        "no end": "missing segment",
        "no start": "missing segment",
        "gap": "missing segment",
        "unnumbered": "missing segment",
        "short": "wrong total length",
        "twice": "conflicting segments",
        "huge": "record too long",
        "altered": "wrong payload digest",
        "h.warc": "truncated record",
        "before the damage": b"kept",
        "i.warc.gz": "broken compression",
    }
    assert len(captures) == 12


def test_reports_revisit_of_missing_record(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record(b"", type="revisit", record_id="a", refers_to="gone")
    )
    assert (
        index_captures(read_captures(spark, str(tmp_path))).first().fault
        == "revisit of an absent record"
    )


def test_chunked_encoding_supports_extensions_and_trailers():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADER
            + b"2;x=y\r\n\r\n\r\nA\r\n0123456789\r\n00\r\nX: y\r\n\r\n"
        )
        == b"\r\n0123456789"
    )
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked")
        == b"Transfer-Encoding: chunked"
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"2\r\nab\r\n", b"9\r\nab\r\n0\r\n\r\n", b"1\r\nab\r\n0\r\n\r\n", b"-1\r\n"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(FramingError):
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body)
    with pytest.raises(FramingError):
        measure_payload([CHUNKED_RESPONSE_HEADER, body], is_http=True)


def test_indexes_size_digest_and_revisits_of_oversized_pages(spark, tmp_path):
    text = generate_prose(0, 500)
    pages = spark.createDataFrame(
        [(1, "u", text), (1, "u", text), (2, "v", text)], PAGE_SCHEMA
    )
    write_archives(
        pages, str(tmp_path), ArchiveLayout(segment_bytes=70, chunk_bytes=33)
    )
    corrupt_record = make_warc_record(
        b"a" * 199, record_id="altered", segment_number=1, payload_digest="sha1:AAAA"
    )
    (tmp_path / "a.warc").write_bytes(
        corrupt_record
        + make_continuation_record("altered", 2, b"a", segment_total_length=200)
    )
    index_df = index_captures(read_captures(spark, str(tmp_path), max_record_bytes=100))
    size_and_digest = len(text.encode()), payload_digest(text.encode())
    assert Counter(
        map(
            tuple,
            index_df.select(
                "payload_bytes", "payload_digest", "refers_to", "fault"
            ).collect(),
        )
    ) == {
        (*size_and_digest, None, None): 2,
        (*size_and_digest, "1", None): 1,
        (200, payload_digest(b"a" * 200), None, "wrong payload digest"): 1,
    }
