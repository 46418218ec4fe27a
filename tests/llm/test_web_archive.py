"""Byte-exact round-trip tests for WARC files and the content-addressed archive."""

import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql.functions import lit

from millwright.llm import queries, queries_sql
from millwright.llm.warc_files import (
    RECORD_PARTS,
    header_field,
    read_warc,
    record_bytes,
    write_warc,
)
from millwright.llm.web_archive import Archive, build_capture_index
from tests.support import assert_same_rows, connect_duckdb


def record(block: bytes, headers: bytes = b"", trailer: bytes = b"\r\n\r\n") -> bytes:
    return b"WARC/1.0\r\n%bcontent-LENGTH:  %d\r\n\r\n%b%b" % (
        headers,
        len(block),
        block,
        trailer,
    )


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


# Synthetic records with nonstandard formatting, an incorrect digest, and a payload that itself looks like a record.
BODY = bytes(range(256)) + b"\r\n\r\n" + record(b"inner")
HTTP = b"Content-Type: application/http; msgtype=response\r\n"
RECORDS = [
    record(
        b"software: made up\r\n\r\n",
        b"WARC-Type: warcinfo\r\nX-Folded: a\r\n\tb \xff\r\n",
    ),
    record(
        b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n" + BODY,
        HTTP + b"WARC-Payload-Digest: sha1:WRONG\r\n",
    ),
    record(b"HTTP/1.0 404 Gone\nB: 2\n\n" + BODY, HTTP, trailer=b"\n"),
    record(b""),
    record(b""),
]


def test_external_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    for name in ("a.warc", "b.warc.gz"):
        archive = Archive.of_records(read_warc(spark, f"{tmp_path}/{name}")).add_to(
            f"{tmp_path}/store"
        )
    payloads = [BODY, b"software: made up\r\n\r\n"]
    assert_same_rows(
        archive.payloads.select("digest"),
        [(hashlib.sha256(p).hexdigest(),) for p in payloads],
    )
    restored_df = archive.records().orderBy("file", "position").select(record_bytes())
    assert [row[0] for row in restored_df.collect()] == RECORDS * 2
    mismatched_df = archive.payloads.withColumn(
        "packed", lit(archive.payloads.first().packed)
    )
    for corrupt_df in (mismatched_df, archive.payloads.limit(1)):
        with pytest.raises(Exception, match="lacks the true payload"):
            Archive(archive.headers, corrupt_df).records().collect()


def test_read_warc_handles_corrupt_files(spark, tmp_path):
    # The first file is deliberately truncated, and the second is deliberately not a WARC file.
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS[:2]))[:-40]
    )
    (tmp_path / "noise.warc").write_bytes(b"hello")
    (tmp_path / "empty.warc").write_bytes(b"")
    assert [
        row[0]
        for row in read_warc(spark, str(tmp_path), False)
        .select(record_bytes())
        .collect()
    ] == RECORDS[:1]
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, cluttered, tmp_path):
    dedupable_html = "é" * 50
    short_html = "x" * 99
    huge_html = "<p>" * 6_000_000
    rows = [
        (9, "http://a/", dedupable_html),
        (3, None, dedupable_html),
        (3, None, dedupable_html),
        (None, "http://b/", dedupable_html),
        (4, "http://c/\r\nWARC-Type: forged", short_html),
        (5, "", short_html),
        (6, "http://d/", None),
        (7, "http://e/", ""),
        (8, "http://f/", huge_html),
    ]
    archive = Archive.of_pages(
        cluttered("page_id long, url string, html string", rows)
    ).add_to(f"{tmp_path}/store")
    assert archive.payloads.count() == 3
    write_warc(archive.records(), f"{tmp_path}/warc")
    members = [
        m
        for path in tmp_path.glob("warc/*.warc.gz")
        for m in split_gzip_members(path.read_bytes())
        if m
    ]
    assert [(m[:10], m[-4:]) for m in members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * len(rows)
    records_df = read_warc(spark, f"{tmp_path}/warc")
    assert records_df.filter(
        header_field("warc_header", "warc-target-uri").endswith(
            "%0D%0AWARC-Type:%20forged"
        )
    ).count()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (9, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(build_capture_index(records_df), expected)


def test_archived_pages_handles_empty_input(spark, frame, tmp_path):
    frame("page_id long, url string, html string", []).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_archived_pages(spark, corpus_dir):
    assert_same_rows(
        queries.archived_pages(spark, corpus_dir),
        connect_duckdb(corpus_dir).sql(queries_sql.ARCHIVED_PAGES),
    )


def test_rerun_to_same_output_dir_appends_only_new_pages(spark, frame, tmp_path):
    rows = [(key, f"http://a/{key}", f"page {key}") for key in (1, 2, 2, 3, 4, 5)]
    for run, count in enumerate((5, 5, 6)):
        frame("page_id long, url string, html string", rows[:count]).write.parquet(
            f"{tmp_path}/{run}/pages.parquet"
        )
        index_df = queries.archived_pages(spark, f"{tmp_path}/{run}", f"{tmp_path}/out")
        expected = [
            (key, 6, hashlib.sha256(html.encode()).hexdigest(), "response", None)
            for key, _, html in rows
        ]
        assert_same_rows(index_df, expected[:count])


def test_write_warc_limits_file_size_and_preserves_record_order(spark, frame, tmp_path):
    records = [record(random.Random(i).randbytes(1000)) for i in range(60)]
    parts_df = frame(
        ", ".join(f"{part} binary" for part in RECORD_PARTS),
        [(r, None, None, None) for r in records],
    )
    write_warc(parts_df.coalesce(1), f"{tmp_path}/warc", file_bytes=5000)
    files = [path.read_bytes() for path in sorted(tmp_path.glob("warc/*.warc.gz"))]
    assert (
        max(map(len, files)) < 5000 + 1100
        and [m for file in files for m in split_gzip_members(file)] == records
    )
    assert read_warc(spark, f"{tmp_path}/warc").count() == 60
