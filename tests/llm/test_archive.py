"""Byte-exact round-trip tests for the archive and WARC files. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from afterclinic.llm import warc
from afterclinic.llm.archive import archive_pages, archive_records, read_archive
from afterclinic.llm.queries import archived_pages
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/é", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (2, "http://c.example/\r\nWARC-Type: forged", None),
    (3, "http://d.example/", ""),
    (
        5,
        "http://e.example/",
        "😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50_000,
    ),
]


def record(content_type: bytes, block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\ncontent-type: %b\r\nX-Odd:  \xff\r\ncontent-length: %d\r\n\r\n"
    )
    return header % (content_type, len(block)) + block + b"\r\n\r\n"


def test_highest_id_is_response_and_digests_cover_full_payloads(spark, tmp_path):
    with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for (page_id, _, html), response_id in zip(
        EDGE_CASE_PAGES, [9, None, 9, 3, None, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if response_id else "response"
        expected.append((page_id, len(payload), digest, record_type, response_id))
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_page_records_round_trip_through_warc_files(spark, tmp_path, compression):
    archive_pages(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA), f"{tmp_path}/archive"
    )
    records_df = read_archive(spark, f"{tmp_path}/archive").select("header", "payload")
    warc.write_warc_files(records_df, f"{tmp_path}/files", compression)
    parsed_df = warc.read_warc_files(spark, f"{tmp_path}/files")
    assert sorted(parsed_df.select("header", "payload").collect()) == sorted(
        records_df.collect()
    )
    field_names = "Page-ID", "WARC-Record-ID", "WARC-Refers-To", "warc-target-uri"
    rows = parsed_df.select(
        [warc.header_field(parsed_df.header, name) for name in field_names]
    ).collect()
    fields_by_page = {page_id: values for page_id, *values in rows}
    assert fields_by_page["4"][1:] == [fields_by_page["9"][0], "about:blank"]
    assert fields_by_page["9"][1:] == [None, "http://b.example/é"]


def test_external_records_round_trip_with_deduplicated_payloads(cluster_like, tmp_path):
    body = bytes(range(256))
    originals = [
        record(b"application/warc-fields", b"a: b\r\n\r\nc"),
        record(b"text/plain", b""),
    ]
    originals += [
        record(b"application/http", b"HTTP/1.0 %d\n\n" % n + body) for n in range(300)
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive_records(
        warc.read_warc_files(cluster_like, f"{tmp_path}/in.warc.gz"), f"{tmp_path}/a"
    )
    assert pq.read_table(tmp_path / "a/payloads").num_rows == 3
    restored_rows = (
        read_archive(cluster_like, f"{tmp_path}/a").orderBy("position").collect()
    )
    assert [
        row.header + row.payload + b"\r\n\r\n" for row in restored_rows
    ] == originals


def test_handles_null_ids_duplicate_rows_and_small_payloads(spark, tmp_path):
    pages = [
        (None, "u", "long"),
        (1, "u", "long"),
        (1, "u", "long"),
        (2, "u", "s"),
        (3, "u", "s"),
    ]
    archive_pages(
        spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path / "a"), revisit_bytes=2
    )
    records_df = read_archive(spark, str(tmp_path / "a")).orderBy("page_id")
    rows = records_df.select(
        warc.header_field(records_df.header, "WARC-Type"), "content"
    ).collect()
    assert [record_type for record_type, _ in rows] == ["revisit", *["response"] * 4]
    assert rows[0].content == b"long"


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).collect() == []


def test_detects_corrupted_payload(spark, tmp_path):
    archive_pages(
        spark.createDataFrame(EDGE_CASE_PAGES[:1], PAGES_SCHEMA),
        str(tmp_path / "sound"),
    )
    # Copy the archive and deliberately corrupt the copy's payloads.
    for file in (tmp_path / "sound").glob("*/part-*"):
        copy_path = tmp_path / "damaged" / file.parent.name / file.name
        copy_path.parent.mkdir(parents=True, exist_ok=True)
        copy_path.write_bytes(file.read_bytes())
        if file.parent.name == "payloads":
            table = pq.read_table(file)
            corrupted_payloads = pa.array([b"other"] * len(table), pa.binary())
            pq.write_table(
                table.set_column(1, "payload", corrupted_payloads), copy_path
            )
    with pytest.raises(Exception, match="missing or damaged payload"):
        read_archive(spark, str(tmp_path / "damaged")).collect()


@pytest.mark.parametrize(
    "content", [b"HTTP/1.1", record(b"x", b"block")[:-6], b"WARC/1.1\r\n\r\n"]
)
def test_rejects_malformed_warc_files(content):
    with pytest.raises(warc.MalformedWarc):
        list(warc.split_records(content))


def test_rejects_corrupted_gzip_files():
    compressed = gzip.compress(record(b"x", b"block"))
    # Deliberately corrupted inputs: truncated, wrong checksum and invalid first block.
    for content in (
        compressed[:-12],
        compressed[:-8] + bytes(8),
        compressed[:10] + b"\xff" + compressed[11:],
    ):
        with pytest.raises(warc.MalformedWarc, match="cannot be decompressed"):
            list(warc.split_records(content))
