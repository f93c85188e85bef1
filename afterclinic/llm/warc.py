"""Build WARC (ISO 28500) record headers, and read and write WARC files.

A record is a row with two binary columns. `header` holds all bytes before the payload: the WARC
header and, if the block is an HTTP message, the HTTP header. `payload` holds the remaining bytes.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    decode,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
)

from afterclinic.llm.support.columns import let

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 * 2**20
_BLOCK_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class MalformedWarc(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest conventional in WARC headers, without the algorithm prefix."""

    def encode(hex_digest: Column) -> Column:
        chunks = [
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        ]
        digits = concat(*[lpad(chunk, 8, "0") for chunk in chunks])
        return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), encode)


def make_record_id(name: Column) -> Column:
    """A WARC-Record-ID that is the same for the same name: a version 8 UUID from its hash."""
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def warc_header(fields: Mapping[str, Column]) -> Column:
    """Format `fields` as a WARC header, omitting null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def header_field(header: Column, name: str) -> Column:
    """Extract a WARC header field, or null if missing or empty. HTTP header fields are ignored."""
    header_text = substring_index(decode(header, "ISO-8859-1"), RECORD_END, 1)
    value = regexp_extract(header_text, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(F.encode(value, "ISO-8859-1").cast("string"), lit(""))


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory, one WARC file per partition, preserving row order."""
    # Spark's text writer passes bytes through unchanged, whether they are valid text or not.
    serialized = records.select(concat("header", "payload").cast("string"))
    serialized.write.text(path, compression=compression, lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with their source `file` and `position`.

    A task loads the raw bytes of one file at a time, so files must be under 2 GB. Corrupt or
    truncated files raise `MalformedWarc`.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for position, (header, payload) in enumerate(
                    split_records(content.as_py())
                ):
                    rows.append(
                        dict(
                            file=file, position=position, header=header, payload=payload
                        )
                    )
                    if (size := size + len(header) + len(payload)) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse, "file string, position long, header binary, payload binary"
    )


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in a WARC file."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from _parse_records(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedWarc(f"a file cannot be decompressed: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise MalformedWarc(f"a record starts with {version[:40]!r}")
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _BLOCK_LENGTH.search(header)):
            raise MalformedWarc("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise MalformedWarc("a record does not end where its Content-Length says")
        separator = _HTTP_BLOCK.search(header) and _BLANK_LINE.search(block)
        payload_start = separator.end() if separator else 0
        yield header + block[:payload_start], block[payload_start:]
