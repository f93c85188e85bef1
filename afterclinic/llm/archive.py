"""Content-addressed archive of WARC records that supports byte-exact reconstruction.

An archive is a directory with three parts:

- `payloads` stores deduplicated payloads, keyed and bucketed by SHA-256. Payload bytes are shuffled
  once on write and are read directly from their buckets.
- `headers` stores each record's exact header bytes and the SHA-256 of its payload.
- `manifest` is written last, after verification, so an incomplete archive is never readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from afterclinic.llm import warc
from afterclinic.llm.support.columns import group_key, empty_if_null
from afterclinic.llm.support.skew import join_salted, with_group_aggregates
from afterclinic.llm.support.tables import (
    bucket_count,
    open_bucketed,
    store,
    store_bucketed,
)

_PAYLOAD_SCHEMA = "sha256 string, payload binary"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_records(records: DataFrame, path: str) -> None:
    """Write WARC records, such as the output of `read_warc_files`, to a new archive.

    Null payloads are treated as empty, and duplicate records are preserved. Additional columns are
    stored with the header, except for the reserved names `sha256`, `in_record` and `content`.
    """
    records = records.withColumn("payload", coalesce("payload", lit(b"")))
    hashed = records.withColumns(
        {"sha256": sha2("payload", 256), "in_record": lit(True)}
    )
    _write_archive(hashed.drop("payload", "content"), records.select("payload"), path)


def archive_pages(
    pages: DataFrame,
    path: str,
    warc_date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 0,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new archive, keeping `page_id`.

    The payload is the full HTML encoded as UTF-8, or empty if null. Among pages with identical
    payloads of at least `revisit_bytes`, the page with the highest ID becomes the response record
    and the rest become revisit records that refer to it. Null IDs sort first, and duplicates of the
    response row are also responses. Null URLs become `about:blank`, and line breaks in URLs are
    percent-encoded. Other columns are ignored. Empty input produces an empty archive.

    Args:
        warc_date: The WARC-Date of the records.
    """
    url = coalesce("url", lit("about:blank"))
    url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    payload = empty_if_null("html").cast("binary")
    captures = pages.select(
        "page_id",
        url.alias("url"),
        sha2(payload, 256).alias("sha256"),
        warc.sha1_base32(payload).alias("sha1"),
        octet_length(payload).alias("bytes"),
    )
    record_id = warc.make_record_id(
        group_key("page_id", "url", "sha256", lit(warc_date))
    )
    captures = store(captures).withColumn(
        "own", struct("page_id", "url", record_id.alias("id"))
    )
    captures = with_group_aggregates(
        captures, ["sha256"], "own", [F.max("own").alias("response")]
    )

    is_revisit = (col("bytes") >= revisit_bytes) & (col("own.id") != col("response.id"))
    http_header = format_string(_HTTP_HEADER, "bytes")
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("own.id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("response.id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("response.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("response.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    header = (
        concat(warc.warc_header(warc_fields), http_header)
        .cast("binary")
        .alias("header")
    )
    headers = captures.select(
        "page_id", header, "sha256", (~is_revisit).alias("in_record")
    )
    _write_archive(headers, pages.select(payload.alias("payload")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's original `header` and `payload`, along with its additional columns.

    `content` holds the resolved payload, even for a page's revisit record, which omits it.
    Reading fails if a payload is missing or does not match its digest.
    """
    num_buckets = (
        spark.read.schema("buckets int").json(f"{path}/manifest").first().buckets
    )
    schema = StructType.fromDDL(_PAYLOAD_SCHEMA)
    payloads = open_bucketed(spark, f"{path}/payloads", schema, "sha256", num_buckets)
    headers = spark.read.parquet(f"{path}/headers")
    records = headers.select("sha256", struct("*").alias("record"))

    # Salt hot keys: digests with more records than the average bucket. There are fewer of them than
    # buckets, so they are safe to collect.
    ref_counts = headers.groupBy("sha256").count()
    hot_keys = ref_counts.filter(
        col("count") > max(headers.count() / num_buckets, 1)
    ).collect()
    is_hot_key = col("sha256").isin([row.sha256 for row in hot_keys])
    unskewed = (
        records.filter(~is_hot_key)
        .hint("shuffle_hash")
        .join(payloads, "sha256", "left")
    )
    skewed_inputs = records.filter(is_hot_key), payloads.filter(is_hot_key)
    joined = unskewed.unionByName(
        join_salted(*skewed_inputs, ["sha256"], "record.header", "left")
    )

    integrity_error = raise_error(concat(lit("missing or damaged payload "), "sha256"))
    digest_matches = sha2("payload", 256) == col("sha256")
    content = (
        when(digest_matches, col("payload")).otherwise(integrity_error).alias("content")
    )
    payload = when(col("in_record"), col("content")).otherwise(lit(b""))
    return (
        joined.select("record.*", content)
        .withColumn("payload", payload)
        .drop("in_record")
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    spark = headers.sparkSession
    num_buckets = bucket_count(spark)
    store(headers, f"{path}/headers")
    hashed = payloads.select(sha2("payload", 256).alias("sha256"), "payload")
    # Deduplicate on the payload bytes so a hash collision cannot silently merge different payloads.
    versions = hashed.groupBy("sha256").agg(collect_set("payload").alias("versions"))
    collision_error = raise_error(concat(lit("different payloads share "), "sha256"))
    payload = when(size("versions") == 1, col("versions")[0]).otherwise(collision_error)
    distinct_payloads = versions.select("sha256", payload.alias("payload"))
    store_bucketed(distinct_payloads, "sha256", num_buckets, f"{path}/payloads")
    manifest = spark.range(1, numPartitions=1).select(lit(num_buckets).alias("buckets"))
    manifest.write.json(f"{path}/manifest")
