"""A content-addressed archive of web pages, from which WARC records are put together again.

Each payload is stored once, under its SHA-256.  The exact head of each record, that is
all that stands before the payload, is kept in a table of its own.  Joining both gives
back the original records, and every payload is checked against its digest on the way.

Of records with equal payloads, the one with the smallest page id is a ``response`` and
the others are ``revisit`` records that refer to it; payloads under 100 bytes are
responses always.
Defined results: a null text counts as empty; null page ids come last; repeated rows have a record
each, and rows that repeat the smallest page id are all responses; a null address is left out
of the head, and white space in one is written as ``%20``; very long texts are archived
whole; an empty table gives an empty archive; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.llm.common import saved
from parcel_energy.session import fresh_path

#: Payloads from this size on are referred to when they come again.
LEAST_REVISITED = 100
LINE = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_head(page_id: Column, url: Column, digest: Column, size: Column, refers_to: Column, captured: str) -> Column:
    """All of a record before its payload: the archive's header fields and those of the HTTP response."""
    def field(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(LINE)), F.lit(""))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}"), field("Content-Type", "text/html; charset=utf-8"),
                    field("Content-Length", size.cast("string")), F.lit(LINE))
    again = refers_to.isNotNull()
    length = F.octet_length(http) + F.when(again, 0).otherwise(size)
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(page_id)), field("WARC-Date", captured),
        field("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        field("WARC-Refers-To", urn(refers_to)), field("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        field("Content-Type", "application/http; msgtype=response"), field("Content-Length", length.cast("string")),
        F.lit(LINE), http)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` to the new ``folder`` as the tables ``heads`` and ``payloads``."""
    payload = F.coalesce("html", F.lit(""))
    # As text, which is never empty, null ids join like others.
    rows = pages.select("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), "url",
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"), payload.alias("payload"))
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "page")).alias("first"))
    # Stored first, they leave Spark free to split a large group of copies in the joins.
    firsts = saved(spark, firsts.select("digest", F.col("first.page_id").alias("first_id"), "first.page"), "first-pages")
    refers_to = F.when((F.col("size") >= LEAST_REVISITED) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    heads = rows.drop("page").join(firsts, "digest").select("page_id", "digest", record_head(
        F.col("page_id"), F.col("url"), F.col("digest"), F.col("size"), refers_to, captured).alias("head"))
    heads.write.parquet(f"{folder}/heads")
    first_rows = rows.join(firsts, ["digest", "page"], "left_semi").dropDuplicates(["digest", "page"])
    first_rows.select("digest", "payload").write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records: ``page_id``, ``head``, ``payload`` with its size and digest, and what the head says.

    Fails if a stored payload does not have the digest under which it is kept.
    """
    actual = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"))
    said = lambda pattern: F.nullif(F.regexp_extract("head", pattern, 1), F.lit(""))
    heads = spark.read.parquet(f"{folder}/heads").select(
        "page_id", "digest", "head", said(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        said(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("bigint").alias("refers_to"))
    return heads.join(payloads, "digest").drop("digest")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``records`` as WARC files, compressed, to the new ``folder``."""
    record = F.when(F.col("record_type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    # A record ends with two line ends, which the text writer puts after each row.
    records.select(record.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and read back how each was recorded."""
    folder = fresh_path(spark, "web-archive")
    archive_pages(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_records(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
