"""Archived pages come back as they were; the WARC files are read by their lengths."""

import gzip
import re

from pyspark.sql import functions as F

from parcel_energy.llm.web_archive import archive_pages, archived_pages, read_records, write_warc

LONG = "<p>Grüße</p>\r\n\r\nWARC/1.1\r\n" * 20
PAGES = [(5, "http://a/x y", LONG), (3, "http://a/2", LONG), (9, None, LONG), (1, "http://b", "short"), (2, "http://b", "short"),
         (4, "http://c", None), (6, "http://c", ""), (None, "http://d", LONG), (7, "http://e", "z" * 2_000_000), (8, "http://e", "ab" * 50), (8, "http://e", "ab" * 50)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "head") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)


def expected(sha):
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    rows = []
    for page_id, _, html in PAGES:
        html = html or ""
        again = len(html.encode()) >= 100 and first[html] != page_id
        rows.append((page_id, len(html.encode()), sha(html), "revisit" if again else "response", first[html] if again else None))
    return sorted(rows, key=str)


def test_pages_are_recorded_once_and_read_back(spark, tmp_path, sha):
    pages(spark).write.parquet(str(tmp_path / "data" / "pages.parquet"))
    found = archived_pages(spark, str(tmp_path / "data"))
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(sha)


def test_payloads_are_stored_once(spark, tmp_path):
    archive_pages(spark, pages(spark), str(tmp_path / "a"))
    payloads = [r.payload for r in spark.read.parquet(str(tmp_path / "a" / "payloads")).collect()]
    assert sorted(payloads) == sorted({html or "" for _, _, html in PAGES})
    records = read_records(spark, str(tmp_path / "a"))
    assert sorted((r.page_id or 0, r.payload) for r in records.collect()) == sorted((i or 0, html or "") for i, _, html in PAGES)


def test_warc_files_hold_whole_records(spark, tmp_path, sha):
    archive_pages(spark, pages(spark), str(tmp_path / "a"))
    write_warc(read_records(spark, str(tmp_path / "a")), str(tmp_path / "warc"))
    found = []
    for file in (tmp_path / "warc").glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            http, _, payload = rest[:size].partition(b"\r\n\r\n")
            assert rest[size:size + 4] == b"\r\n\r\n" and http.startswith(b"HTTP/1.1 200 OK")
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == "sha256:" + sha(payload.decode())
                assert f"Content-Length: {len(payload)}".encode() in http
            else:
                assert not payload and re.fullmatch(r"<urn:page:\d+>", fields["WARC-Refers-To"])
            found.append(fields["WARC-Type"])
            data = rest[size + 4:]
    assert len(found) == len(PAGES) and found.count("revisit") == 3


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    archive_pages(spark, pages(spark), str(tmp_path / "a"))
    stored = spark.read.parquet(str(tmp_path / "a" / "payloads"))
    stored.withColumn("payload", F.concat("payload", F.lit("!"))).write.parquet(str(tmp_path / "b" / "payloads"))
    spark.read.parquet(str(tmp_path / "a" / "heads")).write.parquet(str(tmp_path / "b" / "heads"))
    try:
        read_records(spark, str(tmp_path / "b")).select("payload_digest").collect()
    except Exception as error:
        assert "damaged payload" in str(error)
    else:
        raise AssertionError("a damaged payload was returned")


def test_no_pages(spark, tmp_path):
    archive_pages(spark, pages(spark).limit(0), str(tmp_path / "a"))
    assert read_records(spark, str(tmp_path / "a")).count() == 0
