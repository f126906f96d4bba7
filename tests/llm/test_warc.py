"""Archives: exact round trip, revisits and independent gzip members."""

from __future__ import annotations

import gzip
import hashlib
import io

from lossbook.llm import warc


def test_round_trip_with_revisits(spark, scratch):
    """Payloads are made up, some with text that looks like a record's end."""
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é" * 600
    htmls = {1: "x" * 1000, 2: "x" * 1000, 3: "x" * 999, 4: "x" * 999, 5: None, 6: "", 7: tricky, 8: tricky, 9: "x" * 1000, 10: "big " * 900_000}
    pages = spark.createDataFrame([(p, None if p == 3 else f"http://h/{p} a\n", h, "z") for p, h in htmls.items()],
                                  "page_id long, url string, html string, record_type string")
    root = f"file://{scratch}"
    rows = {r.page_id: r for r in warc.read_archives(warc.archive_pages(pages.repartition(3), root), root).collect()}
    refers = {1: 9, 2: 9, 7: 8}
    assert set(rows) == set(htmls)
    for page_id, html in htmls.items():
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))
        assert row.html == (None if page_id in refers else payload)


def test_each_record_is_a_member_of_its_own():
    records = [warc.response_record(i, "http://h/", b"p" * n, "2020-01-01T00:00:00Z")[0] for i, n in enumerate((0, 5, 3_000_000))]
    out = io.BytesIO()
    entries = warc._rewrite(io.BytesIO(gzip.compress(b"".join(records))), out, {})
    for entry, record in zip(entries, records):
        assert gzip.decompress(out.getvalue()[entry["offset"]:entry["offset"] + entry["length"]]) == record


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(pages, f"file://{scratch}"), f"file://{scratch}").count() == 0


def test_store_names_that_spark_and_arrow_spell_differently():
    folders = ["s3a://pages/crawl", "s3n://pages/s3a://x", "s3://pages", "hdfs://name:8020/pages", "file:///pages/s3a"]
    assert [warc._address(f) for f in folders] == ["s3://pages/crawl", "s3://pages/s3a://x", "s3://pages", "hdfs://name:8020/pages", "file:///pages/s3a"]
