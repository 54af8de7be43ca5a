"""Web archives: what is written comes back, also through selective reads."""

from __future__ import annotations

import base64
import hashlib

from propspark.llm import archives
from propspark.sources.storage import new_run_dir

PAGES = [
    (5, "http://a/5", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://a/1", None),
    (2, "http://a/2", ""), (4, "http://ü/ä", "日本 \r\n\r\n text"), (7, "http://a/7\r\nX: y", "x" * 300_000),
    (3, "http://a/3", "<p>same</p>"), (None, "http://a/n", "<p>alone</p>"),
]


def write(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    return archives.write_archives(pages, new_run_dir(spark, "test"), **options)


def test_round_trip(spark):
    found = archives.read_records(write(spark, PAGES)).collect()
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or "") and (p is not None or h == "<p>alone</p>")
                    ) if html != "<p>alone</p>" else page
        revisit = page != first
        expected.append((str(page) if page is not None else None, len(data),
                         base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                         str(first) if revisit else None, None if revisit else html or ""))
    got = [(r.record, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_small_payloads_are_all_responses(spark):
    found = archives.read_records(write(spark, PAGES, least_bytes=1000))
    assert found.where("record_type = 'revisit'").count() == 0


def test_selected_records_only(spark):
    index = write(spark, PAGES)
    found = archives.read_records(index.where("url = 'http://a/5' OR record = '4'")).collect()
    assert sorted(r.record for r in found) == ["4", "5"]


def test_neighbouring_ranges_are_read_together():
    assert archives.merged_ranges([(100, 10), (0, 50), (500, 5)], most_gap=60) == [[(0, 50), (100, 10)], [(500, 5)]]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_records(archives.write_archives(pages, new_run_dir(spark, "test"))).count() == 0
