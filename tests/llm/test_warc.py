"""Archives written and read back: whole payloads, one holder of each, the same files on every run."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

from seriesforge import session
from seriesforge.llm import warc

PAGES = [
    (1, "http://a.org/", "<p>é\r\n\r\nWARC/1.1\r\n"), (2, None, "<p>é\r\n\r\nWARC/1.1\r\n"), (3, "http://b.org/\r\nX: y", None), (4, "u", ""), (5, "u", "x" * 300_000),
    (5, "u", "x" * 300_000), (5, "v", "x" * 300_000), (5, "u", "other"), (None, "u", "null id"), (None, None, "null id"), (7, "u", "\x00\U0001f600"),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(4)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    wanted = sorted((p or 0, len((h or "").encode()), digest(h)) for p, _, h in PAGES)
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["payload_digest"]) for r in found) == wanted
    by_payload = defaultdict(list)
    for r in found:
        by_payload[r["payload_digest"]].append(r)
    for group in by_payload.values():
        held = [r for r in group if r["record_type"] == "response"]
        assert len(held) == 1 and held[0]["refers_to"] is None
        assert (held[0]["page_id"] or 0) == max(r["page_id"] or 0 for r in group)
        assert all(r["refers_to"] == held[0]["page_id"] for r in group if r["record_type"] == "revisit")


def test_same_archives_on_every_run_and_rolling(spark):
    pages = spark.createDataFrame([(i, f"u{i}", hashlib.sha256(str(i).encode()).hexdigest() * 20) for i in range(200)], "page_id long, url string, html string")
    runs = []
    for parts in (2, 7):
        folder = session.new_folder(spark, "warc-test")
        manifest = warc.write_archives(warc.page_records(pages.repartition(parts)), folder, archive_bytes=5000)
        runs.append(sorted((r["name"], r["n_records"], r["sha1"]) for r in manifest.collect()))
        assert warc.read_archives(spark, folder).where("record_type = 'response'").count() == 200
    assert runs[0] == runs[1] and len(runs[0]) > 3


def test_small_payloads_are_written_each_time(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    folder = session.new_folder(spark, "warc-test")
    warc.write_archives(warc.page_records(pages, least_revisit_bytes=3), folder)
    found = warc.read_archives(spark, folder).groupBy("payload_bytes", "record_type").count().collect()
    assert sorted(map(tuple, found)) == [(2, "response", 3), (3, "response", 1), (3, "revisit", 2)]


def test_no_pages(spark):
    folder = session.new_folder(spark, "warc-test")
    warc.write_archives(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert warc.read_archives(spark, folder).count() == 0
