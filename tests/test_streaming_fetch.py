"""Streaming jobs resume after a stop without losing or doubling input; fetch isolates failures."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import zlib

import pytest

from statsync.operators import listing as L
from statsync.plans import downloads
from statsync.plans.observations import CURRENT_SCHEMA
from statsync.sources import fetch, parts, versioned
from statsync.streaming import arrivals, ingest
from statsync.streaming import observations as SO
from statsync.streaming.common import run_until_caught_up

OBS = ("series_id string, year string, period string, value string, footnote_codes string, "
       "load_id bigint, file_name string, loaded_at timestamp")
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def drop(spark, folder, name, rows, schema):
    """Add one Parquet file to a watched folder, appearing whole (written aside, then moved in)."""
    aside = tempfile.mkdtemp(prefix="statsync-drop-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(aside)
    part = [f for f in os.listdir(aside) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(os.path.join(aside, part), os.path.join(folder, f"{name}.parquet"))


def test_clean_append_resumes_without_doubles(spark, workdir):
    src, sink, ck = (os.path.join(workdir, p) for p in ("src", "sink", "ck"))
    os.makedirs(src)
    drop(spark, src, "load1", [(" A ", "2001", "Q01", " 1.5", None, 1, "f", T1)] * 2, OBS)
    run_until_caught_up(SO.start_clean_append(spark, src, sink, ck))
    assert spark.read.parquet(sink).count() == 2
    drop(spark, src, "load2", [("B", "x", "Q01", "-", None, 2, "f", T2)], OBS)
    drop(spark, src, "load3", [("C", "2003", "Q01", "3", None, 3, "f", T2)], OBS)
    run_until_caught_up(SO.start_clean_append(spark, src, sink, ck, max_files_per_trigger=1))
    run_until_caught_up(SO.start_clean_append(spark, src, sink, ck))
    rows = sorted(((r.series_id, r.year, r.value) for r in spark.read.parquet(sink).collect()), key=str)
    assert rows == sorted([("A", 2001, 1.5), ("A", 2001, 1.5), ("B", None, None), ("C", 2003, 3.0)], key=str)


def test_upsert_stream_late_load_never_overwrites(spark, workdir):
    src, table, ck = (os.path.join(workdir, p) for p in ("src", "current", "ck"))
    os.makedirs(src)
    drop(spark, src, "load2", [("A", "2001", "Q01", "2", None, 2, "f", T2)], OBS)
    run_until_caught_up(SO.start_upsert(spark, src, table, ck))
    drop(spark, src, "load1", [("A", "2001", "Q01", "1", None, 1, "f", T1), ("A", "2002", "Q01", "3", None, 1, "f", T1)], OBS)
    run_until_caught_up(SO.start_upsert(spark, src, table, ck))
    run_until_caught_up(SO.start_upsert(spark, src, table, ck))
    cur = {r.year: (r.value, r.load_id) for r in parts.read(spark, table, CURRENT_SCHEMA).collect()}
    assert cur == {2001: (2.0, 2), 2002: (3.0, 1)}


RESP = ("response_id bigint, country_code string, indicator string, date_range string, page int, "
        "requested_at timestamp, status int, body string")
GOOD = '[{"page": 1}, [{"date": "2001", "value": 5, "country": {"id": "X", "value": "Xland"}}]]'


def test_indicator_stream_quarantines_and_resumes(spark, workdir):
    src, out, ck = (os.path.join(workdir, p) for p in ("src", "out", "ck"))
    os.makedirs(src)
    drop(spark, src, "a", [(1, "XLD", "P", "2001:2001", 1, T1, 200, GOOD), (2, "XLD", "P", "x", 1, T1, 500, "")], RESP)
    run_until_caught_up(ingest.start_ingest(spark, src, out, ck))
    drop(spark, src, "b", [(3, "XLD", "P", "2001:2001", 1, T2, 200, GOOD)], RESP)
    run_until_caught_up(ingest.start_ingest(spark, src, out, ck))
    run_until_caught_up(ingest.start_ingest(spark, src, out, ck))
    rows = versioned.read_batches(spark, os.path.join(out, "rows"), "response_id bigint")
    assert sorted(r.response_id for r in rows.collect()) == [1, 3]
    assert [r.reason for r in ingest.quarantined_responses(spark, out).collect()] == ["http_status"]


SNAP = "snapshot_key string, modified_at timestamp, country string, value bigint, year string"


def test_reports_refresh_per_snapshot_key(spark, workdir):
    src, obs, out, ck = (os.path.join(workdir, p) for p in ("src", "obs", "out", "ck"))
    os.makedirs(src)
    drop(spark, obs, "o", [("S", "2014", "Q01", "1", None, 1, "f", T1)], OBS)
    drop(spark, src, "s1", [("k1", T1, "Veltoria", 10, "2013"), ("k1", T1, "Veltoria", 20, "2014 ")], SNAP)
    run_until_caught_up(arrivals.start_snapshot_reports(spark, src, obs, out, ck, series_id="S"))
    drop(spark, src, "s2", [("k2", T2, "Veltoria", 30, "2014"), ("k1", T1, "Veltoria", 30, "2015")], SNAP)
    run_until_caught_up(arrivals.start_snapshot_reports(spark, src, obs, out, ck, series_id="S"))
    stats = {r.snapshot_key: r.mean_population
             for r in versioned.read_current(spark, os.path.join(out, "stats"), arrivals.STATS_SCHEMA).collect()}
    assert stats == {"k1": 20.0, "k2": 30.0}
    combined = versioned.read_current(spark, os.path.join(out, "combined"), arrivals.COMBINED_SCHEMA).collect()
    assert {(r.snapshot_key, r.Population) for r in combined} == {("k1", 20), ("k2", 30)}


def test_fetch_isolates_failures_and_sends_user_agent(spark):
    def transport(url, headers, timeout):  # made up for the test: answers without a network
        assert "team@example.org" in headers["User-Agent"]
        if url.endswith("bad.txt"):
            raise OSError("connection reset")
        return 200, url.encode(), None

    listing = spark.createDataFrame(
        [("d", "https://h/pub/series/d/", "a.txt"), ("d", "https://h/pub/series/d/", "bad.txt"),
         ("d", "https://h/pub/series/d/", "../x.txt")], "directory string, url string, name string")
    got = {r.name: (r.status, r.content, r.error) for r in fetch.fetch(fetch.file_requests(listing), transport, "team@example.org").collect()}
    assert got["a.txt"] == (200, b"https://h/pub/series/d/a.txt", None)
    assert got["bad.txt"][0] is None and "connection reset" in got["bad.txt"][2]
    assert "../x.txt" not in got


def test_requests_say_whom_to_contact(spark):
    with pytest.raises(ValueError, match="contact"):
        fetch.user_agent(spark)
    spark.conf.set(fetch.CONTACT_SETTING, "data@example.org")  # made up for the test
    try:
        assert "data@example.org" in fetch.user_agent(spark)
        assert "other@example.org" in fetch.user_agent(spark, "other@example.org")
    finally:
        spark.conf.unset(fetch.CONTACT_SETTING)


def test_listing_guard_blocks_error_pages(spark):
    pages = spark.createDataFrame(
        [(1, "https://h/d/", T1, "<pre><A HREF='/d/a.txt'>a.txt</A><br></pre>"),
         (2, "https://h/d/", T2, "<html>Access Denied</html>"),
         (3, "https://h/e/", T1, "<PRE> 1/1/2020 1:00 AM 5 <a href=\"/e/b.txt\">b.txt</a></PRE>")],
        "page_id bigint, url string, fetched_at timestamp, html string")
    got = {r.url: (r.page_id, r.n_entries, r.blocked) for r in L.listing_guard(pages).collect()}
    assert got == {"https://h/d/": (2, 0, True), "https://h/e/": (3, 1, False)}


def test_mirror_runs_for_each_new_index_page(spark, workdir):
    import hashlib
    import json

    from tests.test_mirror import BASE, T0, page

    root = os.path.join(workdir, "tables")
    a = hashlib.md5(b"a").hexdigest()
    pages_schema = "page_id bigint, url string, fetched_at timestamp, html string"
    drop(spark, os.path.join(root, "index_pages.parquet"), "p1",
         [(1, BASE + "d/", T0, page([("x.txt", 1)]))], pages_schema)
    spark.createDataFrame(
        [(10, BASE + "d/x.txt", "x.txt", T0, 200, b"a", None), (11, BASE + "e/y.txt", "y.txt", T0, 200, b"b", None)],
        "fetch_id bigint, url string, name string, fetched_at timestamp, status int, content binary, error string",
    ).write.parquet(os.path.join(root, "file_fetches.parquet"))
    spark.createDataFrame([("mirror/d/x.txt", f'"{a}"', 1, T0)],
                          "object_key string, etag string, size bigint, modified_at timestamp"
                          ).write.parquet(os.path.join(root, "mirror_objects.parquet"))
    spark.createDataFrame([(1, "e", T0, json.dumps({"files": {"old.txt": {"hash": a}}}))],
                          "state_id bigint, directory string, written_at timestamp, body string"
                          ).write.parquet(os.path.join(root, "sync_states.parquet"))
    work = os.path.join(workdir, "work")
    run_until_caught_up(arrivals.start_mirror_on_arrival(spark, root, work))
    drop(spark, os.path.join(root, "index_pages.parquet"), "p2",
         [(2, BASE + "e/", T0, page([("y.txt", 1)], directory="e"))], pages_schema)
    run_until_caught_up(arrivals.start_mirror_on_arrival(spark, root, work))
    run_until_caught_up(arrivals.start_mirror_on_arrival(spark, root, work))
    plans = versioned.read_batches(spark, os.path.join(work, "plans"), arrivals.PLAN_SCHEMA)
    got = sorted((r.batch_id, r.directory, r.name, r.action) for r in plans.collect())
    assert got == [(0, "d", "x.txt", "unchanged"), (1, "e", "old.txt", "deleted"), (1, "e", "y.txt", "added")]
    with open(os.path.join(work, "store", "mirror", "e", "y.txt"), "rb") as f:
        assert f.read() == b"b"


def test_http_transport_reads_urls_and_reports_failures(spark, workdir):
    path = os.path.join(workdir, "a b.txt")
    with open(path, "wb") as f:
        f.write(b"payload")
    listing = spark.createDataFrame(
        [("d", f"file://{workdir}/", "a b.txt"), ("d", f"file://{workdir}/", "missing.txt")],
        "directory string, url string, name string")
    got = {r.name: (r.status, r.content, r.error) for r in fetch.fetch(fetch.file_requests(listing), contact="team@example.org").collect()}
    assert got["a b.txt"] == (200, b"payload", None)
    assert got["missing.txt"][1] is None and got["missing.txt"][2]


def test_unchanged_files_are_not_transferred_again(spark, workdir):
    files = {"u/a": b"one", "u/b": b"two", "u/c": b"", "u/plain": b"no tags here"}  # made up for the test
    served = os.path.join(workdir, "served")

    def run(contents, loads):
        def transport(url, headers, timeout):
            assert "team@example.org" in headers["User-Agent"]
            if url not in contents:
                raise OSError("connection reset")
            tag = None if url == "u/plain" else f'"{zlib.crc32(contents[url])}"'
            if tag and headers.get("If-None-Match") == tag:
                return 304, None, "304 Not Modified"
            return 200, contents[url], None, tag

        rows = [(k * 10 + n, u, T1) for n, u in enumerate(["u/a", "u/b", "u/c", "u/plain", "u/gone"]) for k in range(loads)]
        requests = spark.createDataFrame(rows, "request_id bigint, url string, requested_at timestamp")
        found = downloads.download_changed(spark, requests, served, transport, "team@example.org").orderBy("request_id").collect()
        return [(r.url, r.outcome, r.n_bytes) for r in found]

    gone, empty = ("u/gone", "failed", 0), ("u/c", "empty", 0)
    assert run(files, 1) == [("u/a", "transferred", 3), ("u/b", "transferred", 3), empty, ("u/plain", "transferred", 12), gone]
    same = [("u/a", "not_modified", 0), ("u/b", "not_modified", 0), empty, ("u/plain", "not_modified", 0), gone]
    assert run(files, 1) == same and os.listdir(served) == ["version=1"]
    assert run({**files, "u/b": b"three"}, 2) == [same[0], ("u/b", "transferred", 5), *same[2:], *same]
    assert run({k: v for k, v in files.items() if k != "u/a"}, 1)[0] == ("u/a", "failed", 0)
    assert run(files, 1)[0] == same[0]


def test_conditional_requests_are_spread_over_tasks(spark):
    def transport(url, headers, timeout):  # made up for the test: names the task that asks
        from pyspark import TaskContext

        return 200, str(TaskContext.get().partitionId()).encode(), None

    requests = spark.range(200).selectExpr("id AS request_id", "concat('u/', id) AS url", "timestamp'2025-01-01' AS requested_at")
    kept = spark.createDataFrame([], "url string, etag string, md5 string")
    answers = fetch.fetch_changed(requests, kept, transport, "team@example.org").collect()
    assert len(answers) == 200 and len({row.content for row in answers}) >= spark.sparkContext.defaultParallelism
