"""The incremental mirror on a hand-built directory covering every branch of the change table."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from statsync.operators import listing as L
from statsync.operators import mirror as M
from statsync.plans import mirror as MJ
from statsync.sources import store

BASE = "https://files.example.net/pub/series/"
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()


def page(names_sizes, directory="d", extra=""):
    """An index page in the usual format: parent link, then date, size and anchor per entry."""
    entries = "".join(
        f" 5/22/2021   2:10 AM {size:>12} <A HREF=\"/pub/series/{directory}/{n}\">{n}</A><br>"
        for n, size in names_sizes
    )
    return (f"<html><body><pre><A HREF=\"/pub/series/\">[To Parent Directory]</A><br><br>{entries}"
            f"{extra}</pre></body></html>")


def inputs(spark):
    listed = [("new.txt", 1), ("lost.txt", 1), ("edit.txt", 1), ("same.txt", 1), ("fail.txt", 1), ("zero.txt", 0),
              ("skip.pdf", 3)]
    pages = spark.createDataFrame(
        [(1, BASE + "d/", T0, page(listed)),
         (2, BASE + "d/", T0 - dt.timedelta(days=1), page([("gone.txt", 1)])),  # an older page
         (3, BASE + "e/", T0, "<html><body><h1>Access Denied</h1></body></html>")],
        "page_id bigint, url string, fetched_at timestamp, html string")
    fetch_rows = [(10, "new.txt", b"a"), (11, "lost.txt", b"a"), (12, "edit.txt", b"b"), (13, "same.txt", b"a"),
                  (14, "fail.txt", None), (15, "zero.txt", b""), (16, "skip.pdf", b"pdf")]
    fetches = spark.createDataFrame(
        [(i, BASE + "d/" + n, n, T0, 200 if c is not None else 503, c, None if c is not None else "503 error")
         for i, n, c in fetch_rows]
        + [(9, BASE + "d/edit.txt", "edit.txt", T0 - dt.timedelta(days=2), 200, b"old", None)],
        "fetch_id bigint, url string, name string, fetched_at timestamp, status int, content binary, error string")
    a = md5(b"a")
    objects = spark.createDataFrame(
        [(f"mirror/d/{n}", f'"{a}"', 1, T0) for n in ("edit.txt", "same.txt", "fail.txt", "gone.txt", "orphan.txt")]
        + [("mirror/e/kept.txt", f'"{a}"', 1, T0), ("other/key", '"x"', 1, T0)],
        "object_key string, etag string, size bigint, modified_at timestamp")
    manifest = {"files": {n: {"hash": a, "size": "1", "last_modified": "5/22/2021   2:10 AM"}
                          for n in ("lost.txt", "edit.txt", "fail.txt", "gone.txt")}}
    states = spark.createDataFrame(
        [(100, "d", T0, json.dumps(manifest, indent=2)),
         (101, "e", T0, json.dumps({"files": {"kept.txt": {"hash": a, "size": "1", "last_modified": "x"}}}))],
        "state_id bigint, directory string, written_at timestamp, body string")
    return MJ.MirrorInputs(pages, fetches, objects, states)


EXPECTED = {"new.txt": "added", "lost.txt": "added", "edit.txt": "updated", "same.txt": "unchanged",
            "fail.txt": "skipped", "zero.txt": "skipped", "gone.txt": "deleted"}


def actions(plan):
    return {r.name: r.action for r in plan.collect()}


def test_plan_covers_every_branch(spark):
    i = inputs(spark)
    plan = M.plan_sync(M.filtered_listing(i.pages), M.download_digests(i.fetches), i.objects, i.states)
    assert {r.directory for r in plan.collect()} == {"d"}
    assert actions(plan) == EXPECTED
    assert {r.name for r in M.orphan_objects(i.pages, i.objects, i.states).collect()} == {"orphan.txt"}
    summary = {(r.action): (r.n_files, r.names) for r in M.change_summary(plan).collect()}
    assert summary["added"] == (2, ["lost.txt", "new.txt"])


def test_run_writes_deletes_commits_and_rerun_is_idempotent(spark, workdir):
    i = inputs(spark)
    store_root = os.path.join(workdir, "store")
    os.makedirs(os.path.join(store_root, "mirror", "d"))
    with open(os.path.join(store_root, "mirror", "d", "gone.txt"), "wb") as f:
        f.write(b"a")
    run = MJ.run_mirror(spark, i, workdir, store_root=store_root)
    assert actions(run.plan) == EXPECTED
    assert run.counts == {"added": 2, "updated": 1, "unchanged": 1, "skipped": 2, "deleted": 1}
    for name, content in (("new.txt", b"a"), ("lost.txt", b"a"), ("edit.txt", b"b")):
        with open(os.path.join(store_root, "mirror", "d", name), "rb") as f:
            assert f.read() == content
    assert not os.path.exists(os.path.join(store_root, "mirror", "d", "gone.txt"))
    assert {r.name: r.md5 for r in run.writes.collect()} == {"new.txt": md5(b"a"), "lost.txt": md5(b"a"),
                                                              "edit.txt": md5(b"b")}
    stored = {r.object_key: r.etag for r in store.store_objects(spark, store_root).collect()}
    assert stored == {"mirror/d/new.txt": f'"{md5(b"a")}"', "mirror/d/lost.txt": f'"{md5(b"a")}"',
                      "mirror/d/edit.txt": f'"{md5(b"b")}"'}
    manifest = {r.name: r.hash for r in M.manifest_entries(run.states).where("directory = 'd'").collect()}
    assert manifest == {"new.txt": md5(b"a"), "lost.txt": md5(b"a"), "edit.txt": md5(b"b"),
                        "same.txt": md5(b"a"), "fail.txt": md5(b"a")}
    # directory e has an error page: untouched, its old manifest stays current
    assert {r.name for r in M.manifest_entries(run.states).where("directory = 'e'").collect()} == {"kept.txt"}
    # the same inputs again: the run's own writes and deletes are known without a newer object list
    repeat = MJ.run_mirror(spark, i, workdir, store_root=store_root)
    assert repeat.counts == {"added": 0, "updated": 0, "unchanged": 4, "skipped": 2, "deleted": 0}
    assert repeat.writes.count() == 0 and repeat.deletes.count() == 0
    after = MJ.MirrorInputs(i.pages, i.fetches, MJ.inventory_after(spark, run, i.objects), run.states)
    second = M.plan_sync(M.filtered_listing(after.pages), M.download_digests(after.fetches), after.objects, after.states)
    assert actions(second) == {"new.txt": "unchanged", "lost.txt": "unchanged", "edit.txt": "unchanged",
                               "same.txt": "unchanged", "fail.txt": "skipped", "zero.txt": "skipped"}
    # the second run reads the input manifests plus the versions saved under the same state folder
    again = MJ.MirrorInputs(i.pages, i.fetches, after.objects, i.states)
    rerun = MJ.run_mirror(spark, again, workdir, store_root=store_root, state_root=run.state_root)
    assert rerun.writes.count() == 0 and rerun.deletes.count() == 0


def test_failed_writes_keep_old_manifest_entries(spark, workdir):
    i = inputs(spark)
    blocked = os.path.join(workdir, "not-a-folder")
    with open(blocked, "w") as f:
        f.write("x")
    run = MJ.run_mirror(spark, i, workdir, store_root=blocked)
    assert run.writes.where("ok").count() == 0 and run.writes.count() == 3
    manifest = {r.name: r.hash for r in M.manifest_entries(run.states).where("directory = 'd'").collect()}
    # edit.txt keeps its old entry, new.txt gets none, same.txt still gains one
    assert manifest["edit.txt"] == md5(b"a") and "new.txt" not in manifest and "same.txt" in manifest


def test_unsafe_names_never_become_keys(spark):
    html = page([("ok.txt", 1), ("../x.txt", 2), ("a&amp;b.txt", 3)]) + "<pre>" + page([("ghost.txt", 1)]) + "</pre>"
    pages = spark.createDataFrame([(1, BASE + "d/", T0, html), (1, BASE + "d/", T0, html)],
                                  "page_id bigint, url string, fetched_at timestamp, html string")
    assert {r.name for r in L.index_listing(pages).collect()} == {"ok.txt", "a&b.txt"}
    assert [r.name for r in L.unsafe_names(pages).collect()] == ["../x.txt"]
    sizes = {r.name: (r.size, r.last_modified) for r in L.index_listing(pages).collect()}
    assert sizes["a&b.txt"] == (3, dt.datetime(2021, 5, 22, 2, 10))


def test_index_entries_dirs_missing_sizes_and_repeats(spark):
    html = ("<html><PRE><a href='/pub/series/'>[To Parent Directory]</a><BR>"
            " 1/2/2020  1:05 PM     &lt;dir&gt; <A HREF=\"/pub/series/d/sub/\">sub</A><br>"
            " 1/2/2020  1:05 PM              <A HREF=\"/pub/series/d/nosize.txt\">nosize.txt</A><br>"
            " 1/2/2020  1:05 PM       10 <A HREF=\"/pub/series/d/r.txt\">r.txt</A><br>"
            " 3/4/2021 11:59 AM       20 <A HREF=\"/pub/series/d/r.txt\">r.txt</A><br></PRE></html>")
    pages = spark.createDataFrame([(7, BASE + "d/", T0, html)], "page_id bigint, url string, fetched_at timestamp, html string")
    got = {r.name: (r.size, r.last_modified) for r in L.index_listing(pages).collect()}
    assert got == {"nosize.txt": (None, dt.datetime(2020, 1, 2, 13, 5)), "r.txt": (20, dt.datetime(2021, 3, 4, 11, 59))}
    anchors = L.anchor_rows(pages).orderBy("pos").collect()
    assert [(a.pos, a.href, a.text) for a in anchors][:2] == [(1, "/pub/series/", "[To Parent Directory]"),
                                                               (2, "/pub/series/d/sub/", "sub")]


def test_manifest_scan_reports_corrupt_latest(spark):
    states = spark.createDataFrame(
        [(1, "d", T0, '{"files": {"a": {"hash": "h", "size": "12"}}}'),
         (2, "d", T0 + dt.timedelta(1), '{"files": {"a": {"hash"'),
         (3, "e", T0, '{"files": {"b": {"hash": "h2", "size": "x", "last_modified": "1/1/2020 1:00 AM"}}}')],
        "state_id bigint, directory string, written_at timestamp, body string")
    assert [r.directory for r in M.corrupt_manifests(states).collect()] == ["d"]
    assert [(r.directory, r.name, r.hash, r.size) for r in M.manifest_entries(states).collect()] == [("e", "b", "h2", None)]


def test_target_inventory_keeps_multipart_tags(spark):
    objects = spark.createDataFrame(
        [("mirror/d/a", '"abc"', 1, T0), ("mirror/d/b", '"abc-2"', 1, T0), ("mirror/d/c/d", '"x"', 1, T0),
         ("mirror//e", '"x"', 1, T0), ("mirror/d/f", 'noquotes', 1, T0)],
        "object_key string, etag string, size bigint, modified_at timestamp")
    assert {(r.name, r.hash) for r in M.target_inventory(objects).collect()} == {
        ("a", "abc"), ("b", "abc-2"), ("f", "noquotes")}


def test_fetch_digests_and_failures(spark):
    fetches = spark.createDataFrame(
        [(1, BASE + "d/a", "a", T0, 200, b"", None), (2, BASE + "d/b", "b", T0, 200, b"xy", None),
         (3, BASE + "d/c", "c", T0, None, None, "timeout")],
        "fetch_id bigint, url string, name string, fetched_at timestamp, status int, content binary, error string")
    fp = {r.fetch_id: r.md5 for r in M.content_fingerprints(fetches).collect()}
    assert fp == {1: "d41d8cd98f00b204e9800998ecf8427e", 2: md5(b"xy"), 3: None}
    r = M.fetch_failures(fetches).collect()[0]
    assert (r.directory, r.n_fetches, r.n_ok, r.n_empty, r.n_failed) == ("d", 3, 1, 1, 1)
    assert [(u.fetch_id, u.n_bytes) for u in M.usable_payloads(fetches).collect()] == [(2, 2)]


def test_listing_dates_parse_in_utc_in_any_spacing(spark):
    from statsync.functions.timefmt import format_listing_date, parse_listing_date

    df = spark.createDataFrame([("\t5/22/2021   2:10 am",), ("11/3/2020 11:59PM",), ("[To Parent Directory]",)], "t string")
    got = [r.ts for r in df.select(parse_listing_date("t").alias("ts")).collect()]
    assert got == [dt.datetime(2021, 5, 22, 2, 10), dt.datetime(2020, 11, 3, 23, 59), None]
    back = df.select(format_listing_date(parse_listing_date("t")).alias("s")).collect()
    assert [r.s for r in back] == ["5/22/2021 2:10 AM", "11/3/2020 11:59 PM", None]


def test_odd_manifest_members_harm_no_others(spark, workdir):
    i = inputs(spark)
    old = {"hash": md5(b"a"), "size": "1", "last_modified": "5/22/2021   2:10 AM"}
    # made up for the test: a number and a text that looks like an entry stand among the entries
    files = {"fail.txt": old, "gone.txt": old, "z.txt": 7, "y.txt": json.dumps(old), "x.txt": {"size": None}}
    states = spark.createDataFrame(
        [(100, "d", T0, json.dumps({"files": files})), (101, "t", T0, '{"files":"{}"}')],
        "state_id bigint, directory string, written_at timestamp, body string")
    entries = {r.name: (r.hash, r.size) for r in M.manifest_entries(states).collect()}
    assert entries == {"fail.txt": (md5(b"a"), 1), "gone.txt": (md5(b"a"), 1), "z.txt": (None, None),
                       "y.txt": (None, None), "x.txt": (None, None)}
    assert [r.directory for r in M.corrupt_manifests(states).collect()] == ["t"]
    run = MJ.run_mirror(spark, MJ.MirrorInputs(i.pages, i.fetches, i.objects, states), workdir)
    assert {n for n, a in actions(run.plan).items() if a == "deleted"} == {"gone.txt", "x.txt", "y.txt", "z.txt"}
    kept = {r.name: r.hash for r in run.manifest.collect()}
    assert kept["fail.txt"] == md5(b"a") and "gone.txt" not in kept
    assert sorted((r.directory, r.reason) for r in run.untouched.collect()) == [
        ("e", "empty_listing"), ("t", "corrupt_manifest"), ("t", "empty_listing")]
