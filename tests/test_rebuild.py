"""Rebuilding a mirror, deciding on downloads, reading mirrored files and requesting all result pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from statsync.operators import mirror as M
from statsync.operators import rebuild
from statsync.plans import files as PF
from statsync.plans import indicator as PI
from statsync.plans import reports as PR
from statsync.sources import delimited, fetch

T0 = dt.datetime(2024, 1, 1)
FILES = ("page_id bigint, directory string, name string, file_url string, size bigint, last_modified timestamp, "
         "until timestamp, run int, next_page bigint")


def simulate(pages, downloads):
    """The runs one after another, as a mirror would do them."""
    out, held = [], {}
    for k, (page_id, at, names) in enumerate(pages):
        until = pages[k + 1][1] if k + 1 < len(pages) else None
        if not names:
            continue
        for name in sorted(set(held) - names):
            out.append((page_id, name, "deleted"))
            del held[name]
        for name in names:
            seen = [d for d in downloads if d[1] == name and (until is None or d[2] < until)]
            latest = max(seen, key=lambda d: (d[2], d[0]), default=None)
            if latest is None or not latest[4]:
                out.append((page_id, name, "skipped"))
                continue
            action = "added" if name not in held else "unchanged" if held[name] == latest[3] else "updated"
            out.append((page_id, name, action))
            held[name] = latest[3]
    return sorted(out), held


@pytest.mark.parametrize("seed", range(3))
def test_window_functions_equal_a_run_by_run_simulation(spark, seed):
    rng = random.Random(seed)
    pages = [(k, T0 + dt.timedelta(hours=k // 2), {n for n in "abcd" if rng.random() < 0.6}) for k in range(14)]
    # fetch_id, name, time, hash, bytes
    downloads = [(k, rng.choice("abcd"), T0 + dt.timedelta(hours=rng.randrange(-1, 8)), rng.choice("xy"), rng.choice([0, 1, 1]))
                 for k in range(40)]
    listed = [p for p in pages if p[2]]
    rows = []
    for run, (page_id, _, names) in enumerate(listed, start=1):
        until = pages[page_id + 1][1] if page_id + 1 < len(pages) else None
        after = listed[run][0] if run < len(listed) else None
        rows += [(page_id, "d", n, f"u/{n}", 1, T0, until, run, after) for n in names]
    digests = spark.createDataFrame(
        [(i, f"u/{n}", at, h, size) for i, n, at, h, size in downloads],
        "fetch_id bigint, url string, fetched_at timestamp, md5 string, n_bytes bigint")
    history = rebuild.mirror_history(rebuild.with_payloads(spark.createDataFrame(rows, FILES), digests))
    expected, held = simulate(pages, downloads)
    assert sorted((r.page_id, r.name, r.action) for r in history.collect()) == expected
    assert {r.name: r.hash for r in rebuild.remaining_files(history).collect()} == held


def test_page_runs_count_only_pages_that_list_files(spark):
    entry = "<pre><A HREF='/d/a.txt'>a.txt</A><br></pre>"
    at = [T0 + dt.timedelta(hours=k) for k in range(4)]
    pages = spark.createDataFrame(
        [(1, "https://h/d/", at[0], entry), (1, "https://h/d/", at[0], entry), (2, "https://h/d/", at[1], "error"),
         (3, "https://h/d/", at[2], entry)], "page_id bigint, url string, fetched_at timestamp, html string")
    got = sorted((r.page_id, r.run, r.until, r.next_page) for r in rebuild.page_runs(pages).collect())
    assert got == [(1, 1, at[1], 3), (3, 2, None, None)]


def test_download_plan_names_the_first_reason(spark):
    names = ["new", "size", "undated", "lost", "other", "same"]
    listing = spark.createDataFrame(
        [("d", "u/", n, 5, None if n == "undated" else T0) for n in names],
        "directory string, url string, name string, size bigint, last_modified timestamp")
    entry = {"hash": "h", "size": "5", "last_modified": "1/1/2024  12:00 AM"}
    body = {"files": {n: entry | ({"size": "4"} if n == "size" else {}) for n in names[1:]}}
    states = spark.createDataFrame([(1, "d", T0, json.dumps(body))],
                                   "state_id bigint, directory string, written_at timestamp, body string")
    objects = spark.createDataFrame(
        [(f"mirror/d/{n}", f'"{h}"', 5, T0) for n, h in (("size", "h"), ("undated", "h"), ("other", "x"), ("same", "h"))],
        "object_key string, etag string, size bigint, modified_at timestamp")
    got = {r.name: r.reason for r in M.download_plan(listing, objects, states).collect()}
    assert got == {"new": "new", "size": "changed", "undated": "changed", "lost": "damaged", "other": "damaged"}


def test_contents_are_read_by_their_own_header(spark, workdir):
    contents = {
        "a.data.Current": "value \tseries_id\tperiod\t year\r\n 1.5\tS1  \tQ01\t2013\r\n\r\n\t\t\t\r\n",
        "b.data.txt": 'series_id\tyear\tperiod\tvalue\tfootnote_codes\textra\n"a ""b""\tc"\t2014\tQ02\t-\tP\tz\nshort\n',
        "c.data.txt": "series_id\tyear\tvalue\nS\t1\t2\n",
        "d.txt": "plain text",
        "e.csv": "series_id\tyear\tperiod\tvalue\nS\t1\tQ01\t2\n",
    }
    root = os.path.join(workdir, "tables")
    rows = [(k, f"u/{n}", n, T0, 200, text.encode(), None) for k, (n, text) in enumerate(contents.items())]
    rows.append((99, "u/a.data.Current", "a.data.Current", T0 + dt.timedelta(1), 500, b"", "failed"))
    spark.createDataFrame(
        rows, "fetch_id bigint, url string, name string, fetched_at timestamp, status int, content binary, error string"
    ).write.parquet(os.path.join(root, "file_fetches.parquet"))
    got = PF.mirrored_files_load(spark, root, os.path.join(workdir, "out"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("u/a.data.Current", "S1", 2013, "Q01", 1.5, None), ("u/a.data.Current", None, None, None, None, None),
        ("u/b.data.txt", 'a "b"\tc', 2014, "Q02", None, "P"), ("u/b.data.txt", "short", None, None, None, None),
    ], key=str)
    assert [r.url for r in spark.read.parquet(os.path.join(workdir, "out", "incomplete")).collect()] == ["u/c.data.txt"]


def test_files_with_different_headers_are_read_by_name(spark, workdir):
    for name, text in (("a.tsv", "x \ty\n1\t2\n"), ("b.tsv", "y\t x\n4\t3\n")):
        with open(os.path.join(workdir, name), "w") as f:
            f.write(text)
    assert sorted((r.x, r.y) for r in delimited.read_delimited(spark, workdir).collect()) == [("1", "2"), ("3", "4")]
    with open(os.path.join(workdir, "c.tsv"), "w") as f:
        f.write("x\n5\n")
    with pytest.raises(ValueError, match="c.tsv"):
        delimited.read_delimited(spark, workdir)


def test_all_result_pages_are_requested_in_several_tasks(spark, workdir):
    def transport(url, headers, timeout):  # made up for the test: two pages for AAA, errors for BBB
        from pyspark import TaskContext

        page = int(url.rsplit("=", 1)[1])
        if "BBB" in url:
            return 500, b"", None
        record = {"country": {"value": "A"}, "date": str(2000 + page), "value": TaskContext.get().partitionId()}
        return 200, json.dumps([{"pages": 2}, [record]]).encode(), None

    root = os.path.join(workdir, "tables")
    spark.createDataFrame([(c, "P", f"{y}:{y}", 1) for c in ("AAA", "BBB") for y in range(8)],
                          "country_code string, indicator string, date_range string, page int"
                          ).write.parquet(os.path.join(root, "api_responses.parquet"))
    got = PI.fetch_indicator(spark, root, transport, os.path.join(workdir, "out"), contact="team@example.org").collect()
    assert sorted(r.year for r in got) == [2001] * 8 + [2002] * 8
    assert len({r.value for r in got}) > 1
    failed = spark.read.parquet(os.path.join(workdir, "out", "failed")).collect()
    assert len(failed) == 8 and {r.reason for r in failed} == {"http_status"}


def test_forecast_beats_repeating_the_year_before(spark, tables):
    current = PR.newest_per_key(PR.cleaned_observations(spark, tables)).toPandas()
    values = current.dropna(subset=["value"]).pivot_table(index=["series_id", "period"], columns="year", values="value")
    found = PR.series_forecast(spark, tables, 2025).toPandas().set_index(["series_id", "period"])["forecast"]
    assert found.notna().all()
    both = values[[2024, 2025]].dropna().join(found, how="inner")
    assert len(both) >= 100
    assert (both["forecast"] - both[2025]).abs().median() < (both[2024] - both[2025]).abs().median()
