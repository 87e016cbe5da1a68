"""Delimited observation files: padded headers, quoting, empty fields, header collisions."""

from __future__ import annotations

import os

import pytest

from statsync.plans import files

HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_keeps_text_as_written(spark, workdir):
    folder = os.path.join(workdir, "load_id=7")
    write(folder, "part-0.tsv", HEADER
          + "PRS30006011      \t1995\tQ01\t         1.5\t\n"
          + '"A\tB"\t 2013 \tQ02\t"say ""hi"""\tP\n'
          + "\t\t\t\t\n")
    raw = files.scan_observation_files(spark, workdir).collect()
    assert [tuple(r) for r in raw] == [
        ("PRS30006011      ", "1995", "Q01", "         1.5", None),
        ("A\tB", " 2013 ", "Q02", 'say "hi"', "P"),
        (None, None, None, None, None),
    ]
    assert [(r.position, r.name) for r in files.header_positions(spark, workdir).collect()] == [
        (1, "series_id"), (2, "year"), (3, "period"), (4, "value"), (5, "footnote_codes")]


def test_load_cleans_and_writes_parquet(spark, workdir):
    write(os.path.join(workdir, "in"), "a.tsv", HEADER + "X  \t 2013\tQ01\t  -2.5e+01\tR \nX\t2013.0\tQ1\t(NA)\t\n")
    out = os.path.join(workdir, "out")
    rows = files.load_observation_files(spark, os.path.join(workdir, "in"), out).collect()
    assert [tuple(r) for r in rows] == [("X", 2013, "Q01", -25.0, "R"), ("X", None, "Q1", None, None)]
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_colliding_or_empty_headers_fail(spark, workdir):
    write(os.path.join(workdir, "c"), "a.tsv", "series_id\tseries_id  \tyear\n1\t2\t3\n")
    with pytest.raises(ValueError):
        files.header_positions(spark, os.path.join(workdir, "c"))
    write(os.path.join(workdir, "e"), "a.tsv", "a\t \tb\n1\t2\t3\n")
    with pytest.raises(ValueError):
        files.scan_observation_files(spark, os.path.join(workdir, "e"))
