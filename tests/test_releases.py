"""The report of every release equals a full recomputation, in whatever order and pieces releases arrive."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from statsync.operators import releases as R
from statsync.operators import reports
from statsync.plans import observations as PO
from statsync.plans import releases as PR

SCHEMA = "series_id string, year int, period string, value double, loaded_at timestamp, load_id bigint"


def recomputed(rows):
    """(best year, sum) of every series after each release that holds it, from all rows so far."""
    found = {}
    whole = [r for r in rows if None not in (r[0], r[1], r[2])]
    for release in sorted({(r[4], r[5]) for r in whole}):
        current = {}
        for r in sorted(whole, key=lambda r: (r[4], r[5], r[3] is not None, r[3] or 0)):
            if (r[4], r[5]) <= release:
                current[r[:3]] = r[3]
        sums = defaultdict(lambda: defaultdict(list))
        for (series, year, _), value in current.items():
            sums[series][year] += [] if value is None else [value]
        for series in {r[0] for r in whole if (r[4], r[5]) == release}:
            has, total, year = max((bool(v), sum(v), y) for y, v in sums[series].items())
            found[*release, series] = (year, total if has else None)
    return found


def made_up(n_releases=6, seed=4):
    draw = random.Random(seed)
    rows = []
    for k in range(n_releases):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(days=200 * k)
        for _ in range(25):
            value = draw.choice([None, *[float(v) for v in range(-3, 9)]])
            rows.append((draw.choice("ABC"), draw.randint(2000, 2003), draw.choice(["Q01", "Q02"]), value, at, k))
    return rows + [(None, 2000, "Q01", 1.0, at, 1), ("A", None, "Q01", 1.0, at, 1), ("A", 2000, None, 1.0, at, 1)]


def found(report):
    return {(r.loaded_at, r.load_id, r.series_id): (r.best_year, r.max_value) for r in report.collect()}


def test_any_order_and_pieces_give_a_full_recomputation(spark, workdir):
    rows = made_up()
    apply = lambda some: found(PR.apply_releases(spark, workdir, spark.createDataFrame(some, SCHEMA)))
    of = lambda *loads: [r for r in rows if r[5] in loads]
    assert apply(of(0)) == recomputed(of(0))
    assert apply(of(1, 3)) == recomputed(of(0, 1, 3))
    assert apply(of(2)) == recomputed(of(0, 1, 2, 3))  # came after a later one
    assert apply(of(4)[::2]) == recomputed(of(0, 1, 2, 3) + of(4)[::2])
    assert apply(of(4)) == recomputed(of(0, 1, 2, 3, 4))  # the rest of a release
    runs = os.listdir(workdir)
    assert apply(of(1, 4)) == recomputed(of(0, 1, 2, 3, 4)) and os.listdir(workdir) == runs  # applied before
    assert apply(of(5)) == recomputed(rows)
    now = {r.series_id: (r.best_year, r.max_value) for r in PR.current_best_year(spark, workdir).collect()}
    current = R.current_values(R.events(spark.createDataFrame(rows, SCHEMA)))
    assert now == {r.series_id: (r.best_year, r.max_value) for r in reports.best_year(current).collect()}


def test_a_run_touches_only_the_series_of_its_release(spark, workdir):
    rows = made_up(2)
    PR.apply_releases(spark, workdir, spark.createDataFrame([r for r in rows if r[5] == 0], SCHEMA))
    PR.apply_releases(spark, workdir, spark.createDataFrame([r for r in rows if r[5] == 1 and r[0] == "A"], SCHEMA))
    for table in PR.TABLES:
        written = spark.read.parquet(os.path.join(workdir, "run=2", table))
        assert {r.series_id for r in written.select("series_id").distinct().collect()} == {"A"}


@pytest.mark.parametrize("days", [1, 150, 10_000])
def test_blocks_of_any_length_agree(spark, days):
    rows = made_up()
    events = R.events(spark.createDataFrame(rows, SCHEMA))
    assert found(R.replay(events, events.limit(0), days)) == recomputed(rows)


def test_stored_releases_equal_a_full_recomputation(spark, odd_tables):
    rows = [tuple(r) for r in PO.cleaned_observations(spark, odd_tables).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    got, want = found(PR.incremental_best_year(spark, odd_tables)), recomputed(rows)
    assert got.keys() == want.keys()
    for key, (year, total) in want.items():
        assert got[key] == (year, total if total is None else pytest.approx(total, rel=1e-9))


def test_only_series_with_very_many_events_are_cut_into_blocks(spark, monkeypatch):
    rows = made_up()
    events = R.events(spark.createDataFrame(rows, SCHEMA)).cache()
    assert R._in_blocks(events, events.limit(0)).count() == events.count()
    per_series = sorted(row["count"] for row in events.groupBy("series_id").count().collect())
    monkeypatch.setattr(R, "BLOCK_EVENTS", per_series[0])
    assert R._in_blocks(events, events.limit(0)).count() > events.count()
    assert found(R.replay(events, events.limit(0))) == recomputed(rows)
