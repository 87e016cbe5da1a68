"""The daily run equals its parts put together, and a second run writes no file of the mirror."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from statsync.plans import files, indicator, mirror, refresh


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_daily_run_equals_its_parts(spark, request, workdir, which):
    root = request.getfixturevalue(which)
    got = {r.series_id: (r.best_year, r.max_value, r.Population) for r in refresh.daily_refresh(spark, root, workdir).collect()}

    held = {(r.directory, r.name) for r in mirror.target_inventory(spark, root).collect()}
    for r in mirror.incremental_mirror(spark, root).collect():
        held |= {(r.directory, r.name)} if r.action == "added" else set()
        held -= {(r.directory, r.name)} if r.action == "deleted" else set()
    sums = defaultdict(lambda: defaultdict(list))
    for r in files.mirrored_files_load(spark, root).collect():
        if tuple(r.url.split("/")[-2:]) in held:
            sums[r.series_id][r.year] += [] if r.value is None else [r.value]
    population = {r.year: r.value for r in indicator.indicator_latest_values(spark, root).collect() if r.country_code == "VLT"}
    assert got.keys() == sums.keys() and got
    for series, years in sums.items():
        known, total, year = max((bool(v), sum(v), -1 if y is None else y) for y, v in years.items())
        year = None if year == -1 else year
        assert got[series] == (year, pytest.approx(total) if known else None, population.get(year))

    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=2)
    assert refresh.daily_refresh(spark, root, workdir, now=later).count() == len(got)
    runs = sorted(os.listdir(os.path.join(workdir, "runs")))
    assert len(runs) == 2 and spark.read.parquet(os.path.join(workdir, "runs", runs[1], "writes")).isEmpty()
