"""The command line runs any job by name."""

from __future__ import annotations

import os

from statsync.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("best_year_report", "incremental_mirror", "indicator_ingest", "observations_stream_load",
                     "reports_on_snapshot_arrival", "observation_revisions"):
        assert expected in names
    assert "all_reports" not in names


def test_runs_a_job_and_writes_parquet(spark, tables, workdir):
    out = os.path.join(workdir, "best")
    assert main(["best_year_report", tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("series_id").distinct().count() > 0
