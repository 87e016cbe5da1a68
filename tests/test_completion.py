"""Each snapshot gives one result once its rows stop arriving, also after a restart."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import time

import pytest

from statsync.streaming import completion

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "snapshot_key string, modified_at timestamp, country string, value bigint, year string"


def test_results_come_once_after_the_last_row(spark, workdir):
    source, out, checkpoint = (os.path.join(workdir, n) for n in ("in", "out", "checkpoint"))

    def arrive(key, *values):
        rows = [(key, T0, "Veltoria ", v, " 2015") for v in values] + [(key, T0, "Other", 9, "2015")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def start(quiet):
        return completion.start_completion(spark, source, out, checkpoint, quiet, every="500 milliseconds")

    def results():
        found = spark.read.schema(completion.RESULT_SCHEMA).parquet(out) if os.path.exists(out) else None
        return sorted(tuple(r) for r in found.collect()) if found else []

    arrive("a", 10, 20)
    query = start(20)
    while not (query.lastProgress and query.lastProgress["batchId"] > 0):
        time.sleep(0.2)
    arrive("a", 60)  # the second file of the same snapshot
    time.sleep(2)
    assert results() == []
    query.stop()
    completion.stop_when_settled(start(20))  # the timer outlives the restart
    first = ("a", 5, 30.0, pytest.approx(statistics.stdev([10, 20, 60])))
    assert results() == [first]
    arrive("b", None, 7)
    completion.stop_when_settled(start(1))
    assert results() == [first, ("b", 3, 7.0, None)]


def test_all_stored_snapshots_give_a_result(spark, tables):
    found = completion.snapshot_completion(spark, tables, quiet_seconds=2).collect()
    stored = spark.read.parquet(f"{tables}/pop_snapshots.parquet")
    assert {r.snapshot_key: r.n_rows for r in found} == {r.snapshot_key: r["count"] for r in stored.groupBy("snapshot_key").count().collect()}
