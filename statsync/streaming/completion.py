"""One result for each population snapshot, once its rows have stopped arriving.

A snapshot may arrive in several files, so the first of them says nothing about
the whole.  Each snapshot key keeps its running statistics and a timer, which every
further row puts off; the result is given when the timer runs out.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from statsync.functions.text import lenient_int, trim_spaces
from statsync.plans.observations import DEFAULT_HI, DEFAULT_LO
from statsync.plans.reports import DEFAULT_COUNTRY
from statsync.sources import storage
from statsync.sources.tables import POP_SNAPSHOTS, new_work_dir, table_path
from statsync.streaming.common import checkpoint, parquet_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
RESULT_SCHEMA = "snapshot_key string, n_rows bigint, mean_population double, stddev_population double"
QUIET_SECONDS = 600


class SnapshotStatistics(StatefulProcessor):
    """Rows, mean and squared distances of a snapshot's values, updated batch by batch."""

    def __init__(self, quiet_seconds: float):
        self.quiet_ms = int(quiet_seconds * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "n_rows bigint, n bigint, mean double, squares double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        n_rows, n, mean, squares = self.seen.get() if self.seen.exists() else (0, 0, 0.0, 0.0)
        for frame in rows:
            values = frame["value"].dropna().astype(float)
            n_rows += len(frame)
            if len(values):
                away, both = values.mean() - mean, n + len(values)
                squares += ((values - values.mean()) ** 2).sum() + away**2 * n * len(values) / both
                mean, n = mean + away * len(values) / both, both
        self.seen.update((int(n_rows), int(n), float(mean), float(squares)))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.quiet_ms)
        yield pd.DataFrame()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        n_rows, n, mean, squares = self.seen.get()
        self.seen.clear()
        spread = (squares / (n - 1)) ** 0.5 if n > 1 else None
        yield pd.DataFrame({"snapshot_key": [key[0]], "n_rows": [n_rows], "mean_population": [mean if n else None], "stddev_population": [spread]})

    def close(self) -> None:
        pass


def complete_snapshots(rows: DataFrame, quiet_seconds: float = QUIET_SECONDS) -> DataFrame:
    """Statistics of each snapshot_key of a stream, given once no row of it has come for quiet_seconds."""
    return rows.select("snapshot_key", "value").groupBy("snapshot_key").transformWithStateInPandas(
        SnapshotStatistics(quiet_seconds), RESULT_SCHEMA, "Append", "ProcessingTime"
    )


def start_completion(spark: SparkSession, source_uri: str, out_uri: str, checkpoint_uri: str,
                     quiet_seconds: float = QUIET_SECONDS, country: str = DEFAULT_COUNTRY,
                     lo: int = DEFAULT_LO, hi: int = DEFAULT_HI, every: str = "1 minute") -> StreamingQuery:
    """Append the range statistics of one country for every complete snapshot to out_uri.

    n_rows counts all rows of the snapshot.  Timers need a query that keeps
    running, so it looks for new rows and expired timers at an interval.
    """
    rows = parquet_stream(spark, source_uri)
    wanted = (trim_spaces("country") == country) & lenient_int("year").between(lo, hi)
    rows = rows.select("snapshot_key", F.when(wanted, F.col("value")).alias("value"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = complete_snapshots(rows, quiet_seconds).writeStream.format("parquet").option("path", out_uri)
        return writer.option("checkpointLocation", checkpoint_uri).trigger(processingTime=every).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stop_when_settled(query: StreamingQuery, looks: int = 3) -> None:
    """Stop the query once several looks in a row found no new row and every snapshot has given its result.

    A single look says too little: after a restart, the first repeats the last batch before it.
    """
    settled: set[str] = set()
    while query.isActive and len(settled) < looks:
        last = query.lastProgress
        if last and (last["numInputRows"] or any(s["numRowsTotal"] for s in last["stateOperators"])):
            settled.clear()
        elif last:
            settled.add(last["timestamp"])
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def snapshot_completion(spark: SparkSession, root: str, work_dir: str | None = None, quiet_seconds: float = 5.0) -> DataFrame:
    """Statistics of every snapshot of the table, each given once when its rows have stopped arriving."""
    work_dir = work_dir or new_work_dir(spark, "snapshot-completion")
    out_uri = storage.join(work_dir, "results")
    query = start_completion(spark, table_path(root, POP_SNAPSHOTS), out_uri, checkpoint(work_dir, "completion"), quiet_seconds, every="1 second")
    stop_when_settled(query)
    return spark.read.schema(RESULT_SCHEMA).parquet(out_uri)
