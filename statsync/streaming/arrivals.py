"""Jobs triggered by arrivals: reports when a snapshot arrives, the mirror when an index page does.

Both treat a micro-batch as a signal naming what changed (snapshot keys,
directory URLs) and recompute those from the full source, so a snapshot or
page whose rows span several batches still ends complete, and a replayed
batch yields the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import lenient_int, trim_spaces
from statsync.operators import population as P
from statsync.operators import reports as R
from statsync.operators.observations import clean
from statsync.plans import mirror as MJ
from statsync.plans.observations import DEFAULT_HI, DEFAULT_LO, DEFAULT_PERIOD, DEFAULT_SERIES
from statsync.plans.reports import DEFAULT_COUNTRY
from statsync.sources import storage, versioned
from statsync.sources.tables import INDEX_PAGES, OBSERVATIONS, POP_SNAPSHOTS, new_work_dir, table_path
from statsync.streaming.common import checkpoint, parquet_stream, run_until_caught_up

STATS_SCHEMA = "snapshot_key string, modified_at timestamp, mean_population double, stddev_population double"
COMBINED_SCHEMA = "snapshot_key string, series_id string, year int, period string, value double, Population bigint"


def snapshot_stats(rows: DataFrame, country: str, lo: int, hi: int) -> DataFrame:
    """Range statistics of one country per snapshot key; keys without kept values get NULLs."""
    kept = (trim_spaces("country") == F.lit(country)) & lenient_int("year").between(lo, hi)
    v = F.when(kept, F.col("value"))
    return rows.groupBy("snapshot_key").agg(
        F.max("modified_at").alias("modified_at"),
        F.avg(v).alias("mean_population"),
        F.stddev_samp(v).alias("stddev_population"),
    )


def upsert_by_key(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of incoming replace rows of current with the same key."""
    return current.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def start_snapshot_reports(spark: SparkSession, snapshots_uri: str, observations_uri: str, out_root: str,
                           checkpoint_uri: str, country: str = DEFAULT_COUNTRY, lo: int = DEFAULT_LO,
                           hi: int = DEFAULT_HI, series_id: str = DEFAULT_SERIES,
                           period: str = DEFAULT_PERIOD, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Recompute the statistics of every snapshot key a batch touches, upserted by key.

    When the newest snapshot changes, the combined report is refreshed for it
    and stored under that snapshot's key.
    """
    stats_root = storage.join(out_root, "stats")
    combined_root = storage.join(out_root, "combined")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        touched = batch.select("snapshot_key").distinct()
        full = spark.read.parquet(snapshots_uri).join(touched, "snapshot_key", "left_semi")
        current = versioned.read_current(spark, stats_root, STATS_SCHEMA)
        versioned.publish(upsert_by_key(current, snapshot_stats(full, country, lo, hi), "snapshot_key"), stats_root)
        stats = versioned.read_current(spark, stats_root, STATS_SCHEMA)
        newest = P.latest_snapshot(stats.select("snapshot_key", "modified_at")).first()
        if newest is None:
            return
        done = versioned.read_current(spark, combined_root, COMBINED_SCHEMA)
        is_newest = F.col("snapshot_key") == newest["snapshot_key"]
        # A snapshot's rows may arrive over several batches; each of them refreshes its report.
        if touched.where(is_newest).isEmpty() and not done.where(is_newest).isEmpty():
            return
        snaps = spark.read.parquet(snapshots_uri)
        ind = P.country_rows(P.clean_snapshot_rows(P.snapshot_rows(snaps, newest["snapshot_key"])), country)
        report = R.combined_report(clean(spark.read.parquet(observations_uri)), ind, series_id, period)
        report = report.select(F.lit(newest["snapshot_key"]).alias("snapshot_key"), *report.columns)
        versioned.publish(upsert_by_key(done, report, "snapshot_key"), combined_root)

    writer = parquet_stream(spark, snapshots_uri, max_files_per_trigger).writeStream.foreachBatch(refresh).option(
        "checkpointLocation", checkpoint_uri
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def reports_on_snapshot_arrival(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Statistics per snapshot key after the stream has seen every snapshot."""
    work_dir = work_dir or new_work_dir(spark, "snapshot-reports")
    out_root = storage.join(work_dir, "out")
    q = start_snapshot_reports(
        spark, table_path(root, POP_SNAPSHOTS), table_path(root, OBSERVATIONS), out_root,
        checkpoint(work_dir, "snapshots"),
    )
    run_until_caught_up(q)
    return versioned.read_current(spark, storage.join(out_root, "stats"), STATS_SCHEMA)


PLAN_SCHEMA = "batch_id bigint, directory string, name string, action string"


def start_mirror_on_arrival(spark: SparkSession, root: str, work_dir: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Run the incremental mirror for the directories whose index pages a batch brings."""
    out_root = storage.join(work_dir, "plans")

    def mirror_batch(batch: DataFrame, batch_id: int) -> None:
        urls = batch.select("url").distinct()
        if urls.isEmpty():
            return
        inputs = MJ.load_inputs(spark, root)
        pages = inputs.pages.join(urls, "url", "left_semi")
        dirs = urls.select(F.regexp_extract("url", r"([^/]+)/*$", 1).alias("directory"))
        fetch_dir = F.regexp_extract(F.col("url"), r"^(.*/)[^/]*$", 1)
        fetches = inputs.fetches.join(urls.select(F.col("url").alias("dir_url")),
                                      fetch_dir == F.col("dir_url"), "left_semi")
        objects = inputs.objects.join(
            dirs, F.regexp_extract("object_key", r"^[^/]+/([^/]+)/", 1) == dirs["directory"], "left_semi"
        )
        states = inputs.states.join(dirs, "directory", "left_semi")
        run = MJ.run_mirror(spark, MJ.MirrorInputs(pages, fetches, objects, states), work_dir)
        plan = run.plan.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "directory", "name", "action")
        versioned.commit_batch(plan, out_root, batch_id)

    pages = parquet_stream(spark, table_path(root, INDEX_PAGES), max_files_per_trigger)
    writer = pages.writeStream.foreachBatch(mirror_batch).option(
        "checkpointLocation", checkpoint(work_dir, "index-pages")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def mirror_on_index_arrival(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Every batch's mirror plan (batch_id, directory, name, action) after the stream caught up."""
    work_dir = work_dir or new_work_dir(spark, "mirror-stream")
    run_until_caught_up(start_mirror_on_arrival(spark, root, work_dir))
    return versioned.read_batches(spark, storage.join(work_dir, "plans"), PLAN_SCHEMA)


# ---------------------------------------------------------------- expected results as DuckDB SQL

REPORTS_ON_SNAPSHOT_ARRIVAL_SQL = r"""
SELECT snapshot_key, max(modified_at) AS modified_at,
       avg(value) FILTER (WHERE kept) AS mean_population,
       stddev_samp(value) FILTER (WHERE kept) AS stddev_population
FROM (SELECT *, coalesce(trim(country, ' ') = 'Veltoria'
                         AND regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
                         AND TRY_CAST(trim(year, ' ') AS INTEGER) BETWEEN 2013 AND 2018, false) AS kept
      FROM pop_snapshots)
GROUP BY snapshot_key
"""
