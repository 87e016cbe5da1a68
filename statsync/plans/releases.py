"""Jobs that keep the best-year report up to date release by release.

Each run that changes something adds a folder `run=<n>` with three tables: the
events it brought, the current values and the yearly sums of the series that it
touched, and their report rows.  The report is written last and makes the run count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.operators import releases as R
from statsync.operators import reports
from statsync.plans.observations import cleaned_observations
from statsync.sources import storage, versioned
from statsync.sources.tables import new_work_dir

EVENT_SCHEMA = "series_id string, year int, period string, loaded_at timestamp, load_id bigint, value double"
TABLES = {
    "events": EVENT_SCHEMA,
    "values": EVENT_SCHEMA,
    "sums": "series_id string, year int, yearly_sum double",
    "report": "loaded_at timestamp, load_id bigint, series_id string, best_year int, max_value double",
}


def _runs(table_root: str) -> list[int]:
    """Numbers of the complete runs, oldest first."""
    names = [info.base_name for info in storage.list_dir(table_root) if info.base_name.startswith("run=")]
    done = [n for n in names if storage.exists(storage.join(table_root, n, "report", "_SUCCESS"))]
    return sorted(int(n.removeprefix("run=")) for n in done)


def _read(spark: SparkSession, table_root: str, table: str, keys: list[str]) -> DataFrame:
    """A table's rows from all complete runs; of rows with the same keys the newest run's."""
    frames = [
        spark.read.schema(TABLES[table]).parquet(storage.join(table_root, f"run={n}", table)).withColumn("run", F.lit(n))
        for n in _runs(table_root)
    ]
    if not frames:
        return spark.createDataFrame([], TABLES[table])
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    others = [c for c in rows.columns if c not in (*keys, "run")]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("run", *others)).alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others]).select(*[c for c in rows.columns if c != "run"])


def _changes(spark: SparkSession, table_root: str, offered: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What offered events change: the new events, the current values of their series, those of them known before, and the events to replay."""
    release_key = [*R.KEY, *R.RELEASE]
    stored = _read(spark, table_root, "events", release_key).join(offered.select("series_id").distinct(), "series_id", "left_semi")
    stored = versioned.write_once(stored.select(*R.EVENT), storage.join(work_dir, "stored"))
    before = stored.withColumnRenamed("value", "before").withColumn("there", F.lit(True))
    changes = F.col("there").isNull() | (F.col("value").isNotNull() & (F.col("before").isNull() | (F.col("value") > F.col("before"))))
    new = offered.join(before, release_key, "left").where(changes).select(*R.EVENT)
    new = versioned.write_once(new, storage.join(work_dir, "new"))

    newest = stored.groupBy("series_id").agg(F.max(F.struct(*R.RELEASE)).alias("newest"))
    oldest = new.groupBy("series_id").agg(F.min(F.struct(*R.RELEASE)).alias("oldest"))
    touched = versioned.write_once(
        oldest.join(newest, "series_id", "left").select("series_id", F.coalesce(F.col("oldest") <= F.col("newest"), F.lit(False)).alias("late")),
        storage.join(work_dir, "touched"),
    )
    late, in_time = (touched.where(c).select("series_id") for c in ("late", "NOT late"))
    # Of a release that came in pieces, the greatest value counts, as in one piece.
    again = R.events(stored.join(late, "series_id", "left_semi").unionByName(new.join(late, "series_id", "left_semi")))
    values = _read(spark, table_root, "values", R.KEY).select(*R.EVENT).join(touched.select("series_id"), "series_id", "left_semi")
    known = values.join(in_time, "series_id", "left_semi")
    to_replay = new.join(in_time, "series_id", "left_semi").unionByName(again.select(*R.EVENT))
    return new, values, known, to_replay


def apply_releases(spark: SparkSession, table_root: str, obs: DataFrame) -> DataFrame:
    """Bring the report up to date with cleaned observation rows of any releases, and return it.

    Only series with new values are read and computed.  Rows that were applied
    before change nothing, so nothing is written for them.  A release that comes
    after a later one, or in pieces, has its series replayed from their first
    release, and the rows of the later releases are replaced.
    """
    work_dir = new_work_dir(spark, "releases")
    offered = versioned.write_once(R.events(obs), storage.join(work_dir, "offered"))
    if _runs(table_root):
        new, values, known, to_replay = _changes(spark, table_root, offered, work_dir)
    else:
        new, to_replay = offered, offered
        values = known = offered.limit(0)
    if new.isEmpty():
        return report(spark, table_root)

    run = storage.join(table_root, f"run={1 + max([int(i.base_name[4:]) for i in storage.list_dir(table_root)], default=0)}")
    new.write.parquet(storage.join(run, "events"))
    current = versioned.write_once(R.current_values(values.unionByName(new)), storage.join(run, "values"))
    reports.yearly_sums(current).select("series_id", "year", "yearly_sum").write.parquet(storage.join(run, "sums"))
    R.replay(to_replay, known).write.parquet(storage.join(run, "report"))
    return report(spark, table_root)


def report(spark: SparkSession, table_root: str) -> DataFrame:
    """The best year of each series right after every release that holds the series."""
    return _read(spark, table_root, "report", ["loaded_at", "load_id", "series_id"])


def current_best_year(spark: SparkSession, table_root: str) -> DataFrame:
    """The best year of every series now, from the yearly sums alone."""
    sums = _read(spark, table_root, "sums", ["series_id", "year"])
    return reports.best_year(sums.select("series_id", "year", F.lit(None).cast("string").alias("period"), F.col("yearly_sum").alias("value")))


def incremental_best_year(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Apply all stored observation rows to the report of every release and return it."""
    return apply_releases(spark, table_root or new_work_dir(spark, "best-year-history"), cleaned_observations(spark, root))
