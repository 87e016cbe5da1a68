"""Jobs over saved population snapshots (pop_snapshots)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from statsync.operators import population as P
from statsync.sources import snapshots as S
from statsync.sources.tables import POP_SNAPSHOTS, new_work_dir, read_table

DEFAULT_PREFIX = "population_data/"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POP_SNAPSHOTS)


def snapshot_listing(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Snapshot keys under a prefix with their modification times; an empty prefix is an error."""
    listing = P.snapshot_listing(_snapshots(spark, root), prefix)
    return P.require_rows(listing, f"snapshot under {prefix!r}")


def latest_snapshot_pick(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot the reports read: newest modification time, a tie to the greater key."""
    picked = P.latest_snapshot(_snapshots(spark, root).select("snapshot_key", "modified_at"))
    return P.require_rows(picked, "population snapshot")


def latest_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot, cleaned for the reports."""
    return P.load_latest(_snapshots(spark, root))


def latest_snapshot_per_feed(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of every feed."""
    return P.latest_per_feed(_snapshots(spark, root))


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a country's value for a year from one snapshot to the next."""
    return P.revisions(_snapshots(spark, root))


def snapshot_write(spark: SparkSession, root: str, out_root: str | None = None,
                   ts: datetime | None = None) -> DataFrame:
    """Save the newest snapshot's cleaned rows as a new stamped snapshot and read it back."""
    out_root = out_root or new_work_dir(spark, "snapshots")
    ts = ts or datetime.now(timezone.utc)
    rows = P.load_latest(_snapshots(spark, root))
    S.write_snapshot(rows, out_root, ts)
    return S.read_latest_snapshot(spark, out_root).select("country", "value", "year")


# ---------------------------------------------------------------- expected results as DuckDB SQL

SNAPSHOT_LISTING_SQL = r"""
SELECT snapshot_key, max(modified_at) AS modified_at
FROM pop_snapshots WHERE starts_with(snapshot_key, 'population_data/') GROUP BY snapshot_key
"""

LATEST_SNAPSHOT_PICK_SQL = r"""
SELECT snapshot_key, modified_at FROM pop_snapshots
ORDER BY modified_at DESC, snapshot_key DESC LIMIT 1
"""

LATEST_SNAPSHOT_LOAD_SQL = r"""
SELECT trim(country, ' ') AS country, value,
       CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year
FROM pop_snapshots
WHERE snapshot_key = (SELECT snapshot_key FROM pop_snapshots
                      ORDER BY modified_at DESC, snapshot_key DESC LIMIT 1)
"""

LATEST_SNAPSHOT_PER_FEED_SQL = r"""
SELECT feed, snapshot_key, modified_at FROM (
  SELECT CASE WHEN regexp_matches(snapshot_key, '^[^/]*/[^/]*/')
              THEN regexp_extract(snapshot_key, '^[^/]*/([^/]*)/', 1) END AS feed,
         snapshot_key, modified_at,
         row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, snapshot_key DESC) AS rn
  FROM pop_snapshots)
WHERE rn = 1
"""

SNAPSHOT_REVISIONS_SQL = r"""
WITH per_snapshot AS (
  SELECT trim(country, ' ') AS country,
         CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
         snapshot_key, max(modified_at) AS modified_at, max(value) AS value
  FROM pop_snapshots GROUP BY 1, 2, 3),
ordered AS (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS n
  FROM per_snapshot WHERE year IS NOT NULL
  WINDOW w AS (PARTITION BY country, year ORDER BY modified_at, snapshot_key))
SELECT country, year, snapshot_key, old_value, value AS new_value
FROM ordered WHERE n > 1 AND old_value IS DISTINCT FROM value
"""

SNAPSHOT_WRITE_SQL = LATEST_SNAPSHOT_LOAD_SQL
