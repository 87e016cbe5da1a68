"""Population snapshots: listing, picking the latest, cleaning, statistics, revisions.

A snapshot table holds one row per record of a saved snapshot file:
snapshot_key, modified_at, country, value, year (text).  Choosing the latest
snapshot is an aggregate over the (key, time) listing; only the chosen key is
brought to the driver, and the rows are then read with that key as a filter
that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.functions.text import lenient_int, trim_spaces
from statsync.operators.changes import DEFAULT_BUCKET_SECONDS, value_changes


class NoSnapshotError(LookupError):
    """Raised when a snapshot listing is empty."""


def snapshot_listing(snapshots: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per snapshot key (under a prefix) with its greatest modification time."""
    listing = snapshots.select("snapshot_key", "modified_at")
    if prefix is not None:
        listing = listing.where(F.col("snapshot_key").startswith(prefix))
    return listing.groupBy("snapshot_key").agg(F.max("modified_at").alias("modified_at"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when a frame is empty (a one-row probe, not a count)."""
    if df.isEmpty():
        raise NoSnapshotError(f"no {what}")
    return df


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row: the key with the greatest modified_at, a tie to the greater key."""
    best = F.max(F.struct("modified_at", "snapshot_key")).alias("best")
    return snapshots.agg(best).where(F.col("best").isNotNull()).select(
        F.col("best.snapshot_key").alias("snapshot_key"), F.col("best.modified_at").alias("modified_at")
    )


def latest_snapshot_key(snapshots: DataFrame) -> str:
    """The chosen key, brought to the driver; an empty listing is an error."""
    row = latest_snapshot(snapshots).first()
    if row is None:
        raise NoSnapshotError("no population snapshot exists")
    return row["snapshot_key"]


def latest_key_and_rows(snapshots: DataFrame, country: str) -> tuple[str, int]:
    """The latest key and how many of its rows belong to `country`, from one aggregate job.

    The count is the proven size of the country's indicator rows, which decides
    whether a join can broadcast them.
    """
    per_key = snapshots.groupBy("snapshot_key").agg(
        F.max("modified_at").alias("modified_at"),
        F.count_if(trim_spaces("country") == F.lit(country)).alias("n"),
    )
    row = per_key.agg(F.max(F.struct("modified_at", "snapshot_key", "n")).alias("best")).first()
    if row is None or row["best"] is None:
        raise NoSnapshotError("no population snapshot exists")
    return row["best"]["snapshot_key"], row["best"]["n"]


def clean_snapshot_rows(rows: DataFrame) -> DataFrame:
    """country and year lose surrounding spaces; year becomes an int or NULL; value kept."""
    return rows.select(
        trim_spaces("country").alias("country"),
        F.col("value"),
        lenient_int("year").alias("year"),
    )


def snapshot_rows(snapshots: DataFrame, key: str) -> DataFrame:
    """Stored rows of one snapshot, read by key."""
    return snapshots.where(F.col("snapshot_key") == F.lit(key))


def load_latest(snapshots: DataFrame) -> DataFrame:
    """Rows of the newest snapshot, cleaned."""
    key = latest_snapshot_key(snapshots.select("snapshot_key", "modified_at"))
    return clean_snapshot_rows(snapshot_rows(snapshots, key))


def country_rows(indicator: DataFrame, country: str) -> DataFrame:
    """Cleaned indicator rows of one country (exact, case-sensitive)."""
    return indicator.where(F.col("country") == F.lit(country))


def feed_of(key_col: str = "snapshot_key"):
    """The feed of a key: the text between its first and second '/', NULL without a second '/'."""
    k = F.col(key_col)
    return F.when(k.rlike(r"^[^/]*/[^/]*/"), F.regexp_extract(k, r"^[^/]*/([^/]*)/", 1))


def latest_per_feed(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot of every feed."""
    best = F.max(F.struct("modified_at", "snapshot_key")).alias("best")
    return (
        snapshots.select(feed_of().alias("feed"), "snapshot_key", "modified_at")
        .groupBy("feed")
        .agg(best)
        .select("feed", F.col("best.snapshot_key").alias("snapshot_key"),
                F.col("best.modified_at").alias("modified_at"))
    )


def snapshot_values(snapshots: DataFrame) -> DataFrame:
    """One value per (country, year, snapshot): the snapshot's greatest value; NULL years left out."""
    return (
        snapshots.select(
            trim_spaces("country").alias("country"),
            lenient_int("year").alias("year"),
            "snapshot_key",
            "modified_at",
            "value",
        )
        .where(F.col("year").isNotNull())
        .groupBy("country", "year", "snapshot_key")
        .agg(F.max("modified_at").alias("modified_at"), F.max("value").alias("value"))
    )


def revisions(snapshots: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every time a newer snapshot changes a country's value for a year.

    Snapshots of a (country, year) are ordered by modification time, then key;
    each is compared with the previous one (see `value_changes`, which keeps a
    pair present in every snapshot from landing in one task).
    """
    changes = value_changes(snapshot_values(snapshots), ["country", "year"], "modified_at", "snapshot_key",
                            bucket_seconds=bucket_seconds)
    return changes.select("country", "year", "snapshot_key", "old_value", "new_value")
