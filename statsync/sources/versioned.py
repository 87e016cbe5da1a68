"""A table published in whole versions: `<root>/version=<n>/`.

Each version is a complete Parquet folder written by one Spark job.  Spark's
completion marker, its last and smallest file, makes the version current, so a
reader sees the newest complete version or the one before it, never a partial
one, on object stores too; the version being read is never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statsync.sources import storage

PREFIX = "version="


def versions(root: str) -> list[int]:
    """Complete version numbers under a table root, oldest first."""
    return sorted(int(n[len(PREFIX):]) for n in storage.complete_folders(root) if n.startswith(PREFIX))


def current_version(root: str) -> int | None:
    """The newest complete version, or None."""
    vs = versions(root)
    return vs[-1] if vs else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version, or an empty frame of `schema` (None without one)."""
    v = current_version(root)
    if v is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(storage.join(root, f"{PREFIX}{v}"))


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> int:
    """Write df as the next version and make it current; returns the version number.

    A number is never used twice, also not one that a failed write left incomplete.
    """
    names = [info.base_name for info in storage.list_dir(root)]
    v = max([int(n[len(PREFIX):]) for n in names if n.startswith(PREFIX)], default=0) + 1
    df.write.partitionBy(*partition_by).parquet(storage.join(root, f"{PREFIX}{v}"))
    return v


def write_once(df: DataFrame, uri: str) -> DataFrame:
    """Materialise a frame as Parquet at a new path and read it back (cuts lineage)."""
    if storage.exists(uri):
        raise FileExistsError(uri)
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


BATCH_PREFIX = "batch="


def commit_batch(df: DataFrame, root: str, batch_id: int | str) -> bool:
    """Write one micro-batch's output as `<root>/batch=<id>.<attempt>/` exactly once.

    A replayed batch with a complete folder is skipped, and readers see only
    complete folders, so a restart neither loses nor doubles rows.  Returns
    whether this call wrote it.
    """
    name = f"{BATCH_PREFIX}{batch_id}."
    if any(n.startswith(name) for n in storage.complete_folders(root)):
        return False
    df.write.parquet(storage.join(root, name + uuid.uuid4().hex))
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of every committed batch (an empty frame before the first)."""
    done = [storage.join(root, n) for n in storage.complete_folders(root) if n.startswith(BATCH_PREFIX)]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)
