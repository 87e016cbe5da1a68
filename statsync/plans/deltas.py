"""Jobs that store versions of files as chunks and send each chunk once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.operators import deltas as D
from statsync.sources import storage, versioned
from statsync.sources.tables import FILE_FETCHES, new_work_dir, read_table

STORE_SCHEMA = "md5 string, bytes binary"


class DamagedVersionError(RuntimeError):
    """Raised when stored chunks do not give a version's own bytes."""


def store_versions(spark: SparkSession, versions: DataFrame, store_root: str) -> DataFrame:
    """Cut versions of files into chunks, store the new ones, and return the plan.

    `versions` has file, changed_at, version_id and content; version_id is
    unique.  The plan has one row for each chunk: version_id, pos, n_bytes, md5
    and stored, whether the file had the chunk before.  A chunk is written once,
    whatever the number of files, versions and calls that hold it.  Every
    version is rebuilt from the store and its MD5 checked before the plan is returned.
    """
    work_dir = new_work_dir(spark, "file-deltas")
    cut = D.cut(versions).withColumns({"md5": F.md5("bytes"), "n_bytes": F.length("bytes").cast("bigint")})
    cut = versioned.write_once(cut, storage.join(work_dir, "chunks"))
    known = versioned.read_batches(spark, store_root, STORE_SCHEMA)
    new = cut.select("md5", "bytes").dropDuplicates(["md5"]).join(known.select("md5"), "md5", "left_anti")
    versioned.commit_batch(new, store_root, uuid.uuid4().hex)

    plan = versioned.write_once(D.with_stored(cut.drop("bytes")), storage.join(work_dir, "plan"))
    rebuilt = D.rebuilt(plan, versioned.read_batches(spark, store_root, STORE_SCHEMA))
    wanted = versions.where(F.length("content") > 0).select("version_id", F.md5("content").alias("md5"))
    damaged = wanted.join(rebuilt, ["version_id", "md5"], "left_anti").limit(5).collect()
    if damaged:
        raise DamagedVersionError(f"stored chunks do not give versions {[r.version_id for r in damaged]}")
    return plan.select("version_id", "pos", "n_bytes", "md5", "stored")


def download_deltas(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Chunks of every stored download, and which of them its file had before."""
    fetches = read_table(spark, root, FILE_FETCHES)
    versions = fetches.select(F.col("url").alias("file"), F.col("fetched_at").alias("changed_at"),
                              F.col("fetch_id").alias("version_id"), "content")
    return store_versions(spark, versions, store_root or new_work_dir(spark, "chunk-store"))
