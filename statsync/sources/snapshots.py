"""Indicator snapshots on storage: JSON-array files and JSON Lines folders.

Two layouts exist.  Array files hold one JSON array per snapshot and are
chosen by modification time.  Snapshots written here are JSON Lines folders
`<root>/snapshot_ts=<yyyyMMdd_HHmmss>/`, marked complete by Spark's `_SUCCESS`
file, so a reader never picks up half a snapshot.  An existing stamp is never overwritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statsync.functions.timefmt import snapshot_stamp
from statsync.sources import storage

SNAPSHOT_ROW = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("year", T.StringType()),
    ]
)
STAMP_PREFIX = "snapshot_ts="


def read_json_arrays(spark: SparkSession, uri: str, schema: T.StructType = SNAPSHOT_ROW) -> DataFrame:
    """One row per element of the JSON array each file holds.

    Multi-line mode is required: a file is one JSON document.  The schema is
    given so that nothing is inferred and year text stays as stored.
    """
    return spark.read.schema(schema).option("multiLine", True).json(uri)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Paths and modification times under a prefix, without reading content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(uri)
        .select("path", F.col("modificationTime").alias("modified_at"), "length")
    )


def write_snapshot(df: DataFrame, root: str, ts: datetime) -> str:
    """Write rows as a new snapshot stamped with a UTC time; returns its folder.

    NULL fields are written as JSON null so readers see every field.  Readers
    take a snapshot only with Spark's completion marker, its last file, so it
    appears complete or not at all.
    """
    stamp = snapshot_stamp(ts)
    final = storage.join(root, f"{STAMP_PREFIX}{stamp}")
    if storage.exists(final):
        raise FileExistsError(f"snapshot {stamp} already exists under {root}")
    df.write.option("ignoreNullFields", False).json(final)
    return final


def complete_stamps(root: str) -> list[str]:
    """Stamps of complete snapshot folders, oldest first."""
    return [n[len(STAMP_PREFIX):] for n in storage.complete_folders(root) if n.startswith(STAMP_PREFIX)]


def read_snapshot(spark: SparkSession, root: str, stamp: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one written snapshot."""
    schema = schema or T.StructType(
        [
            T.StructField("country", T.StringType()),
            T.StructField("value", T.LongType()),
            T.StructField("year", T.IntegerType()),
        ]
    )
    return spark.read.schema(schema).json(storage.join(root, f"{STAMP_PREFIX}{stamp}"))


def read_latest_snapshot(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of the newest complete snapshot; an empty root is an error."""
    stamps = complete_stamps(root)
    if not stamps:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return read_snapshot(spark, root, stamps[-1], schema)
