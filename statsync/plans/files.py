"""Jobs that read observation and snapshot files from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import path_segment_before_last
from statsync.operators import observations as O
from statsync.operators.listing import DEFAULT_SUFFIXES, suffix_filter
from statsync.sources import delimited, snapshots, storage
from statsync.sources.tables import FILE_FETCHES, new_work_dir, read_table
from statsync.sources.versioned import write_once

OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]


def header_positions(spark: SparkSession, files_uri: str, sep: str = "\t") -> DataFrame:
    """(position, name) of the normalised header of delimited files; fails on colliding or empty names."""
    names = delimited.header_names(files_uri, sep)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, name string")


def scan_observation_files(spark: SparkSession, files_uri: str) -> DataFrame:
    """Observation files as raw text columns, padding kept, empty fields NULL."""
    return delimited.read_delimited(spark, files_uri).select(*OBSERVATION_COLUMNS)


def load_observation_files(spark: SparkSession, files_uri: str, out_uri: str) -> DataFrame:
    """Read, normalise headers, trim and cast leniently, then write the observations as Parquet."""
    clean = O.clean(scan_observation_files(spark, files_uri)).select(*OBSERVATION_COLUMNS)
    return write_once(clean, out_uri)


def scan_snapshot_arrays(spark: SparkSession, files_uri: str) -> DataFrame:
    """Snapshot files holding one JSON array each, one row per element."""
    return snapshots.read_json_arrays(spark, files_uri).select("country", "value", "year")


def mirrored_files_load(spark: SparkSession, root: str, out_root: str | None = None,
                        only: DataFrame | None = None) -> DataFrame:
    """Observations from the bytes of the latest usable download of every mirrored file.

    Each file is read by its own header.  Rows are written to
    `<out_root>/observations`; `<out_root>/incomplete` lists the data files that
    lack a needed column.  `only` (directory, name) limits the files.
    """
    out_root = out_root or new_work_dir(spark, "mirrored-files")
    fetches = suffix_filter(read_table(spark, root, FILE_FETCHES).withColumn("name", F.col("url")), DEFAULT_SUFFIXES)
    latest = fetches.where(F.length("content") > 0).groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("best")
    )
    if only is not None:
        place = path_segment_before_last("url").alias("directory"), F.regexp_extract("url", "[^/]*$", 0).alias("name")
        latest = latest.select("best", *place).join(only, ["directory", "name"], "left_semi")
    contents = fetches.select("fetch_id", "url", "content").join(latest.select("best.fetch_id"), "fetch_id")
    rows = delimited.parse_contents(contents.drop("fetch_id"), OBSERVATION_COLUMNS[:-1], OBSERVATION_COLUMNS[-1:])
    rows = write_once(rows, storage.join(out_root, "lines"))
    incomplete = rows.where("NOT complete").where(F.regexp_extract("url", "[^/]*$", 0).contains(".data."))
    incomplete.select("url").write.parquet(storage.join(out_root, "incomplete"))
    clean = O.clean(rows.where("has_line").select(*OBSERVATION_COLUMNS, F.col("url").alias("_url")))
    return write_once(clean.select(F.col("_url").alias("url"), *OBSERVATION_COLUMNS), storage.join(out_root, "observations"))
