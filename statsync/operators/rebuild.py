"""What a series of mirror runs did or would have done, one run for each stored index page.

A run depends on what the runs before it left in the mirror.  For one file that
is the last thing an earlier run did with it, so window functions over the
file's own runs replace the sequence of runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsync.functions.text import last_path_segment
from statsync.operators.listing import DEFAULT_SUFFIXES, index_listing, suffix_filter
from statsync.operators.mirror import ADDED, DELETED, SKIPPED, UNCHANGED, UPDATED


def page_runs(pages: DataFrame, suffixes: Iterable[str] | None = DEFAULT_SUFFIXES) -> DataFrame:
    """Listed files of every page, with the run's place among the directory's runs.

    Columns: page_id, directory, name, file_url, size, last_modified, until (time of
    the directory's next page), run (counts pages that list a file) and next_page, the next of those.
    """
    files = suffix_filter(index_listing(pages), suffixes).withColumn("file_url", F.concat("url", "name")).drop("url")
    in_order = Window.partitionBy("directory").orderBy("fetched_at", "page_id")
    seen = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"), F.max("url").alias("url"))
    seen = seen.withColumn("directory", last_path_segment("url")).withColumn("until", F.lead("fetched_at").over(in_order))
    runs = seen.join(files.select("page_id").distinct(), "page_id", "left_semi").select(
        "page_id", "directory", "until",
        F.row_number().over(in_order).alias("run"),
        F.lead("page_id").over(in_order).alias("next_page"),
    )
    return files.join(runs, "page_id")


def with_payloads(files: DataFrame, digests: DataFrame) -> DataFrame:
    """files with payload: fetch_id, md5 and n_bytes of the latest download before `until`, NULL without one."""
    payload = F.struct("fetch_id", "md5", "n_bytes").alias("payload")
    downloads = digests.select(
        F.col("url").alias("file_url"), F.col("fetched_at").alias("until"), payload, F.lit(True).alias("is_download")
    )
    events = files.withColumn("is_download", F.lit(False)).unionByName(downloads, allowMissingColumns=True)
    order = [F.col("until").asc_nulls_last(), "is_download", "payload.fetch_id"]
    latest = F.last("payload", ignorenulls=True).over(Window.partitionBy("file_url").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return events.withColumn("payload", latest).where("NOT is_download").drop("is_download")


def mirror_history(files: DataFrame) -> DataFrame:
    """What each run does with each file, starting from an empty mirror.

    Takes files with payloads.  Columns: directory, page_id, run, name, action and
    held, what the mirror and its manifest have of the file after the run
    (NULL fields: nothing).
    """
    by_file = Window.partitionBy("directory", "name").orderBy("run")
    next_listed = F.lead("run").over(by_file)
    usable = F.coalesce(F.col("payload.n_bytes") > 0, F.lit(False))
    entry = F.struct("payload.md5", "payload.fetch_id", "size", "last_modified")
    listed = files.select(
        "directory", "name", "run", "page_id", "next_page", next_listed.alias("next_listed"),
        F.lit(True).alias("listed"), F.when(usable, entry).alias("left"),
    )
    # The first run whose page no longer lists a file removes it.
    unlisted = listed.where("next_page IS NOT NULL AND (next_listed IS NULL OR next_listed > run + 1)").select(
        "directory", "name", (F.col("run") + 1).alias("run"), F.col("next_page").alias("page_id"),
        F.lit(False).alias("listed"),
        F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (
            ("md5", "string"), ("fetch_id", "bigint"), ("size", "bigint"), ("last_modified", "timestamp"))]).alias("left"),
    )
    events = listed.drop("next_page", "next_listed").unionByName(unlisted)
    held = F.last("left", ignorenulls=True)
    before = held.over(by_file.rowsBetween(Window.unboundedPreceding, -1))
    after = held.over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = events.withColumns({"had": before["md5"], "held": after})
    action = (
        F.when(~F.col("listed"), F.when(F.col("had").isNotNull(), DELETED))
        .when(F.col("left").isNull(), SKIPPED)
        .when(F.col("had").isNull(), ADDED)
        .when(F.col("had") != F.col("left.md5"), UPDATED)
        .otherwise(UNCHANGED)
    )
    done = events.withColumn("action", action).where("action IS NOT NULL")
    return done.select("directory", "page_id", "run", "name", "action", "held")


def remaining_files(history: DataFrame) -> DataFrame:
    """Files that the last run leaves in the mirror: directory, name, hash, fetch_id, size, last_modified."""
    last = history.groupBy("directory", "name").agg(F.max_by("held", "run").alias("held"))
    return last.where("held.md5 IS NOT NULL").select(
        "directory", "name", F.col("held.md5").alias("hash"), "held.fetch_id", "held.size", "held.last_modified"
    )
