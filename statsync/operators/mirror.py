"""Incremental mirror planning: inventory, manifest, change plan, next manifest and audits.

Inputs, all as tables:
  pages     directory index pages (page_id, url, fetched_at, html)
  fetches   downloads of listed files (fetch_id, url, name, fetched_at, status, content, error)
  objects   the mirror store's object list (object_key, etag, size, modified_at)
  states    saved manifest versions (state_id, directory, written_at, body JSON)

Adds and updates are judged against the store (content hash versus entity
tag), deletes against the manifest, so one full outer join would be wrong.
Planning never reads file contents: it takes downloads as digests (MD5 and
length), and contents are read again only for the files that are written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.functions.jsonenv import members, parsed, text_at
from statsync.functions.text import (
    last_path_segment, lenient_bigint, path_segment_before_last, strip_enclosing_quotes,
)
from statsync.functions.timefmt import parse_listing_date
from statsync.operators.listing import DEFAULT_SUFFIXES, current_listing

ADDED, UPDATED, UNCHANGED, SKIPPED, DELETED = "added", "updated", "unchanged", "skipped", "deleted"
OBJECT_PREFIX = "mirror"


def object_key(directory: str = "directory", name: str = "name") -> F.Column:
    """The store key 'mirror/<directory>/<name>' of a file."""
    return F.concat(F.lit(OBJECT_PREFIX + "/"), F.col(directory), F.lit("/"), F.col(name))


# ---------------------------------------------------------------- inventory

def target_inventory(objects: DataFrame) -> DataFrame:
    """Objects 'mirror/<dir>/<name>' as (directory, name, hash, size, modified_at).

    hash is the entity tag without one enclosing pair of double quotes, so a
    multipart tag such as '...-2' stays as it is and never equals an MD5.
    """
    key = F.col("object_key")
    pattern = r"^" + OBJECT_PREFIX + r"/([^/]+)/([^/]+)$"
    return objects.where(key.rlike(pattern)).select(
        F.regexp_extract(key, pattern, 1).alias("directory"),
        F.regexp_extract(key, pattern, 2).alias("name"),
        strip_enclosing_quotes("etag").alias("hash"),
        "size",
        "modified_at",
    )


# ---------------------------------------------------------------- manifests

def latest_states(states: DataFrame) -> DataFrame:
    """Latest manifest version per directory (greatest written_at, a tie to the greater state_id).

    The version is chosen from metadata and its body joined back by (directory,
    state_id), so ids only need to be unique within a directory.
    """
    best = F.max(F.struct("written_at", "state_id")).alias("best")
    chosen = states.select("directory", "written_at", "state_id").groupBy("directory").agg(best).select(
        "directory", F.col("best.state_id").alias("state_id"), F.col("best.written_at").alias("written_at")
    )
    bodies = states.select("directory", "state_id", "body").join(chosen, ["directory", "state_id"])
    readable = members(parsed("body"), "$.files").isNotNull()
    return bodies.select("directory", "state_id", "written_at", "body", readable.alias("readable"))


def manifest_entries(states: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Entries of each directory's latest readable manifest.

    Every member of its files gives a row; a member that is no object, or lacks
    a field, gives NULLs and leaves the others as they are.
    Columns: directory, name, hash, size (bigint or NULL), last_modified (text as stored).
    `latest`, the result of `latest_states(states)`, saves recomputing it.
    """
    latest = (latest if latest is not None else latest_states(states)).where("readable")
    files = members(parsed("body"), "$.files")
    return latest.select("directory", F.explode(files).alias("name", "e")).select(
        "directory",
        "name",
        text_at("e", "$.hash").alias("hash"),
        lenient_bigint(text_at("e", "$.size")).alias("size"),
        text_at("e", "$.last_modified").alias("last_modified"),
    )


def corrupt_manifests(states: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Directories whose latest manifest cannot be read."""
    latest = latest if latest is not None else latest_states(states)
    return latest.where(~F.col("readable")).select("directory", "state_id", "written_at")


def untouched(pages: DataFrame, states: DataFrame, listing: DataFrame | None = None,
              latest: DataFrame | None = None) -> DataFrame:
    """(directory, reason) of the directories that a mirror run leaves alone.

    empty_listing: the latest page lists no file a run would mirror, or there
    is no page.  corrupt_manifest: the latest manifest cannot be read.
    `listing` and `latest`, results of `filtered_listing` and `latest_states`, save recomputing them.
    """
    listing = listing if listing is not None else current_listing(pages, DEFAULT_SUFFIXES)
    known = pages.select(last_path_segment("url").alias("directory")).unionByName(states.select("directory"))
    empty = known.distinct().join(listing.select("directory"), "directory", "left_anti")
    corrupt = corrupt_manifests(states, latest).select("directory")
    return empty.withColumn("reason", F.lit("empty_listing")).unionByName(
        corrupt.withColumn("reason", F.lit("corrupt_manifest"))
    )


# ---------------------------------------------------------------- downloads

def download_digests(fetches: DataFrame) -> DataFrame:
    """MD5 and length of every download, computed where its bytes are read."""
    return fetches.select(
        "fetch_id", "url", "fetched_at", F.md5("content").alias("md5"), F.length("content").cast("bigint").alias("n_bytes")
    )


def latest_downloads(digests: DataFrame) -> DataFrame:
    """Latest download per file URL (greatest fetched_at, a tie to the greater fetch_id), from digests.

    Columns: file_url, fetch_id, fetched_at, md5, n_bytes.  A download listed twice counts once.
    """
    columns = ["fetched_at", "fetch_id", "md5", "n_bytes"]
    latest = digests.groupBy(F.col("url").alias("file_url")).agg(F.max(F.struct(*columns)).alias("d"))
    return latest.select("file_url", *[F.col(f"d.{c}").alias(c) for c in columns])


def latest_sizes(fetches: DataFrame) -> DataFrame:
    """file_url and n_bytes of the latest download per file URL that returned at least one byte."""
    sized = fetches.select("url", "fetched_at", "fetch_id", F.length("content").cast("bigint").alias("n_bytes"))
    latest = F.max(F.struct("fetched_at", "fetch_id", "n_bytes")).alias("d")
    return sized.where("n_bytes > 0").groupBy(F.col("url").alias("file_url")).agg(latest).select("file_url", "d.n_bytes")


def content_fingerprints(fetches: DataFrame) -> DataFrame:
    """MD5 of every download's bytes as 32 lower-case hex characters; NULL content gives NULL."""
    return fetches.select("fetch_id", "name", F.md5("content").alias("md5"))


def usable_payloads(fetches: DataFrame) -> DataFrame:
    """Downloads that returned at least one byte, whatever their status."""
    n = F.length("content").cast("bigint")
    return fetches.where(n > 0).select("fetch_id", "url", n.alias("n_bytes"))


def fetch_failures(fetches: DataFrame) -> DataFrame:
    """Per source directory: downloads that succeeded, came back empty, or failed."""
    n = F.length("content")
    return fetches.groupBy(path_segment_before_last("url").alias("directory")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(n > 0).alias("n_ok"),
        F.count_if(n == 0).alias("n_empty"),
        F.count_if(F.col("content").isNull()).alias("n_failed"),
    )


# ---------------------------------------------------------------- planning

def filtered_listing(pages: DataFrame, suffixes: Iterable[str] | None = DEFAULT_SUFFIXES) -> DataFrame:
    """Files of each directory's latest page that the mirror handles."""
    return current_listing(pages, suffixes)


def handled_directories(listing: DataFrame, states: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Directories with a non-empty listing and a readable (or no) latest manifest."""
    listed = listing.select("directory").distinct()
    return listed.join(corrupt_manifests(states, latest).select("directory"), "directory", "left_anti")


def gone_files(listing: DataFrame, states: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Names in a handled directory's manifest that its listing no longer has: (directory, name)."""
    latest = latest if latest is not None else latest_states(states)
    handled = handled_directories(listing, states, latest)
    manifest = manifest_entries(states, latest).join(handled, "directory", "left_semi").select("directory", "name")
    return manifest.join(listing.select("directory", "name"), ["directory", "name"], "left_anti")


def plan_sync(
    listing: DataFrame,
    digests: DataFrame,
    objects: DataFrame,
    states: DataFrame,
    latest: DataFrame | None = None,
) -> DataFrame:
    """The change plan: one row per (directory, name) with its action and what the apply step needs.

    `listing` is `filtered_listing(pages)`, `digests` are those of the
    downloads.  Columns: directory, name, action, url (directory URL), fetch_id,
    md5, n_bytes, target_hash, size, last_modified (from the listing).
    `latest`, the result of `latest_states(states)`, saves recomputing it.
    """
    latest = latest if latest is not None else latest_states(states)
    target = target_inventory(objects).select("directory", "name", F.col("hash").alias("target_hash"))
    listed = (
        listing.join(handled_directories(listing, states, latest), "directory", "left_semi")
        .withColumn("file_url", F.concat("url", "name"))
        .join(latest_downloads(digests), "file_url", "left")
        .join(target, ["directory", "name"], "left")
    )
    usable = F.coalesce(F.col("n_bytes") > 0, F.lit(False))
    action = (
        F.when(~usable, F.lit(SKIPPED))
        .when(F.col("target_hash").isNull(), F.lit(ADDED))
        .when(F.col("target_hash") != F.col("md5"), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    listed_rows = listed.select(
        "directory", "name", action.alias("action"), "url", "fetch_id", "md5", "n_bytes",
        "target_hash", "size", "last_modified",
    )
    deleted_rows = gone_files(listing, states, latest).withColumn("action", F.lit(DELETED))
    return listed_rows.unionByName(deleted_rows, allowMissingColumns=True)


def download_plan(listing: DataFrame, objects: DataFrame, states: DataFrame) -> DataFrame:
    """Listed files that a mirror run must download, with the first reason that holds.

    new: the manifest has no entry; changed: the listed size or date is not the
    entry's, or one of them is unknown; damaged: the store lacks the file or
    holds other bytes than the manifest says.  No download is looked at.
    """
    latest = latest_states(states)
    entries = typed_manifest(manifest_entries(states, latest)).select(
        "directory", "name", F.struct("hash", "size", "last_modified").alias("entry")
    )
    target = target_inventory(objects).select("directory", "name", F.col("hash").alias("target_hash"))
    same = (F.col("size") == F.col("entry.size")) & (F.col("last_modified") == F.col("entry.last_modified"))
    intact = F.col("target_hash") == F.col("entry.hash")
    reason = (
        F.when(F.col("entry").isNull(), "new")
        .when(~F.coalesce(same, F.lit(False)), "changed")
        .when(~F.coalesce(intact, F.lit(False)), "damaged")
    )
    return (
        listing.join(handled_directories(listing, states, latest), "directory", "left_semi")
        .join(entries, ["directory", "name"], "left")
        .join(target, ["directory", "name"], "left")
        .select("directory", "name", F.concat("url", "name").alias("url"), reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def plan_actions(plan: DataFrame) -> DataFrame:
    """The plan as (directory, name, action)."""
    return plan.select("directory", "name", "action")


def change_summary(plan: DataFrame) -> DataFrame:
    """Per directory and action: number of files and all their names in code-point order.

    A directory's names come from one index page, so each list is bounded by a page.
    """
    return plan.groupBy("directory", "action").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list("name")).alias("names"),
    )


def action_counts(plan: DataFrame) -> DataFrame:
    """Number of files per directory and action."""
    return plan.groupBy("directory", "action").agg(F.count(F.lit(1)).alias("n_files"))


def typed_manifest(entries: DataFrame) -> DataFrame:
    """Manifest entries with size as bigint and last_modified parsed as a UTC listing date."""
    return entries.select(
        "directory", "name", "hash", "size",
        parse_listing_date(F.col("last_modified")).alias("last_modified"),
    )


def next_manifest(
    plan: DataFrame,
    states: DataFrame,
    written: DataFrame | None = None,
    removed: DataFrame | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """The next manifest of every handled directory.

    Fetched files (added, updated, unchanged) get a fresh entry from their
    download's MD5 and the listing's size and date; deleted files lose theirs;
    skipped files keep their old entry if they had one.  When `written` and
    `removed` (outcome rows with directory, name) are given, only successful
    writes and deletes change entries: a failed write or delete keeps the old one.
    """
    handled = plan.select("directory").distinct()
    old = typed_manifest(manifest_entries(states, latest)).join(handled, "directory", "left_semi")
    fresh = plan.where(F.col("action").isin(ADDED, UPDATED, UNCHANGED))
    gone = plan.where(F.col("action") == DELETED).select("directory", "name")
    if written is not None:
        fresh = fresh.where(F.col("action") == UNCHANGED).unionByName(
            fresh.where(F.col("action") != UNCHANGED).join(
                written.select("directory", "name"), ["directory", "name"], "left_semi"
            )
        )
    if removed is not None:
        gone = gone.join(removed.select("directory", "name"), ["directory", "name"], "left_semi")
    fresh_entries = fresh.select(
        "directory", "name", F.col("md5").alias("hash"), "size", "last_modified"
    )
    replaced = fresh_entries.select("directory", "name").unionByName(gone)
    kept = old.join(replaced, ["directory", "name"], "left_anti")
    return kept.unionByName(fresh_entries)


# ---------------------------------------------------------------- audits

def manifest_drift(states: DataFrame, objects: DataFrame) -> DataFrame:
    """Manifest entries whose object is missing from the store or holds a different hash."""
    entries = manifest_entries(states).select("directory", "name", F.col("hash").alias("manifest_hash"))
    target = target_inventory(objects).select("directory", "name", F.col("hash").alias("target_hash"))
    joined = entries.join(target, ["directory", "name"], "left")
    kind = F.when(
        F.col("target_hash").isNull(), F.lit("missing")
    ).when(~F.col("manifest_hash").eqNullSafe(F.col("target_hash")), F.lit("different"))
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "directory", "name", "manifest_hash", "target_hash", "kind"
    )


def orphan_objects(
    pages: DataFrame,
    objects: DataFrame,
    states: DataFrame,
    suffixes: Iterable[str] | None = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Store objects that neither the filtered listing nor the latest manifest names."""
    listing = filtered_listing(pages, suffixes)
    latest = latest_states(states)
    handled = handled_directories(listing, states, latest)
    known = listing.select("directory", "name").unionByName(
        manifest_entries(states, latest).select("directory", "name")
    )
    return (
        target_inventory(objects)
        .join(handled, "directory", "left_semi")
        .join(known, ["directory", "name"], "left_anti")
        .select("directory", "name", "size", "modified_at")
    )


def listing_size_mismatch(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listed files whose listed size differs from the bytes of their latest non-empty download."""
    listing = current_listing(pages, None).where(F.col("size").isNotNull())
    downloads = latest_sizes(fetches)
    joined = listing.withColumn("file_url", F.concat("url", "name")).join(downloads, "file_url", "inner")
    return joined.where(F.col("size") != F.col("n_bytes")).select(
        "url", "name", F.col("size").alias("listed_size"), "n_bytes"
    )


def freshness(pages: DataFrame, fetches: DataFrame, states: DataFrame) -> DataFrame:
    """Per directory: when its index page, a download and its manifest were last refreshed.

    Columns: directory, last_page_at, last_download_at, last_manifest_at, and
    manifest_lag_seconds, how long the manifest trails the newest page (NULL
    when either is missing; negative when the manifest is newer).  A large lag
    means runs stopped committing for that directory.
    """
    page_dir = F.regexp_extract(F.col("url"), r"([^/]+)/*$", 1)
    latest_page = pages.groupBy(page_dir.alias("directory")).agg(F.max("fetched_at").alias("last_page_at"))
    latest_download = fetches.groupBy(path_segment_before_last("url").alias("directory")).agg(
        F.max("fetched_at").alias("last_download_at")
    )
    latest_manifest = states.groupBy("directory").agg(F.max("written_at").alias("last_manifest_at"))
    joined = latest_page.join(latest_download, "directory", "full").join(latest_manifest, "directory", "full")
    lag = F.unix_micros("last_page_at") - F.unix_micros("last_manifest_at")
    return joined.select(
        "directory", "last_page_at", "last_download_at", "last_manifest_at",
        (lag / F.lit(1_000_000)).alias("manifest_lag_seconds"),
    )
