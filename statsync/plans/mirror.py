"""Mirror jobs: inventory, manifests, the change plan, and the incremental mirror run.

The run has three phases with a written table between each, so that side
effects never depend on lazily recomputed inputs:

  1. plan      the change plan is computed once and written;
  2. apply     contents of added and updated files are written to the store
               and manifest names that left the source are deleted, in tasks,
               each recording an outcome row; the outcomes are written;
  3. commit    the next manifest of every changed directory is saved as a new
               version, built from successful outcomes only, after all writes
               and deletes.  The version read at the start is never overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statsync.functions.timefmt import format_listing_date
from statsync.operators import mirror as M
from statsync.operators import rebuild
from statsync.plans.listing import CURRENT_LISTING_SQL as _CURRENT_LISTING_SQL
from statsync.sources import storage, store, versioned
from statsync.sources.tables import (
    FILE_FETCHES, INDEX_PAGES, MIRROR_OBJECTS, RELAY_PAGES, RELAY_STATES, SYNC_STATES, new_work_dir, read_table,
)

OUTCOMES_SCHEMA = "object_key string, etag string, size bigint, modified_at timestamp"
DIGESTS_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, md5 string, n_bytes bigint"
STATES_SCHEMA = "state_id bigint, directory string, written_at timestamp, body string"


@dataclass
class MirrorInputs:
    pages: DataFrame
    fetches: DataFrame
    objects: DataFrame
    states: DataFrame


def load_inputs(spark: SparkSession, root: str) -> MirrorInputs:
    """The four mirror input tables under a folder."""
    return MirrorInputs(
        pages=read_table(spark, root, INDEX_PAGES),
        fetches=read_table(spark, root, FILE_FETCHES),
        objects=read_table(spark, root, MIRROR_OBJECTS),
        states=read_table(spark, root, SYNC_STATES),
    )


# ---------------------------------------------------------------- read-only jobs

def target_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Mirror objects as per-directory file names with content hashes."""
    return M.target_inventory(read_table(spark, root, MIRROR_OBJECTS))


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    """Entries of every directory's latest readable manifest."""
    return M.manifest_entries(read_table(spark, root, SYNC_STATES))


def corrupt_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Directories of both hosts whose latest manifest cannot be read."""
    return M.corrupt_manifests(_both(spark, root, SYNC_STATES, RELAY_STATES))


def untouched_directories(spark: SparkSession, root: str) -> DataFrame:
    """Directories of both hosts that a mirror run leaves alone, with the reason."""
    return M.untouched(
        _both(spark, root, INDEX_PAGES, RELAY_PAGES), _both(spark, root, SYNC_STATES, RELAY_STATES)
    )


def _both(spark: SparkSession, root: str, first: str, second: str) -> DataFrame:
    return read_table(spark, root, first).unionByName(read_table(spark, root, second))


def content_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """MD5 of every download."""
    return M.content_fingerprints(read_table(spark, root, FILE_FETCHES))


def usable_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads with at least one byte."""
    return M.usable_payloads(read_table(spark, root, FILE_FETCHES))


def fetch_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source directory: downloads that succeeded, came back empty or failed."""
    return M.fetch_failures(read_table(spark, root, FILE_FETCHES))


def change_plan(spark: SparkSession, root: str, digest_root: str | None = None) -> DataFrame:
    """The full change plan of every handled directory, with what the apply step needs.

    With the same digest_root, a later plan reads only downloads that came since.
    """
    i = load_inputs(spark, root)
    digests = stored_digests(spark, i.fetches, digest_root or new_work_dir(spark, "digests"))
    return M.plan_sync(M.filtered_listing(i.pages), digests, i.objects, i.states)


def sync_change_plan(spark: SparkSession, root: str) -> DataFrame:
    """Listed files classified as added, updated, unchanged or skipped."""
    return M.plan_actions(change_plan(spark, root).where(F.col("action") != M.DELETED))


def deleted_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest names the source no longer lists."""
    listing = M.filtered_listing(read_table(spark, root, INDEX_PAGES))
    return M.gone_files(listing, read_table(spark, root, SYNC_STATES))


def download_plan(spark: SparkSession, root: str) -> DataFrame:
    """Files that a mirror run must download, told from listings, manifests and the store alone."""
    listing = M.filtered_listing(read_table(spark, root, INDEX_PAGES))
    return M.download_plan(listing, read_table(spark, root, MIRROR_OBJECTS), read_table(spark, root, SYNC_STATES))


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per directory and action: how many files and which."""
    return M.change_summary(change_plan(spark, root))


def manifest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The next manifest of every handled directory, assuming every write and delete succeeds."""
    return M.next_manifest(change_plan(spark, root), read_table(spark, root, SYNC_STATES))


def manifest_drift(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries whose object is missing or holds a different hash."""
    i = load_inputs(spark, root)
    return M.manifest_drift(i.states, i.objects)


def orphan_mirror_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects that neither the listing nor the manifest knows; a mirror run leaves them."""
    i = load_inputs(spark, root)
    return M.orphan_objects(i.pages, i.objects, i.states)


def listing_size_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Listed files whose listed size differs from their downloaded bytes."""
    i = load_inputs(spark, root)
    return M.listing_size_mismatch(i.pages, i.fetches)


def mirror_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per directory: last page, download and manifest times, and how far the manifest trails."""
    i = load_inputs(spark, root)
    return M.freshness(i.pages, i.fetches, i.states)


# ---------------------------------------------------------------- the mirror run

def stored_digests(spark: SparkSession, fetches: DataFrame, digest_root: str) -> DataFrame:
    """MD5 and length of every download, from a table that each call extends by the new ones.

    Only downloads between the smallest and the greatest new fetch_id are read,
    a range that Spark applies to the Parquet scan.  Known ones among them are
    stored once more, which changes no result.
    """
    known = versioned.read_batches(spark, digest_root, DIGESTS_SCHEMA)
    new = fetches.select("fetch_id").join(known.select("fetch_id"), "fetch_id", "left_anti")
    lo, hi = new.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    if lo is None:
        return known
    digests = M.download_digests(fetches.where(F.col("fetch_id").between(lo, hi)))
    versioned.commit_batch(digests, digest_root, uuid.uuid4().hex)
    return versioned.read_batches(spark, digest_root, DIGESTS_SCHEMA)


@dataclass
class MirrorRun:
    plan: DataFrame
    writes: DataFrame
    deletes: DataFrame
    manifest: DataFrame
    states: DataFrame
    untouched: DataFrame
    store_root: str
    state_root: str
    counts: dict


def manifest_bodies(manifest: DataFrame) -> DataFrame:
    """One JSON manifest body per directory: {"files": {name: {hash, size, last_modified}}}.

    A directory's manifest is one document, so its entries are gathered into
    one row; their number is bounded by the directory's index page.
    """
    entry = F.struct(
        F.col("hash").alias("hash"),
        F.col("size").cast("string").alias("size"),
        format_listing_date("last_modified").alias("last_modified"),
    )
    files = F.map_from_entries(F.collect_list(F.struct("name", entry)))
    return manifest.groupBy("directory").agg(F.to_json(F.struct(files.alias("files"))).alias("body"))


def read_states(spark: SparkSession, base_states: DataFrame, state_root: str) -> DataFrame:
    """Saved manifest versions: the input ones plus every complete version written here.

    `base_states` must be the input versions only, not a result of this function.
    """
    versions = [storage.join(state_root, n) for n in storage.complete_folders(state_root) if n.startswith("run=")]
    states = base_states.select("state_id", "directory", "written_at", "body")
    if versions:
        states = states.unionByName(spark.read.schema(STATES_SCHEMA).parquet(*versions))
    return states


def changed_directories(old_manifest: DataFrame, new_manifest: DataFrame, handled: DataFrame) -> DataFrame:
    """Handled directories whose entries differ between the two manifests."""
    cols = ["directory", "name", "hash", "size", "last_modified"]
    old = old_manifest.select(*cols).join(handled, "directory", "left_semi")
    diff = old.exceptAll(new_manifest.select(*cols)).unionByName(new_manifest.select(*cols).exceptAll(old))
    return diff.select("directory").distinct()


def known_objects(objects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The store's object list with what earlier runs wrote and deleted since it was taken.

    An outcome (a NULL etag for a deleted object) counts unless the list has a later upload of its key.
    """
    at = outcomes.select("object_key", F.col("modified_at").alias("_at"))
    listed = objects.join(at, "object_key", "left").where("_at IS NULL OR modified_at > _at").drop("_at")
    later = outcomes.join(listed.select("object_key"), "object_key", "left_anti")
    return listed.unionByName(later.where("etag IS NOT NULL"))


def objects_after_runs(spark: SparkSession, objects: DataFrame, work_dir: str) -> DataFrame:
    """The store's object list with what all runs in work_dir wrote and deleted."""
    return known_objects(objects, versioned.read_current(spark, storage.join(work_dir, "outcomes"), OUTCOMES_SCHEMA))


def _record_outcomes(writes: DataFrame, deletes: DataFrame, before: DataFrame, root: str) -> None:
    """Publish the latest outcome of every object that any run wrote or deleted."""
    now = F.current_timestamp().alias("modified_at")
    etag = F.concat(F.lit('"'), F.col("md5"), F.lit('"')).alias("etag")
    written = writes.where("ok").select("object_key", etag, F.col("n_bytes").alias("size"), now)
    gone = F.lit(None).cast("string").alias("etag"), F.lit(None).cast("bigint").alias("size")
    new = written.unionByName(deletes.where("ok").select("object_key", *gone, now))
    versioned.publish(before.join(new.select("object_key"), "object_key", "left_anti").unionByName(new), root)


def run_mirror(spark: SparkSession, inputs: MirrorInputs, work_dir: str,
               store_root: str | None = None, state_root: str | None = None,
               now: datetime | None = None) -> MirrorRun:
    """Plan, apply and commit one incremental mirror run.

    What a run writes and deletes is recorded under work_dir, so the next run
    there knows it even if `inputs.objects` is an older list of the store.
    Directories that the run leaves alone are listed with the reason in its
    folder and in the result's `untouched`.
    """
    store_root = store_root or storage.join(work_dir, "store")
    state_root = state_root or storage.join(work_dir, "states")
    now = now or datetime.now(timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    run_id = f"{now.strftime('%Y%m%d_%H%M%S')}-{uuid.uuid4().hex[:8]}"
    run_dir = storage.join(work_dir, "runs", run_id)
    states = read_states(spark, inputs.states, state_root)
    outcome_root = storage.join(work_dir, "outcomes")
    outcomes = versioned.read_current(spark, outcome_root, OUTCOMES_SCHEMA)
    objects = known_objects(inputs.objects, outcomes)

    # 1. plan, written once; the number of files per action is observed while writing
    observed = Observation("mirror_plan")
    latest = _materialise(M.latest_states(states), storage.join(run_dir, "latest-manifests"))
    listing = _materialise(M.filtered_listing(inputs.pages), storage.join(run_dir, "listing"))
    untouched = _materialise(M.untouched(inputs.pages, states, listing, latest), storage.join(run_dir, "untouched"))
    digests = stored_digests(spark, inputs.fetches, storage.join(work_dir, "digests"))
    plan = M.plan_sync(listing, digests, objects, states, latest=latest).observe(
        observed, *[F.count_if(F.col("action") == a).alias(a) for a in (M.ADDED, M.UPDATED, M.UNCHANGED,
                                                                        M.SKIPPED, M.DELETED)]
    )
    plan = _materialise(plan, storage.join(run_dir, "plan"))
    counts = dict(observed.get)

    # 2a. writes: only now are contents read, those of the files to write
    to_write = plan.where(F.col("action").isin(M.ADDED, M.UPDATED)).select(
        "directory", "name", "fetch_id", M.object_key().alias("object_key")
    )
    write_rows = inputs.fetches.select("fetch_id", "content").join(to_write, "fetch_id")
    writes = _materialise(store.write_objects(write_rows, store_root), storage.join(run_dir, "writes"))

    # 2b. deletes of manifest names that left the source
    to_delete = plan.where(F.col("action") == M.DELETED).select(
        "directory", "name", M.object_key().alias("object_key")
    )
    deletes = _materialise(store.delete_objects(to_delete, store_root), storage.join(run_dir, "deletes"))

    if counts[M.ADDED] + counts[M.UPDATED] + counts[M.DELETED]:
        _record_outcomes(writes, deletes, outcomes, outcome_root)

    # 3. commit: next manifest from successful outcomes, saved as a new version per changed directory
    ok_writes = writes.where("ok")
    ok_deletes = deletes.where("ok")
    manifest = M.next_manifest(plan, states, written=ok_writes, removed=ok_deletes, latest=latest)
    manifest = _materialise(manifest, storage.join(run_dir, "manifest"))
    old = M.typed_manifest(M.manifest_entries(states, latest))
    handled = plan.select("directory").distinct()
    changed = changed_directories(old, manifest, handled)
    bodies = manifest_bodies(manifest.join(changed, "directory", "left_semi"))
    # directories whose every entry was removed still need an (empty) new version
    emptied = changed.join(bodies.select("directory"), "directory", "left_anti").select(
        "directory", F.lit('{"files":{}}').alias("body")
    )
    # ids only need to grow within a directory; `states` holds every version of the handled ones
    next_id = states.agg(F.coalesce(F.max("state_id"), F.lit(0)).alias("m")).first()["m"]
    new_states = bodies.unionByName(emptied).select(
        (F.lit(next_id) + 1 + F.monotonically_increasing_id()).cast("bigint").alias("state_id"),
        "directory",
        F.lit(now).cast("timestamp").alias("written_at"),
        "body",
    )
    new_states.write.parquet(storage.join(state_root, f"run={run_id}"))
    return MirrorRun(plan, writes, deletes, manifest, read_states(spark, inputs.states, state_root), untouched,
                     store_root, state_root, counts)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write a phase's rows and read them back with the known schema (no inference pass)."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def inventory_after(spark: SparkSession, run: MirrorRun, objects: DataFrame) -> DataFrame:
    """The store's object list after a run: listed objects minus deletes, overlaid by the writes.

    Written objects take the MD5 and length recorded by the task that wrote
    their bytes, so the store is not read back.
    """
    written = run.writes.where("ok").select(
        "object_key",
        F.concat(F.lit('"'), F.col("md5"), F.lit('"')).alias("etag"),
        F.col("n_bytes").alias("size"),
        F.current_timestamp().alias("modified_at"),
    )
    deleted_keys = run.deletes.where("ok").select("object_key")
    kept = objects.join(deleted_keys, "object_key", "left_anti").join(
        written.select("object_key"), "object_key", "left_anti"
    )
    return kept.unionByName(written)


def incremental_mirror(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Bring every directory's mirror up to date; returns the plan (directory, name, action)."""
    work_dir = work_dir or new_work_dir(spark, "mirror")
    run = run_mirror(spark, load_inputs(spark, root), work_dir)
    return M.plan_actions(run.plan)


def mirror_write_changed(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write added and updated files to the store; one outcome row per file."""
    work_dir = work_dir or new_work_dir(spark, "mirror")
    run = run_mirror(spark, load_inputs(spark, root), work_dir)
    return run.writes.where("ok").select("directory", "name", "object_key", "md5", "n_bytes")


def mirror_delete(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Delete objects of names that left the source; reports whether each object existed.

    Downloads are neither read nor written.
    """
    work_dir = work_dir or new_work_dir(spark, "mirror-delete")
    gone = deleted_files(spark, root).withColumn("object_key", M.object_key())
    gone = _materialise(gone, storage.join(work_dir, f"gone-{uuid.uuid4().hex}"))
    deletes = _materialise(
        store.delete_objects(gone, storage.join(work_dir, "store")), storage.join(work_dir, f"deletes-{uuid.uuid4().hex}")
    )
    inventory = target_inventory(spark, root).select("directory", "name", F.lit(True).alias("listed"))
    return deletes.join(inventory, ["directory", "name"], "left").select(
        "directory", "name", "object_key", F.coalesce("listed", F.lit(False)).alias("existed")
    )


def manifest_write(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Save the next manifest of every changed directory and read it back."""
    work_dir = work_dir or new_work_dir(spark, "mirror")
    inputs = load_inputs(spark, root)
    run = run_mirror(spark, inputs, work_dir)
    handled = run.plan.select("directory").distinct()
    return M.typed_manifest(M.manifest_entries(run.states)).join(handled, "directory", "left_semi")


def mirror_rebuild(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild a lost mirror from all stored pages and downloads; returns what each page's run does.

    The files that remain are written to `<work_dir>/store`, the final manifest
    of each directory to `<work_dir>/states`.
    """
    work_dir = work_dir or new_work_dir(spark, "mirror-rebuild")
    fetches = read_table(spark, root, FILE_FETCHES)
    digests = stored_digests(spark, fetches, storage.join(work_dir, "digests"))
    files = rebuild.with_payloads(rebuild.page_runs(read_table(spark, root, INDEX_PAGES)), digests)
    history = _materialise(rebuild.mirror_history(files), storage.join(work_dir, "history"))
    remaining = _materialise(rebuild.remaining_files(history), storage.join(work_dir, "remaining"))
    contents = fetches.select("fetch_id", "content").join(remaining.withColumn("object_key", M.object_key()), "fetch_id")
    writes = _materialise(store.write_objects(contents, storage.join(work_dir, "store")), storage.join(work_dir, "writes"))
    saved = remaining.join(writes.where("ok").select("directory", "name"), ["directory", "name"], "left_semi")
    states = manifest_bodies(saved).select(
        F.monotonically_increasing_id().alias("state_id"), "directory", F.current_timestamp().alias("written_at"), "body"
    )
    states.write.parquet(storage.join(work_dir, "states", "run=rebuild"))
    return history.select("directory", "page_id", "name", "action")


def mirror_rerun_idempotent(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the mirror twice on the same sources: per directory and action, n_files of the second run."""
    work_dir = work_dir or new_work_dir(spark, "mirror")
    inputs = load_inputs(spark, root)
    run_mirror(spark, inputs, work_dir)
    return M.action_counts(run_mirror(spark, inputs, work_dir).plan)


# ---------------------------------------------------------------- expected results as DuckDB SQL

TARGET_INVENTORY_SQL = r"""
SELECT regexp_extract(object_key, '^mirror/([^/]+)/([^/]+)$', 1) AS directory,
       regexp_extract(object_key, '^mirror/([^/]+)/([^/]+)$', 2) AS name,
       CASE WHEN length(etag) >= 2 AND starts_with(etag, '"') AND suffix(etag, '"')
            THEN substr(etag, 2, length(etag) - 2) ELSE etag END AS hash,
       size, modified_at
FROM mirror_objects WHERE regexp_matches(object_key, '^mirror/[^/]+/[^/]+$')
"""

LATEST_STATES_SQL = r"""
SELECT directory, state_id, written_at, body,
       coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.files') = 'OBJECT', false)
         AS readable
FROM (SELECT *, row_number() OVER (PARTITION BY directory ORDER BY written_at DESC, state_id DESC) AS rn
      FROM sync_states)
WHERE rn = 1
"""

MANIFEST_SCAN_SQL = f"""
SELECT directory, e.key AS name, e.value.hash AS hash,
       CASE WHEN regexp_full_match(e.value.size, '[+-]?[0-9]+') THEN TRY_CAST(e.value.size AS BIGINT) END AS size,
       e.value.last_modified AS last_modified
FROM (SELECT directory, unnest(map_entries(json_transform(json_extract(body, '$.files'),
        '"MAP(VARCHAR, STRUCT(hash VARCHAR, size VARCHAR, last_modified VARCHAR))"'))) AS e
      FROM ({LATEST_STATES_SQL}) WHERE readable)
"""

CONTENT_FINGERPRINT_SQL = "SELECT fetch_id, name, md5(content) AS md5 FROM file_fetches"

USABLE_PAYLOADS_SQL = """
SELECT fetch_id, url, octet_length(content) AS n_bytes FROM file_fetches WHERE octet_length(content) > 0
"""

FETCH_FAILURE_REPORT_SQL = r"""
SELECT regexp_extract(url, '([^/]*)/[^/]*$', 1) AS directory, count(*) AS n_fetches,
       count(*) FILTER (WHERE octet_length(content) > 0) AS n_ok,
       count(*) FILTER (WHERE octet_length(content) = 0) AS n_empty,
       count(*) FILTER (WHERE content IS NULL) AS n_failed
FROM file_fetches GROUP BY 1
"""

# The change plan, as CTEs ending in `plan`.
PLAN_CTES_SQL = f"""
listing AS (SELECT * FROM ({_CURRENT_LISTING_SQL})
            WHERE suffix(name, '.txt') OR suffix(name, '.Current') OR suffix(name, '.AllData')),
states AS ({LATEST_STATES_SQL}),
handled AS (SELECT DISTINCT directory FROM listing
            WHERE directory NOT IN (SELECT directory FROM states WHERE NOT readable)),
downloads AS (SELECT url AS file_url, fetch_id, md5(content) AS md5, octet_length(content) AS n_bytes
              FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                    FROM file_fetches) WHERE rn = 1),
target AS ({TARGET_INVENTORY_SQL}),
manifest AS ({MANIFEST_SCAN_SQL}),
listed AS (
  SELECT l.directory, l.name,
         CASE WHEN coalesce(d.n_bytes, 0) = 0 THEN 'skipped'
              WHEN t.hash IS NULL THEN 'added'
              WHEN t.hash <> d.md5 THEN 'updated' ELSE 'unchanged' END AS action,
         d.md5, d.n_bytes, l.size, l.last_modified
  FROM listing l JOIN handled USING (directory)
  LEFT JOIN downloads d ON d.file_url = l.url || l.name
  LEFT JOIN target t ON t.directory = l.directory AND t.name = l.name),
deleted AS (
  SELECT m.directory, m.name FROM manifest m JOIN handled USING (directory)
  WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.directory = m.directory AND l.name = m.name)),
plan AS (SELECT directory, name, action FROM listed
         UNION ALL SELECT directory, name, 'deleted' AS action FROM deleted)
"""

INCREMENTAL_MIRROR_SQL = f"WITH {PLAN_CTES_SQL} SELECT directory, name, action FROM plan"

SYNC_CHANGE_PLAN_SQL = f"WITH {PLAN_CTES_SQL} SELECT directory, name, action FROM plan WHERE action <> 'deleted'"

DELETED_FILES_SQL = f"WITH {PLAN_CTES_SQL} SELECT directory, name FROM deleted"

SYNC_SUMMARY_SQL = f"""
WITH {PLAN_CTES_SQL}
SELECT directory, action, count(*) AS n_files, list_sort(list(name)) AS names FROM plan GROUP BY 1, 2
"""

MANIFEST_UPSERT_SQL = f"""
WITH {PLAN_CTES_SQL},
old AS (
  SELECT m.directory, m.name, m.hash, m.size,
         try_strptime(regexp_replace(trim(regexp_replace(upper(m.last_modified), '\\s+', ' ', 'g')),
                      '([0-9])([AP]M)$', '\\1 \\2'), '%m/%d/%Y %I:%M %p') AT TIME ZONE 'UTC' AS last_modified
  FROM manifest m JOIN handled USING (directory))
SELECT directory, name, hash, size, last_modified FROM old o
WHERE NOT EXISTS (SELECT 1 FROM plan p WHERE p.directory = o.directory AND p.name = o.name
                  AND p.action IN ('deleted', 'added', 'updated', 'unchanged'))
UNION ALL
SELECT directory, name, md5 AS hash, size, last_modified FROM listed
WHERE action IN ('added', 'updated', 'unchanged')
"""

MANIFEST_WRITE_SQL = MANIFEST_UPSERT_SQL

MIRROR_WRITE_CHANGED_SQL = f"""
WITH {PLAN_CTES_SQL}
SELECT directory, name, 'mirror/' || directory || '/' || name AS object_key, md5, n_bytes
FROM listed WHERE action IN ('added', 'updated')
"""

MIRROR_DELETE_SQL = f"""
WITH {PLAN_CTES_SQL}
SELECT d.directory, d.name, 'mirror/' || d.directory || '/' || d.name AS object_key,
       EXISTS (SELECT 1 FROM target t WHERE t.directory = d.directory AND t.name = d.name) AS existed
FROM deleted d
"""

MIRROR_RERUN_IDEMPOTENT_SQL = f"""
WITH {PLAN_CTES_SQL}
SELECT directory, CASE WHEN action IN ('added', 'updated') THEN 'unchanged' ELSE action END AS action,
       count(*) AS n_files
FROM plan WHERE action <> 'deleted' GROUP BY 1, 2
"""

MANIFEST_DRIFT_SQL = f"""
WITH manifest AS ({MANIFEST_SCAN_SQL}), target AS ({TARGET_INVENTORY_SQL})
SELECT m.directory, m.name, m.hash AS manifest_hash, t.hash AS target_hash,
       CASE WHEN t.name IS NULL THEN 'missing' ELSE 'different' END AS kind
FROM manifest m LEFT JOIN target t ON t.directory = m.directory AND t.name = m.name
WHERE t.name IS NULL OR t.hash IS DISTINCT FROM m.hash
"""

ORPHAN_MIRROR_OBJECTS_SQL = f"""
WITH {PLAN_CTES_SQL}
SELECT t.directory, t.name, t.size, t.modified_at FROM target t JOIN handled USING (directory)
WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.directory = t.directory AND l.name = t.name)
  AND NOT EXISTS (SELECT 1 FROM manifest m WHERE m.directory = t.directory AND m.name = t.name)
"""

LISTING_SIZE_MISMATCH_SQL = f"""
SELECT l.url, l.name, l.size AS listed_size, d.n_bytes
FROM ({_CURRENT_LISTING_SQL}) l
JOIN (SELECT url, octet_length(content) AS n_bytes FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM file_fetches WHERE octet_length(content) > 0) WHERE rn = 1) d
  ON d.url = l.url || l.name
WHERE l.size IS NOT NULL AND l.size <> d.n_bytes
"""

MIRROR_FRESHNESS_SQL = r"""
WITH p AS (SELECT regexp_extract(url, '([^/]+)/*$', 1) AS directory, max(fetched_at) AS last_page_at
           FROM index_pages GROUP BY 1),
     d AS (SELECT regexp_extract(url, '([^/]*)/[^/]*$', 1) AS directory, max(fetched_at) AS last_download_at
           FROM file_fetches GROUP BY 1),
     m AS (SELECT directory, max(written_at) AS last_manifest_at FROM sync_states GROUP BY 1)
SELECT directory, last_page_at, last_download_at, last_manifest_at,
       (epoch_us(last_page_at) - epoch_us(last_manifest_at)) / 1000000.0 AS manifest_lag_seconds
FROM p FULL JOIN d USING (directory) FULL JOIN m USING (directory)
"""
