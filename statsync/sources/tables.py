"""Named Parquet tables under one folder, and the run's work area.

Jobs read their inputs as `<root>/<name>.parquet`.  Anything a job writes for
itself (checkpoints, stores, snapshots, manifests) goes to a fresh folder under
the shared checkpoint folder the cluster names in `spark.checkpoint.dir`, so
every executor sees it and a lost executor cannot take state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from statsync.sources import storage

OBSERVATIONS = "series_obs"
POP_SNAPSHOTS = "pop_snapshots"
API_RESPONSES = "api_responses"
INDEX_PAGES = "index_pages"
FILE_FETCHES = "file_fetches"
MIRROR_OBJECTS = "mirror_objects"
SYNC_STATES = "sync_states"
RELAY_PAGES = "relay_pages"
RELAY_STATES = "relay_states"


def table_path(root: str, name: str) -> str:
    """Path of a named table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(root, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session.  Only a local session without one gets a private
    folder of its own, as in tests; a cluster session without it is an error,
    because a machine-local folder would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write state"
            )
        configured = tempfile.mkdtemp(prefix="statsync-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
    return _with_scheme(spark, configured.rstrip("/"))


def _with_scheme(spark: SparkSession, path: str) -> str:
    """A path without a scheme lies in the cluster's default file system, which tasks must be told."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    if ":/" in path or default.startswith("file:"):
        return path
    return default.rstrip("/") + path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    path = f"{shared_folder(spark)}/statsync/{purpose}-{uuid.uuid4().hex}"
    storage.make_dirs(path)
    return path
