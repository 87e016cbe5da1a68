"""Object-store side effects run inside Spark tasks: writes and deletes.

Each task handles its own rows and returns one outcome row per object, so a
failed write or delete is recorded instead of failing the job.  Writes go to a
temporary name and are renamed into place; both operations are idempotent, so
a retried task leaves the same store.

The task functions import only the standard library, pandas and pyarrow, so
executors need nothing of this package installed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.sources import storage

WRITE_SCHEMA = "directory string, name string, object_key string, md5 string, n_bytes bigint, ok boolean, error string"
DELETE_SCHEMA = "directory string, name string, object_key string, existed_in_store boolean, ok boolean, error string"
WRITE_COLUMNS = ["directory", "name", "object_key", "md5", "n_bytes", "ok", "error"]
DELETE_COLUMNS = ["directory", "name", "object_key", "existed_in_store", "ok", "error"]


def _task(store_root: str, op: str):
    """The per-partition body of a write ("write") or delete ("delete")."""

    def run(batches):
        import hashlib
        import uuid

        import pandas as pd
        import pyarrow.fs as pafs

        if "://" in store_root or store_root.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(store_root)
        else:
            fs, base = pafs.LocalFileSystem(), store_root
        base = base.rstrip("/")

        def target(key):
            parts = key.split("/")
            if any(p in ("", ".", "..") for p in parts):
                raise ValueError(f"unsafe object key {key!r}")
            return f"{base}/{key}"

        for pdf in batches:
            out = []
            if op == "write":
                for d, n, key, content in zip(pdf["directory"], pdf["name"], pdf["object_key"], pdf["content"]):
                    try:
                        path = target(key)
                        data = bytes(content)
                        parent = path.rsplit("/", 1)[0]
                        fs.create_dir(parent, recursive=True)
                        tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
                        with fs.open_output_stream(tmp) as f:
                            f.write(data)
                        fs.move(tmp, path)
                        out.append((d, n, key, hashlib.md5(data).hexdigest(), len(data), True, None))
                    except Exception as e:
                        out.append((d, n, key, None, None, False, f"{type(e).__name__}: {e}"))
                yield pd.DataFrame(out, columns=WRITE_COLUMNS)
            else:
                for d, n, key in zip(pdf["directory"], pdf["name"], pdf["object_key"]):
                    try:
                        path = target(key)
                        existed = fs.get_file_info(path).type != pafs.FileType.NotFound
                        if existed:
                            fs.delete_file(path)
                        out.append((d, n, key, existed, True, None))
                    except Exception as e:
                        out.append((d, n, key, None, False, f"{type(e).__name__}: {e}"))
                yield pd.DataFrame(out, columns=DELETE_COLUMNS)

    return run


def write_objects(rows: DataFrame, store_root: str) -> DataFrame:
    """Store each row's content at store_root/object_key; rows: directory, name, object_key, content."""
    return rows.select("directory", "name", "object_key", "content").mapInPandas(
        _task(store_root, "write"), WRITE_SCHEMA
    )


def delete_objects(rows: DataFrame, store_root: str) -> DataFrame:
    """Delete store_root/object_key for each row; deleting a missing object succeeds."""
    return rows.select("directory", "name", "object_key").mapInPandas(
        _task(store_root, "delete"), DELETE_SCHEMA
    )


def store_objects(spark, store_root: str) -> DataFrame:
    """Objects present in a store folder as an object list: object_key, etag (quoted MD5), size, modified_at.

    This reads every object's bytes, and Spark's binaryFile source skips
    zero-byte files and names starting with '_' or '.', so it serves to verify
    a store, not as the inventory of a run: runs take theirs from the store's
    object list and their own write outcomes.
    """
    if not storage.exists(store_root):
        return spark.createDataFrame([], "object_key string, etag string, size bigint, modified_at timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(store_root)
    root = storage.resolve(store_root)[1].strip("/")
    rel = F.regexp_extract(F.col("path"), r"^.*?" + re.escape(root) + r"/(.*)$", 1)
    return files.select(
        rel.alias("object_key"),
        F.concat(F.lit('"'), F.md5("content"), F.lit('"')).alias("etag"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )
