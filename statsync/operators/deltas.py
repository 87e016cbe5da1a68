"""Versions of files as chunks, so that an upload sends only what the store does not hold.

A file is cut where its own bytes say so: at places whose rolling hash is the
smallest of all places near them.  An edit therefore moves only the cuts next
to it, and all other chunks of the new version are known from the old one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No chunk but a file's last is shorter.
MIN_CHUNK = 64
#: Stretches without a cut of their own are cut every two MIN_CHUNK once they exceed this many bytes.
MAX_CHUNK = 4 * MIN_CHUNK
#: Bytes that a hash covers, a power of two.
HASHED = 16
#: Bytes of a file that are hashed at once.
BLOCK = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_ORDER = ["changed_at", "version_id", "pos"]


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the HASHED bytes that end at each place, by joining ever longer stretches."""
    codes = (np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_FACTOR)
    codes ^= codes >> np.uint64(29)
    found, width = codes[data], 1
    while width < HASHED:
        later = found.copy()
        later[width:] += found[:-width] * np.uint64(pow(_FACTOR, width, 2**64))
        found, width = later, 2 * width
    return found ^ (found >> np.uint64(32))


def _lowest(hashes: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of the `reach` hashes before each place; places near the start have fewer."""
    least, width = np.concatenate([hashes[:1] | ~np.uint64(0), hashes[:-1]]), 1
    while width < reach:
        step = min(width, reach - width)
        least = np.concatenate([least[:step], np.minimum(least[step:], least[:-step])])
        width += step
    return least


def chunk_ends(content: bytes) -> np.ndarray:
    """Where the chunks of a file end; an empty file has none."""
    data = np.frombuffer(content, np.uint8)
    found, margin = [], MIN_CHUNK + HASHED
    for at in range(0, len(data), BLOCK):
        start = max(0, at - margin)
        hashes = _hashes(data[start : at + BLOCK + margin])
        near = np.minimum(_lowest(hashes, MIN_CHUNK - 1), _lowest(hashes[::-1], MIN_CHUNK - 1)[::-1])
        places = np.flatnonzero(hashes < near) + start
        found.append(places[(places >= at) & (places < at + BLOCK)])
    cuts = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
    cuts = cuts[(cuts >= MIN_CHUNK) & (cuts < len(data))]
    bounds = np.concatenate([[0], cuts, [len(data)]])
    long = np.flatnonzero(np.diff(bounds) > MAX_CHUNK)
    extra = [np.arange(bounds[k] + 2 * MIN_CHUNK, bounds[k + 1] - MIN_CHUNK + 1, 2 * MIN_CHUNK) for k in long]
    return np.unique(np.concatenate([cuts, *extra, [len(data)] if len(data) else []])).astype(np.int64)


def cut(versions: DataFrame) -> DataFrame:
    """Every version's chunks: file, changed_at, version_id, pos (from 1) and bytes.

    Versions have file, changed_at, version_id and content; one without bytes has no chunk.
    """
    keys = ["file", "changed_at", "version_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                content = batch.column("content")[k].as_py() or b""
                ends = chunk_ends(content).tolist()
                chunks = [content[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                same = pa.array([k] * len(chunks), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(same) for c in keys], pa.array(range(1, len(chunks) + 1), pa.int32()), pa.array(chunks, pa.binary())],
                    [*keys, "pos", "bytes"],
                )

    types = {f.name: f.dataType.simpleString() for f in versions.schema}
    schema = ", ".join([f"{c} {types[c]}" for c in keys] + ["pos int", "bytes binary"])
    return versions.select(*keys, "content").mapInArrow(run, schema)


def with_stored(chunks: DataFrame) -> DataFrame:
    """Adds stored: whether an equal chunk comes earlier in the file's versions, or earlier in this one.

    Takes chunks with file, changed_at, version_id, pos, n_bytes and md5.  The
    first occurrence is a minimum that tasks prepare, so a chunk that every
    version holds is not gathered.
    """
    place = F.struct(*_ORDER)
    first = chunks.groupBy("file", "md5").agg(F.min(place).alias("first"))
    return chunks.join(first, ["file", "md5"]).withColumn("stored", place > F.col("first")).drop("first")


def rebuilt(plan: DataFrame, stored: DataFrame) -> DataFrame:
    """version_id and the MD5 of each version's chunks, joined in order from a chunk store (md5, bytes).

    A version is one row again, as it was before it was cut.  Chunks that the store lacks are left out.
    """
    found = plan.select("version_id", "pos", "md5").join(stored, "md5")
    return found.groupBy("version_id").agg(F.md5(F.expr("listagg(bytes) WITHIN GROUP (ORDER BY pos)")).alias("md5"))
