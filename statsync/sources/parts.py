"""A growing table kept in parts by year, of which a merge rewrites only those it changes.

`<root>/version=<n>/part=<p>/` holds the parts that merge n wrote; a part's
newest complete version is its current one.  As in `versioned`, Spark's
completion marker makes a version count, so a reader never sees half a merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources import storage, versioned
from statsync.sources.tables import new_work_dir

#: Neighbouring years lie in different parts, so a load of recent years touches few.
PARTS = 64


def part_of(year: str) -> F.Column:
    """The part that a year's rows belong to."""
    return F.pmod(F.col(year), F.lit(PARTS)).cast("int")


def current_parts(root: str) -> dict[int, str]:
    """Folder of the newest complete version of every part."""
    found = {}
    for v in versioned.versions(root):
        version = storage.join(root, f"{versioned.PREFIX}{v}")
        names = [info.base_name for info in storage.list_dir(version)]
        found |= {int(n[len("part="):]): storage.join(version, n) for n in names if n.startswith("part=")}
    return found


def read(spark: SparkSession, root: str, schema: str, only: Iterable[int] | None = None) -> DataFrame:
    """The table, or only some of its parts; an empty frame of `schema` without any."""
    parts = current_parts(root)
    paths = [parts[p] for p in sorted(parts if only is None else parts.keys() & set(only))]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge(spark: SparkSession, root: str, schema: str, changes: DataFrame,
          combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Write combine(current rows, changes) for the parts that changes touch; returns the table.

    Rows need a year.  combine may not move a row to another year or leave a
    part without rows.  Without changes nothing is written.
    """
    touched = None
    if current_parts(root):
        changes = versioned.write_once(changes, storage.join(new_work_dir(spark, "changes"), "rows"))
        touched = [row[0] for row in changes.select(part_of("year")).distinct().collect()]
        if not touched:
            return read(spark, root, schema)
    merged = combine(read(spark, root, schema, touched), changes).withColumn("part", part_of("year"))
    # Rebalancing splits a part with very many rows over several tasks and files.
    versioned.publish(merged.hint("rebalance", "part"), root, partition_by=["part"])
    return read(spark, root, schema)
