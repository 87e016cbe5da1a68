"""Changes between consecutive versions of a keyed value.

Given one value per (key, version) and a version order (a time, then a tie
breaker), `value_changes` returns each version whose value differs from the
previous version of the same key.  Where a key may have very many versions
that mostly repeat its value, the repeats are dropped within time buckets
first, each bucket in a window of its own, so that the key's window holds
little more than its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400


def value_changes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    value_col: str = "value",
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows (keys, tie_col, old_value, new_value) for every version that changes its key's value.

    The input must hold one row per (keys, tie_col).  A change between NULL and
    a number counts; NULL to NULL does not; the first version of a key gives no row.
    Without bucket_seconds the rows are shuffled once less.
    """
    keys = list(keys)
    rows = df.select(*keys, time_col, tie_col, value_col)
    changed = ~F.col("_prev.v").eqNullSafe(F.col(value_col))

    def with_previous(found: DataFrame, *by: str) -> DataFrame:
        window = Window.partitionBy(*keys, *by).orderBy(time_col, tie_col)
        return found.withColumn("_prev", F.lag(F.struct(F.col(value_col).alias("v"))).over(window))

    if bucket_seconds:
        bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000))
        # A dropped row equals the one before it, so the last row kept has the value of the last version.
        rows = with_previous(rows.withColumn("_bucket", bucket), "_bucket").where(F.col("_prev").isNull() | changed)
    return with_previous(rows.drop("_prev", "_bucket")).where(F.col("_prev").isNotNull() & changed).select(
        *keys, tie_col, F.col("_prev.v").alias("old_value"), F.col(value_col).alias("new_value")
    )
