"""Joins against a side that is usually small but has no proven bound.

The right side, already filtered to a few narrow rows, is counted where it is
read, unless the caller knows its count.  Under the row limit it is broadcast, so the large side is never
shuffled.  Over it, the join is salted: the large side gets a deterministic
salt from a hash of its row, the small side is repeated once per salt, and
the join runs on (key, salt), so a key holding a large share of the rows is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_SALT_BUCKETS = 64
SALT = "_join_salt"


def left_join_small(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    right_rows: int | None = None,
) -> DataFrame:
    """left LEFT OUTER JOIN right ON left_key = right_key; right columns must not clash.

    right_rows, when the caller already knows it, saves the counting job.
    """
    n_right = right.count() if right_rows is None else right_rows
    if n_right <= max_broadcast_rows:
        cond = left[left_key] == right[right_key]
        return left.join(F.broadcast(right), cond, "left").drop(right_key)
    # Salt from the row's own content: deterministic, so a retried task
    # sends every row to the same partition as the first attempt did.
    salted_left = left.withColumn(
        SALT, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(salt_buckets))
    )
    salted_right = right.withColumn(
        SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long")))
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (
        salted_left[SALT] == salted_right[SALT]
    )
    return salted_left.join(salted_right, cond, "left").drop(SALT, right_key)
