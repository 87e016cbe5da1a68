"""Small summaries of loads that answer questions about any set of loads.

A summary holds the number of rows, a HyperLogLog sketch of the series and a
quantile sketch of the values.  Summaries merge, so a window over many loads
needs none of their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**13 counters: a distinct count is off by 1.2 % in two of three cases.
SERIES_BITS = 13
#: Ranks are off by at most 0.5 % with this size.
VALUE_SIZE = 800
WINDOW_DAYS = 365
BLOCK_DAYS = 30
_DAY = 86_400_000_000

SUMMARY_SCHEMA = "load_id bigint, loaded_at timestamp, n_rows bigint, series binary, vals binary"


def summaries(obs: DataFrame) -> DataFrame:
    """One summary for each load_id, at its latest loaded_at."""
    return obs.groupBy("load_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("series_id", SERIES_BITS).alias("series"),
        F.kll_sketch_agg_double("value", VALUE_SIZE).alias("vals"),
    )


def _merged() -> list[Column]:
    return [
        F.sum("n_loads").alias("n_loads"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("series").alias("series"),
        F.kll_merge_agg_double("vals", VALUE_SIZE).alias("vals"),
    ]


def trailing_windows(loads: DataFrame, days: int = WINDOW_DAYS, block_days: int = BLOCK_DAYS) -> DataFrame:
    """For each load, what the loads of the `days` up to it hold: n_loads, n_rows, approx_series, approx_median.

    Loads are merged by blocks of time first.  A window takes the blocks that
    lie wholly within it, and single loads only from the two at its ends.
    """
    at, width = F.unix_micros("loaded_at"), days * _DAY
    dated = loads.withColumns({"at": at, "block": F.floor(at / F.lit(block_days * _DAY)), "n_loads": F.lit(1).cast("bigint")})
    parts = ["n_loads", "n_rows", "series", "vals"]
    blocks = dated.groupBy("block").agg(*_merged())
    first = F.floor((F.col("at") - width) / F.lit(block_days * _DAY))
    asked = dated.select(F.col("load_id").alias("of"), F.col("at").alias("until"), first.alias("first"), F.col("block").alias("last"))
    whole = asked.where("last - first > 1").withColumn("block", F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1)))
    ends = asked.withColumn("block", F.explode(F.array_distinct(F.array("first", "last"))))
    inside = (F.col("at") <= F.col("until")) & (F.col("at") > F.col("until") - width)
    pieces = whole.join(blocks, "block").select("of", *parts).unionByName(
        ends.join(dated, "block").where(inside).select("of", *parts)
    )
    n_values = F.kll_sketch_get_n_double("vals")
    median = F.when(n_values > 0, F.kll_sketch_get_quantile_double("vals", F.lit(0.5)))
    return pieces.groupBy(F.col("of").alias("load_id")).agg(*_merged()).select(
        "load_id", "n_loads", "n_rows", F.hll_sketch_estimate("series").cast("double").alias("approx_series"), median.alias("approx_median")
    )
