"""The best-year report after every release, with revised values replacing old ones.

A release is a distinct (loaded_at, load_id), and releases count in that order.
`replay` applies them to the values that were current before: it keeps one
series' current values and yearly sums in memory, and a release changes only
the sums of the years that it names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsync.operators.observations import KEY

RELEASE = ["loaded_at", "load_id"]
EVENT = [*KEY, *RELEASE, "value"]
#: The releases of a series with more events than this are replayed in blocks of so many days, each in a task of its own.
BLOCK_EVENTS = 1_000_000
BLOCK_DAYS = 365

_REPLAYED = ["series_id", "block", "at", "load_id", "known", "year", "period", "value"]


def events(obs: DataFrame) -> DataFrame:
    """One value for each (series_id, year, period) and release: the greatest.  Rows without a full key are left out."""
    whole = obs.where("series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL")
    return whole.groupBy(*KEY, *RELEASE).agg(F.max("value").alias("value"))


def current_values(found: DataFrame) -> DataFrame:
    """The event of the newest release for each (series_id, year, period)."""
    newest = found.groupBy(*KEY).agg(F.max(F.struct(*RELEASE, "value")).alias("e"))
    return newest.select(*KEY, *[F.col(f"e.{c}").alias(c) for c in (*RELEASE, "value")])


def _with_starts(new: DataFrame, known: DataFrame, days: int) -> DataFrame:
    """Events in blocks of time, and for each block the values that were current before it (known = true).

    A value is handed to every later block of its series until a newer one takes
    its place, so the blocks of a series with very many releases are independent.
    """
    block = F.floor(F.unix_micros("loaded_at") / F.lit(days * 86_400_000_000)).alias("block")
    dated = new.select(*EVENT, block, F.lit(False).alias("known"))
    in_block = dated.groupBy(*KEY, "block").agg(F.max(F.struct(*RELEASE, "value")).alias("e"))
    last = in_block.select(*KEY, *[F.col(f"e.{c}").alias(c) for c in (*RELEASE, "value")], "block")
    last = last.unionByName(known.select(*EVENT).withColumn("block", F.lit(-(2**62))))
    until = F.lead("block", 1, 2**62).over(Window.partitionBy(*KEY).orderBy("block")).alias("until")
    blocks = dated.select(F.col("series_id").alias("of"), F.col("block").alias("later")).distinct()
    spans = last.select(*EVENT, "block", until)
    starts = spans.join(blocks, (F.col("series_id") == F.col("of")) & (F.col("later") > F.col("block")) & (F.col("later") <= F.col("until")))
    return dated.unionByName(starts.select(*EVENT, F.col("later").alias("block"), F.lit(True).alias("known")))


def _best(sums: Iterable[tuple]) -> tuple:
    """(year, sum) of the greatest sum; a NULL sum ranks lowest, then the later year wins."""
    rank = lambda item: (item[1] is not None, item[1] != item[1], item[1] or 0.0, item[0])
    return max(sums, key=rank)


def _values(column: pa.Array) -> list:
    """A column's values as a list; through numpy, which is much faster than one Arrow value after the other."""
    found = column.drop_null().to_numpy(zero_copy_only=False).tolist()
    if not column.null_count:
        return found
    rest = iter(found)
    return [next(rest) if there else None for there in column.is_valid().to_numpy(zero_copy_only=False).tolist()]


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The report's row after each release, from events in order of series, block and release."""
    at_work, release, values, sums, touched, best = None, None, {}, {}, set(), None
    for batch in batches:
        out = []
        for series, block, at, load_id, known, year, period, value in zip(*[_values(batch.column(c)) for c in _REPLAYED], strict=True):
            now = None if known else (at, load_id, series)
            if release and now != release:
                best = _settled(values, sums, touched, best)
                out.append((*release, *best))
            if (series, block) != at_work:
                at_work, values, sums, touched, best = (series, block), {}, {}, set(), None
            release = now
            values.setdefault(year, {})[period] = value
            touched.add(year)
        yield _report_rows(out)
    if release:
        yield _report_rows([(*release, *_settled(values, sums, touched, best))])


def _settled(values: dict, sums: dict, touched: set, best: tuple | None) -> tuple:
    """The best year once the sums of the touched years are brought up to date.

    `best` is the one before.  Unless its own year was touched, only the touched years can beat it.
    """
    for year in touched:
        numbers = [v for v in values[year].values() if v is not None]
        sums[year] = sum(numbers) if numbers else None
    if best is None or best[0] in touched:
        best = _best(sums.items())
    else:
        best = _best([best, *[(year, sums[year]) for year in touched]])
    touched.clear()
    return best


def _report_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"at": pa.int64(), "load_id": pa.int64(), "series_id": pa.string(), "best_year": pa.int32(), "max_value": pa.float64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _in_blocks(new: DataFrame, known: DataFrame) -> DataFrame:
    """Events with their blocks: one for each series, but blocks of time for those with very many events."""
    # At most one series for every BLOCK_EVENTS events, so the list is small enough to broadcast.
    large = F.broadcast(new.groupBy("series_id").count().where(F.col("count") > BLOCK_EVENTS).select("series_id"))
    parts = [
        rows.join(large, "series_id", "left_anti").select(*EVENT, F.lit(0).cast("bigint").alias("block"), F.lit(is_known).alias("known"))
        for rows, is_known in ((new, False), (known, True))
    ]
    cut = _with_starts(new.join(large, "series_id", "left_semi"), known.join(large, "series_id", "left_semi"), BLOCK_DAYS)
    return parts[0].unionByName(parts[1]).unionByName(cut)


def replay(new: DataFrame, known: DataFrame, days: int | None = None) -> DataFrame:
    """loaded_at, load_id, series_id, best_year and max_value after each release of `new`.

    Both tables hold events; `known` are the values current before the first of `new`.
    With `days`, every series is replayed in blocks of so many days.
    """
    rows = (_with_starts(new, known, days) if days else _in_blocks(new, known)).withColumn("at", F.unix_micros("loaded_at")).select(*_REPLAYED)
    in_order = rows.repartition("series_id", "block").sortWithinPartitions("series_id", "block", "at", "load_id")
    found = in_order.mapInArrow(_replayed, "at long, load_id long, series_id string, best_year int, max_value double")
    return found.select(F.timestamp_micros("at").alias("loaded_at"), "load_id", "series_id", "best_year", "max_value")
