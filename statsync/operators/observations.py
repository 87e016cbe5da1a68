"""Observation rows: cleaning, slices, quality checks, profiles and the current table.

Raw rows arrive as text: series_id, year, period, value, footnote_codes, plus
the load they came from (load_id, file_name, loaded_at).  `clean` is the one
cleaning step every report starts from.

Every grouped step here is an aggregate that Spark combines map-side before the
shuffle, so a series or load holding a large share of all rows is reduced in
every task first and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.functions.text import DECIMAL_TEXT, lenient_double, lenient_int, trim_spaces
from statsync.operators.changes import value_changes
from statsync.operators.clean import lenient_cast, trim_strings

KEY = ["series_id", "year", "period"]
VALID_PERIODS = ("Q01", "Q02", "Q03", "Q04", "Q05")
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
# Value text that marks a missing number rather than a malformed one.
MISSING_VALUE_TEXT = ("", "-", "(NA)")


def clean(raw: DataFrame) -> DataFrame:
    """Trim every text column, read year as int and value as double, leniently.

    Columns other than year and value keep their types; loaded_at and load_id
    pass through unchanged when present.
    """
    trimmed = trim_strings(raw)
    types = {name: kind for name, kind in (("year", "int"), ("value", "double")) if name in trimmed.columns}
    return lenient_cast(trimmed, types)


def year_range(obs: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose year lies in [lo, hi]; NULL years never match."""
    return obs.where(F.col("year").between(lo, hi))


def series_rows(obs: DataFrame, series_id: str, period: str | None = None) -> DataFrame:
    """Rows of one series, and of one period code when given; exact, case-sensitive."""
    cond = F.col("series_id") == F.lit(series_id)
    if period is not None:
        cond = cond & (F.col("period") == F.lit(period))
    return obs.where(cond)


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with the first reason they cannot be used as stated, NULL when clean.

    bad_year: cleaned year is NULL; bad_period: cleaned period is not Q01..Q05;
    bad_value: value text is present, is not a missing-value marker and is not a number.
    """
    year = lenient_int("year")
    period = trim_spaces("period")
    value = trim_spaces("value")
    bad_value = (
        F.col("value").isNotNull()
        & ~value.isin(*MISSING_VALUE_TEXT)
        & ~value.rlike(DECIMAL_TEXT)
    )
    reason = (
        F.when(year.isNull(), F.lit("bad_year"))
        .when(~F.coalesce(period.isin(*VALID_PERIODS), F.lit(False)), F.lit("bad_period"))
        .when(bad_value, F.lit("bad_value"))
    )
    return raw.withColumn("reason", reason)


def quarantined(raw: DataFrame) -> DataFrame:
    """Failing rows as stored, with their reason."""
    return (
        quarantine_reason(raw)
        .where(F.col("reason").isNotNull())
        .select("series_id", "year", "period", "value", "load_id", "reason")
    )


def passing(raw: DataFrame) -> DataFrame:
    """Rows that pass every check, cleaned."""
    return clean(quarantine_reason(raw).where(F.col("reason").isNull()).drop("reason"))


def duplicate_keys(obs: DataFrame) -> DataFrame:
    """Keys held by more than one row, with how much their values disagree.

    A key's distinct values and loads are gathered in sets, far fewer than its
    series' rows, so rows are neither repeated nor shuffled one by one.
    """
    return (
        obs.where(F.col("year").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            # Adding zero makes -0.0 and 0.0 one value.
            F.size(F.collect_set(F.col("value") + F.lit(0.0))).cast("bigint").alias("n_values"),
            F.size(F.collect_set("load_id")).cast("bigint").alias("n_loads"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_rows") > 1)
    )


def coverage(obs: DataFrame) -> DataFrame:
    """Span and completeness of every series."""
    return obs.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("year").alias("n_years"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
    )


def load_profile(obs: DataFrame) -> DataFrame:
    """Rows, series and unreadable fields brought by every load.

    Text is only grouped by while there are many rows: a maximum of text, as of
    the file name, makes Spark sort all rows of a task in memory.
    """
    counts = obs.groupBy("load_id", "file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("year").isNull()).alias("n_null_year"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
    )
    series = obs.select("load_id", "series_id").distinct().groupBy("load_id").agg(F.count("series_id").alias("n_series"))
    return counts.unionByName(series, allowMissingColumns=True).groupBy("load_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("loaded_at").alias("loaded_at"),
        *[F.sum(c).alias(c) for c in ("n_rows", "n_series", "n_null_year", "n_null_value")],
    )


def approx_series_per_load(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct series per load (relative error rsd)."""
    return obs.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("series_id", rsd).cast("double").alias("approx_series"),
    )


def approx_median_per_series(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact value count and a sketch median per series.

    The quantile sketch's rank error is about n / accuracy: 0.1% of a series' values by default.
    """
    return (
        obs.where(F.col("value").isNotNull())
        .groupBy("series_id")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        )
    )


def newest_per_key(obs: DataFrame, payload: Iterable[str] = ("value", "footnote_codes")) -> DataFrame:
    """One row per (series_id, year, period) from the newest load holding it.

    Newest means greatest loaded_at, a tie to the greater load_id, so a late
    load never replaces a value stamped later; within one load the greatest
    payload wins, which makes the result deterministic.  A single struct
    maximum picks the winner and its payload together, combined map-side
    before the shuffle.
    """
    payload = list(payload)
    best = F.max(F.struct("loaded_at", "load_id", *payload)).alias("best")
    return (
        obs.where(F.col("year").isNotNull())
        .groupBy(*KEY)
        .agg(best)
        .select(*KEY, *[F.col(f"best.{c}").alias(c) for c in payload],
                F.col("best.load_id").alias("load_id"), F.col("best.loaded_at").alias("loaded_at"))
    )


def _same_key(left: str, right: str) -> F.Column:
    """Key equality between two aliased frames; NULL parts equal each other."""
    cond = F.lit(True)
    for k in KEY:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def changed_keys(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The newest incoming row of every key that the current table lacks or has from an older load."""
    rank = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ("loaded_at", "load_id", "value", "footnote_codes")])
    known = _same_key("i", "c") & (rank("c") >= rank("i"))
    return newest_per_key(incoming).alias("i").join(current.alias("c"), known, "left_anti")


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new rows into a current table; re-merging the same rows changes nothing.

    Rows of keys that nothing incoming touches pass through; only touched keys
    are re-aggregated with the incoming rows.  Key parts may be NULL, so keys
    match null-safely.
    """
    cols = KEY + ["value", "footnote_codes", "load_id", "loaded_at"]
    current = current.select(*cols)
    incoming = incoming.select(*cols).where(F.col("year").isNotNull())
    keys = incoming.select(*KEY).distinct().alias("k")
    touched = current.alias("c").join(keys, _same_key("c", "k"), "left_semi")
    untouched = current.alias("c").join(keys, _same_key("c", "k"), "left_anti")
    return untouched.unionByName(newest_per_key(touched.unionByName(incoming)).select(*cols))


def load_values(obs: DataFrame) -> DataFrame:
    """One value per (series_id, year, period, load): the load's greatest value; NULL years left out."""
    return (
        obs.where(F.col("year").isNotNull())
        .groupBy(*KEY, "load_id")
        .agg(F.max("loaded_at").alias("loaded_at"), F.max("value").alias("value"))
    )


def revisions(obs: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Every load that changes the value of a (series_id, year, period) key.

    Loads of a key are ordered by loaded_at, then load_id, the order in which
    the current table takes them; each is compared with the previous load
    holding the key.  A series holding a large share of all rows is spread by
    year and period, and a key has at most one row per load; bucket_seconds is
    for keys with very many loads (see `value_changes`).
    """
    changes = value_changes(load_values(obs), KEY, "loaded_at", "load_id", bucket_seconds=bucket_seconds)
    return changes.select(*KEY, "load_id", "old_value", "new_value")
