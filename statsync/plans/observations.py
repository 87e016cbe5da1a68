"""Jobs over the observation rows table (series_obs)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.operators import observations as O
from statsync.operators import sketches as K
from statsync.operators.clean import trim_strings
from statsync.sources import parts, storage, versioned
from statsync.sources.tables import OBSERVATIONS, new_work_dir, read_table

DEFAULT_SERIES = "QXS41207715"
DEFAULT_PERIOD = "Q01"
DEFAULT_LO, DEFAULT_HI = 2013, 2018
CLEAN_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "load_id", "file_name"]


def raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation rows table as received."""
    return read_table(spark, root, OBSERVATIONS)


def cleaned_observations(spark: SparkSession, root: str) -> DataFrame:
    """All observation rows cleaned: trimmed text, year int, value double, leniently."""
    return O.clean(raw_observations(spark, root))


def save_cleaned(spark: SparkSession, root: str, out_uri: str) -> DataFrame:
    """Write all cleaned rows to a new folder and read them back.

    Files are sorted by series, so lookups that start from this table skip most of it.  Rows are dealt
    by series into parts of bounded size first, as a task sorts its part in memory.
    """
    rows = cleaned_observations(spark, root).select(*CLEAN_COLUMNS)
    return versioned.write_once(rows.hint("rebalance", "series_id").sortWithinPartitions("series_id", "year"), out_uri)


def trim_string_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every text column without surrounding spaces; other columns unchanged."""
    return trim_strings(raw_observations(spark, root))


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with year and value read as numbers; unreadable text becomes NULL."""
    return cleaned_observations(spark, root).select(*CLEAN_COLUMNS)


def year_range_filter(spark: SparkSession, root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Cleaned rows whose year is in [lo, hi]."""
    obs = cleaned_observations(spark, root)
    return O.year_range(obs, lo, hi).select("series_id", "year", "period", "value", "footnote_codes")


def series_lookup(spark: SparkSession, root: str, series_id: str = DEFAULT_SERIES,
                  cleaned: DataFrame | None = None) -> DataFrame:
    """All cleaned rows of one series, from the raw rows or a table that save_cleaned wrote."""
    obs = cleaned_observations(spark, root) if cleaned is None else cleaned
    return O.series_rows(obs, series_id).select("series_id", "year", "period", "value", "load_id")


def series_period_slice(spark: SparkSession, root: str, series_id: str = DEFAULT_SERIES,
                        period: str = DEFAULT_PERIOD, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned rows of one series in one period code, from the raw rows or a table that save_cleaned wrote."""
    obs = cleaned_observations(spark, root) if cleaned is None else cleaned
    return O.series_rows(obs, series_id, period).select("series_id", "year", "period", "value")


def observation_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split rows into a cleaned table and a quarantine table; returns the quarantine rows.

    Both tables are written under out_dir (a fresh work folder by default):
    `clean/` with the passing rows cleaned, `quarantine/` with failing rows as stored and a reason.
    """
    out_dir = out_dir or new_work_dir(spark, "observation-quarantine")
    raw = raw_observations(spark, root)
    checked = O.quarantine_reason(raw)
    checked.where(F.col("reason").isNull()).drop("reason").transform(O.clean).write.parquet(
        storage.join(out_dir, "clean")
    )
    checked.where(F.col("reason").isNotNull()).select(
        "series_id", "year", "period", "value", "load_id", "reason"
    ).write.parquet(storage.join(out_dir, "quarantine"))
    return spark.read.parquet(storage.join(out_dir, "quarantine"))


def duplicate_observation_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by more than one row and how much their values disagree."""
    return O.duplicate_keys(cleaned_observations(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span and completeness of every series."""
    return O.coverage(cleaned_observations(spark, root))


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, series and unreadable fields per file load."""
    return O.load_profile(cleaned_observations(spark, root))


def approx_distinct_series_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct series per load."""
    return O.approx_series_per_load(cleaned_observations(spark, root))


def approx_value_median_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Value count and approximate median per series."""
    return O.approx_median_per_series(cleaned_observations(spark, root))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every load that changes a key's value, with the old and the new value."""
    return O.revisions(cleaned_observations(spark, root))


UPSERT_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "load_id", "loaded_at"]
CURRENT_SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string, "
    "load_id bigint, loaded_at timestamp"
)


def merge_into_current(spark: SparkSession, table_root: str, incoming: DataFrame) -> DataFrame:
    """Merge incoming rows into the current observations table and return it.

    A load may arrive in pieces: whether a row is merged depends on the row and
    the table's newest row of its key, never on its load having been seen.  Only
    years with changes are rewritten (see `sources.parts`); rows that change
    nothing, such as a repeated load's, write nothing.
    """
    current = parts.read(spark, table_root, CURRENT_SCHEMA)
    return parts.merge(spark, table_root, CURRENT_SCHEMA, O.changed_keys(current, incoming), O.merge_current)


def observations_upsert(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The current observations table after merging every load: newest value per key."""
    table_root = table_root or new_work_dir(spark, "observations-current")
    return merge_into_current(spark, table_root, cleaned_observations(spark, root)).select(*UPSERT_COLUMNS)


def summarise_loads(spark: SparkSession, obs: DataFrame, table_root: str) -> DataFrame:
    """Save a summary of every load in obs that has none yet, and return all summaries.

    A load has to be complete when it is summarised; a later call does not read it again.
    """
    known = versioned.read_batches(spark, table_root, K.SUMMARY_SCHEMA)
    new = obs.join(known.select("load_id"), "load_id", "left_anti")
    versioned.commit_batch(K.summaries(new), table_root, uuid.uuid4().hex)
    return versioned.read_batches(spark, table_root, K.SUMMARY_SCHEMA)


def load_sketches(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """At every load, the loads, rows, distinct series and median value of the year up to it."""
    table_root = table_root or new_work_dir(spark, "load-summaries")
    return K.trailing_windows(summarise_loads(spark, cleaned_observations(spark, root), table_root))


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each statement states a job's result over views named like the input tables.

CLEANED_OBSERVATIONS_SQL = r"""
SELECT trim(series_id, ' ') AS series_id,
       CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
       trim(period, ' ') AS period,
       CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value,
       trim(footnote_codes, ' ') AS footnote_codes,
       load_id,
       trim(file_name, ' ') AS file_name,
       loaded_at
FROM series_obs
"""

TRIM_STRING_COLUMNS_SQL = r"""
SELECT trim(series_id, ' ') AS series_id, trim(year, ' ') AS year, trim(period, ' ') AS period,
       trim(value, ' ') AS value, trim(footnote_codes, ' ') AS footnote_codes, load_id,
       trim(file_name, ' ') AS file_name, loaded_at
FROM series_obs
"""

LENIENT_CAST_SQL = f"""
SELECT series_id, year, period, value, footnote_codes, load_id, file_name
FROM ({CLEANED_OBSERVATIONS_SQL})
"""

YEAR_RANGE_FILTER_SQL = f"""
SELECT series_id, year, period, value, footnote_codes
FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE year BETWEEN 2013 AND 2018
"""

SERIES_LOOKUP_SQL = f"""
SELECT series_id, year, period, value, load_id
FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE series_id = 'QXS41207715'
"""

SERIES_PERIOD_SLICE_SQL = f"""
SELECT series_id, year, period, value
FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE series_id = 'QXS41207715' AND period = 'Q01'
"""

OBSERVATION_QUARANTINE_SQL = r"""
SELECT series_id, year, period, value, load_id, reason FROM (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
                        AND TRY_CAST(trim(year, ' ') AS INTEGER) IS NOT NULL, false) THEN 'bad_year'
      WHEN coalesce(trim(period, ' ') NOT IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05'), true) THEN 'bad_period'
      WHEN value IS NOT NULL AND trim(value, ' ') NOT IN ('', '-', '(NA)')
           AND NOT regexp_full_match(trim(value, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN 'bad_value'
    END AS reason
  FROM series_obs)
WHERE reason IS NOT NULL
"""

DUPLICATE_OBSERVATION_KEYS_SQL = f"""
SELECT series_id, year, period, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT load_id) AS n_loads, min(value) AS min_value, max(value) AS max_value
FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE year IS NOT NULL
GROUP BY series_id, year, period HAVING count(*) > 1
"""

SERIES_COVERAGE_SQL = f"""
SELECT series_id, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows,
       count(DISTINCT year) AS n_years, count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM ({CLEANED_OBSERVATIONS_SQL}) GROUP BY series_id
"""

LOAD_PROFILE_SQL = f"""
SELECT load_id, max(file_name) AS file_name, max(loaded_at) AS loaded_at, count(*) AS n_rows,
       count(DISTINCT series_id) AS n_series, count(*) FILTER (WHERE year IS NULL) AS n_null_year,
       count(*) FILTER (WHERE value IS NULL) AS n_null_value
FROM ({CLEANED_OBSERVATIONS_SQL}) GROUP BY load_id
"""

OBSERVATIONS_UPSERT_SQL = f"""
SELECT series_id, year, period, value, footnote_codes, load_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, year, period
      ORDER BY loaded_at DESC, load_id DESC, value DESC NULLS LAST, footnote_codes DESC NULLS LAST) AS rn
  FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE year IS NOT NULL)
WHERE rn = 1
"""

OBSERVATION_REVISIONS_SQL = f"""
WITH per_load AS (
  SELECT series_id, year, period, load_id, max(loaded_at) AS loaded_at, max(value) AS value
  FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE year IS NOT NULL GROUP BY series_id, year, period, load_id),
ordered AS (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS n FROM per_load
  WINDOW w AS (PARTITION BY series_id, year, period ORDER BY loaded_at, load_id))
SELECT series_id, year, period, load_id, old_value, value AS new_value
FROM ordered WHERE n > 1 AND old_value IS DISTINCT FROM value
"""
