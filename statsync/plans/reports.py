"""The report jobs: yearly sums, best year, range statistics and population joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.operators import population as P
from statsync.operators import quality
from statsync.operators import reports as R
from statsync.operators.observations import QUARTERS, newest_per_key
from statsync.plans.observations import (
    CLEANED_OBSERVATIONS_SQL, DEFAULT_HI, DEFAULT_LO, DEFAULT_PERIOD, DEFAULT_SERIES, cleaned_observations,
    save_cleaned,
)
from statsync.sources import storage, versioned
from statsync.sources.tables import POP_SNAPSHOTS, new_work_dir, read_table

DEFAULT_COUNTRY = "Veltoria"
PREVIEW_ROWS = 20
FORECAST_YEAR = 2025


def latest_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the newest population snapshot."""
    return P.load_latest(read_table(spark, root, POP_SNAPSHOTS))


def yearly_series_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sum of value and row count per series and year."""
    return R.yearly_sums(cleaned_observations(spark, root))


def best_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the year with the largest summed value over all periods."""
    return R.best_year(cleaned_observations(spark, root))


def best_year_quarters_only(spark: SparkSession, root: str) -> DataFrame:
    """Best year per series counting only quarterly periods Q01..Q04."""
    return R.best_year(cleaned_observations(spark, root), periods=QUARTERS)


def report_preview(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of the best-year report by series_id, for a person to read."""
    return best_year_report(spark, root).orderBy(F.col("series_id").asc_nulls_last()).limit(n)


def series_range_stats(spark: SparkSession, root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Mean and sample standard deviation of every series' values over [lo, hi]."""
    obs = cleaned_observations(spark, root)
    return R.range_stats(obs, lo, hi, value="value", prefix="value", by=["series_id"])


def population_range_stats(spark: SparkSession, root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI,
                           country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean and sample standard deviation of one country's population over [lo, hi]: one row."""
    ind = P.country_rows(latest_indicator(spark, root), country)
    return R.range_stats(ind, lo, hi)


def population_stats_by_country(spark: SparkSession, root: str, lo: int = DEFAULT_LO,
                                hi: int = DEFAULT_HI) -> DataFrame:
    """Range statistics for every country of the newest snapshot."""
    return R.range_stats_by_group(latest_indicator(spark, root), lo, hi, by="country")


def country_indicator(spark: SparkSession, root: str, country: str) -> tuple[DataFrame, int]:
    """Cleaned rows of one country in the newest snapshot, and how many there are."""
    snapshots = read_table(spark, root, POP_SNAPSHOTS)
    key, n = P.latest_key_and_rows(snapshots, country)
    return P.country_rows(P.clean_snapshot_rows(P.snapshot_rows(snapshots, key)), country), n


def combined_series_report(spark: SparkSession, root: str, series_id: str = DEFAULT_SERIES,
                           period: str = DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One series and period, each row with its year's population from the newest snapshot."""
    ind, n = country_indicator(spark, root, country)
    return R.combined_report(cleaned_observations(spark, root), ind, series_id, period, indicator_rows=n)


def population_year_join(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every observation row with the population of its year."""
    ind, n = country_indicator(spark, root, country)
    return R.population_join(cleaned_observations(spark, root), ind, indicator_rows=n)


def population_as_of(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every observation row with the newest population known for its year or before."""
    ind, _ = country_indicator(spark, root, country)
    return R.population_as_of(cleaned_observations(spark, root), ind)


def suspect_values(spark: SparkSession, root: str) -> DataFrame:
    """Current values so far from their neighbours that someone should check them."""
    return quality.suspects(newest_per_key(cleaned_observations(spark, root)))


def series_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Years across which a series should not be compared, and how far it jumps there."""
    return quality.level_shifts(newest_per_key(cleaned_observations(spark, root)))


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Percentage change of every series against the same period of the year before."""
    return R.year_over_year(newest_per_key(cleaned_observations(spark, root)))


def series_forecast(spark: SparkSession, root: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Expected quarterly values of every series in a year, from the years before it."""
    return R.forecast(newest_per_key(cleaned_observations(spark, root)), year)


def series_population_correlation(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """How every series' values move with the population of their year."""
    return R.population_correlation(population_year_join(spark, root, country))


def all_reports(spark: SparkSession, root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI,
                series_id: str = DEFAULT_SERIES, period: str = DEFAULT_PERIOD,
                country: str = DEFAULT_COUNTRY) -> dict[str, DataFrame]:
    """The three reports from one load of the observations and the newest snapshot.

    Both are cleaned once and written to a work folder, from which the reports start.
    """
    work_dir = new_work_dir(spark, "reports")
    obs = save_cleaned(spark, root, storage.join(work_dir, "observations"))
    ind, n = country_indicator(spark, root, country)
    ind = versioned.write_once(ind, storage.join(work_dir, "population"))
    return {
        "range_stats": R.range_stats(ind, lo, hi),
        "best_year": R.best_year(obs),
        "combined_report": R.combined_report(obs, ind, series_id, period, indicator_rows=n),
    }


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """All three reports in one frame: report name and each row as JSON."""
    reports = all_reports(spark, root)
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- expected results as DuckDB SQL

YEARLY_SERIES_SUMS_SQL = f"""
SELECT series_id, year, sum(value) AS yearly_sum, count(*) AS n_rows
FROM ({CLEANED_OBSERVATIONS_SQL}) GROUP BY series_id, year
"""

BEST_YEAR_REPORT_SQL = f"""
SELECT series_id, year AS best_year, yearly_sum AS max_value FROM (
  SELECT series_id, year, yearly_sum,
         row_number() OVER (PARTITION BY series_id
                            ORDER BY yearly_sum DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM (SELECT series_id, year, sum(value) AS yearly_sum
        FROM ({CLEANED_OBSERVATIONS_SQL}) GROUP BY series_id, year))
WHERE rn = 1
"""

BEST_YEAR_QUARTERS_ONLY_SQL = f"""
SELECT series_id, year AS best_year, yearly_sum AS max_value FROM (
  SELECT series_id, year, yearly_sum,
         row_number() OVER (PARTITION BY series_id
                            ORDER BY yearly_sum DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM (SELECT series_id, year, sum(value) AS yearly_sum
        FROM ({CLEANED_OBSERVATIONS_SQL})
        WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY series_id, year))
WHERE rn = 1
"""

REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({BEST_YEAR_REPORT_SQL}) ORDER BY series_id ASC NULLS LAST LIMIT 20
"""

SERIES_RANGE_STATS_SQL = f"""
SELECT series_id, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM ({CLEANED_OBSERVATIONS_SQL}) WHERE year BETWEEN 2013 AND 2018 GROUP BY series_id
"""

LATEST_SNAPSHOT_ROWS_SQL = r"""
SELECT trim(country, ' ') AS country, value,
       CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year
FROM pop_snapshots
WHERE snapshot_key = (SELECT snapshot_key FROM pop_snapshots
                      ORDER BY modified_at DESC, snapshot_key DESC LIMIT 1)
"""

POPULATION_RANGE_STATS_SQL = f"""
SELECT avg(value) AS mean_population, stddev_samp(value) AS stddev_population
FROM ({LATEST_SNAPSHOT_ROWS_SQL}) WHERE country = 'Veltoria' AND year BETWEEN 2013 AND 2018
"""

POPULATION_STATS_BY_COUNTRY_SQL = f"""
SELECT country,
       avg(value) FILTER (WHERE year BETWEEN 2013 AND 2018) AS mean_population,
       stddev_samp(value) FILTER (WHERE year BETWEEN 2013 AND 2018) AS stddev_population
FROM ({LATEST_SNAPSHOT_ROWS_SQL}) GROUP BY country
"""

COMBINED_SERIES_REPORT_SQL = f"""
SELECT o.series_id, o.year, o.period, o.value, p.value AS Population
FROM ({CLEANED_OBSERVATIONS_SQL}) o
LEFT JOIN (SELECT * FROM ({LATEST_SNAPSHOT_ROWS_SQL}) WHERE country = 'Veltoria') p ON o.year = p.year
WHERE o.series_id = 'QXS41207715' AND o.period = 'Q01'
"""

POPULATION_YEAR_JOIN_SQL = f"""
SELECT o.series_id, o.year, o.period, o.value, p.value AS Population
FROM ({CLEANED_OBSERVATIONS_SQL}) o
LEFT JOIN (SELECT * FROM ({LATEST_SNAPSHOT_ROWS_SQL}) WHERE country = 'Veltoria') p ON o.year = p.year
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY series_id, year, period ORDER BY loaded_at DESC, load_id DESC) AS r
  FROM ({CLEANED_OBSERVATIONS_SQL})
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL),
newest AS (SELECT series_id, year, period, max(value) AS value FROM ranked WHERE r = 1 GROUP BY ALL)
SELECT a.series_id, a.year, a.period, a.value, b.value AS prior_value,
       CASE WHEN b.value <> 0 THEN 100 * (a.value - b.value) / b.value END AS pct_change
FROM newest a JOIN newest b ON a.series_id = b.series_id AND a.period = b.period AND a.year = b.year + 1
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
"""

SERIES_POPULATION_CORRELATION_SQL = f"""
SELECT series_id, count(*) AS n_pairs,
       CASE WHEN min(value) < max(value) AND min(Population) < max(Population)
            THEN corr(value, Population) END AS correlation
FROM ({POPULATION_YEAR_JOIN_SQL})
WHERE series_id IS NOT NULL AND value IS NOT NULL AND Population IS NOT NULL
GROUP BY series_id
"""

POPULATION_AS_OF_SQL = f"""
WITH known AS (
  SELECT year, max(value) AS value FROM ({LATEST_SNAPSHOT_ROWS_SQL})
  WHERE country = 'Veltoria' AND year IS NOT NULL AND value IS NOT NULL GROUP BY year)
SELECT o.series_id, o.year, o.period, o.value, k.value AS Population, k.year AS population_year
FROM ({CLEANED_OBSERVATIONS_SQL}) o ASOF LEFT JOIN known k ON o.year >= k.year
"""

SUSPECT_VALUES_SQL = f"""
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY series_id, year, period ORDER BY loaded_at DESC, load_id DESC) AS r
  FROM ({CLEANED_OBSERVATIONS_SQL})
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL),
newest AS (
  SELECT series_id, year, period, max(value) AS value FROM ranked WHERE r = 1 GROUP BY ALL HAVING max(value) IS NOT NULL),
near AS (
  SELECT y.series_id, y.year, n.value
  FROM (SELECT DISTINCT series_id, year FROM newest) y
  JOIN newest n ON n.series_id = y.series_id AND n.year <> y.year AND n.year BETWEEN y.year - 2 AND y.year + 2),
middle AS (SELECT series_id, year, median(value) AS expected FROM near GROUP BY ALL HAVING count(*) >= 8),
limits AS (
  SELECT series_id, year, expected, median(abs(value - expected)) AS spread
  FROM near JOIN middle USING (series_id, year) GROUP BY ALL)
SELECT series_id, year, period, value, expected, spread
FROM newest JOIN limits USING (series_id, year) WHERE abs(value - expected) > 10 * spread
"""
