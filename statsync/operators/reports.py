"""The three time-series reports and their building blocks.

  range_stats     mean and sample standard deviation over an inclusive year range
  best_year       per series, the year with the largest summed value
  combined_report one series and period, each row with its year's population
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsync.operators import joins
from statsync.operators.observations import QUARTERS, series_rows

#: Years of values from which a trend is drawn.
MIN_TREND_YEARS = 5


def year_over_year(current: DataFrame) -> DataFrame:
    """Change of each series and period against the year directly before, in percent.

    Takes one row for each (series_id, year, period).  A change from zero is NULL.
    """
    by_year = Window.partitionBy("series_id", "period").orderBy("year")
    rows = current.where("series_id IS NOT NULL AND period IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL")
    rows = rows.withColumns({"prior_year": F.lag("year").over(by_year), "prior_value": F.lag("value").over(by_year)})
    change = 100 * (F.col("value") - F.col("prior_value")) / F.when(F.col("prior_value") != 0, F.col("prior_value"))
    return rows.where("prior_year = year - 1").select(
        "series_id", "year", "period", "value", "prior_value", change.alias("pct_change")
    )


def forecast(current: DataFrame, year: int) -> DataFrame:
    """The value of each series and quarter expected in `year`, from earlier years alone.

    A straight line through all earlier values gives the forecast.  With fewer
    than MIN_TREND_YEARS of them, or a line beyond the range of numbers, it is
    the latest value.
    """
    known = current.where(F.col("year") < year).where("series_id IS NOT NULL AND value IS NOT NULL")
    fitted = known.where(F.col("period").isin(*QUARTERS)).groupBy("series_id", "period").agg(
        F.count("*").alias("n"),
        F.regr_intercept("value", F.col("year") - year).alias("level"),
        F.max_by("value", "year").alias("latest"),
    )
    usable = (F.col("n") >= MIN_TREND_YEARS) & (F.abs("level") < float("inf"))
    return fitted.select("series_id", "period", F.when(usable, F.col("level")).otherwise(F.col("latest")).alias("forecast"))


def population_correlation(joined: DataFrame) -> DataFrame:
    """Correlation of each series' values with the population of their year; NULL without variation."""
    rows = joined.where("series_id IS NOT NULL AND value IS NOT NULL AND Population IS NOT NULL")
    varies = (F.min("value") < F.max("value")) & (F.min("Population") < F.max("Population"))
    population = F.col("Population").cast("double")
    spread = F.stddev_pop("value") * F.stddev_pop(population)
    correlation = F.when(varies, F.try_divide(F.covar_pop("value", population), spread))
    return rows.groupBy("series_id").agg(F.count("*").alias("n_pairs"), correlation.alias("correlation"))


def yearly_sums(obs: DataFrame, periods: Iterable[str] | None = None) -> DataFrame:
    """Sum of value per (series_id, year) over every period and row; NULL year is a group."""
    if periods is not None:
        obs = obs.where(F.col("period").isin(*list(periods)))
    return obs.groupBy("series_id", "year").agg(
        F.sum("value").alias("yearly_sum"), F.count(F.lit(1)).alias("n_rows")
    )


def best_year(obs: DataFrame, periods: Iterable[str] | None = None) -> DataFrame:
    """Per series, the year whose sum is largest, and that sum.

    The winner is the maximum of the struct (yearly_sum, year): a NULL sum ranks
    below every number, equal sums go to the later year and a NULL year ranks
    below every year, so an all-NULL series gets its latest year and a NULL sum.
    Both steps are map-side-combined aggregates.
    """
    sums = yearly_sums(obs, periods)
    return (
        sums.groupBy("series_id")
        .agg(F.max(F.struct("yearly_sum", "year")).alias("best"))
        .select(
            "series_id",
            F.col("best.year").alias("best_year"),
            F.col("best.yearly_sum").alias("max_value"),
        )
    )


def range_stats(df: DataFrame, lo: int, hi: int, value: str = "value",
                prefix: str = "population", by: Iterable[str] = ()) -> DataFrame:
    """Mean and sample standard deviation (n - 1) of value over years in [lo, hi].

    Without grouping columns the result is exactly one row, NULLs when no value is kept.
    """
    kept = df.where(F.col("year").between(lo, hi))
    aggs = [
        F.avg(value).alias(f"mean_{prefix}"),
        F.stddev_samp(value).alias(f"stddev_{prefix}"),
    ]
    by = list(by)
    return kept.groupBy(*by).agg(*aggs) if by else kept.agg(*aggs)


def range_stats_by_group(df: DataFrame, lo: int, hi: int, by: str,
                         value: str = "value", prefix: str = "population") -> DataFrame:
    """Range statistics for every group of the input, including groups with no value in range."""
    in_range = F.col("year").between(lo, hi)
    v = F.when(in_range, F.col(value))
    return df.groupBy(by).agg(
        F.avg(v).alias(f"mean_{prefix}"), F.stddev_samp(v).alias(f"stddev_{prefix}")
    )


def combined_report(obs: DataFrame, indicator: DataFrame, series_id: str, period: str,
                    max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS,
                    indicator_rows: int | None = None) -> DataFrame:
    """Values of one series and period with the population of their year.

    Left join on year: every observation row appears, paired with each
    indicator row of its year, or once with a NULL Population.
    """
    left = series_rows(obs, series_id, period).select("series_id", "year", "period", "value")
    return population_join(left, indicator, max_broadcast_rows, indicator_rows)


def population_join(obs: DataFrame, indicator: DataFrame,
                    max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS,
                    indicator_rows: int | None = None) -> DataFrame:
    """Every observation row with the population of its year (left join on year)."""
    right = indicator.select(F.col("year").alias("pop_year"), F.col("value").alias("Population"))
    joined = joins.left_join_small(
        obs.select("series_id", "year", "period", "value"),
        right,
        left_key="year",
        right_key="pop_year",
        max_broadcast_rows=max_broadcast_rows,
        right_rows=indicator_rows,
    )
    return joined.select("series_id", "year", "period", "value", "Population")


def population_as_of(obs: DataFrame, indicator: DataFrame) -> DataFrame:
    """Every observation row with the newest population of its year or before, and that population's year.

    Of a year that occurs more than once the greatest value counts; no later
    year is ever used.  One ordered pass over the distinct years of both sides
    finds each year's population; rows then meet it by equality.
    """
    known = indicator.where("year IS NOT NULL AND value IS NOT NULL").groupBy("year").agg(F.max("value").alias("Population"))
    known = known.select("year", F.struct(F.col("year").alias("population_year"), "Population").alias("p"))
    asked = obs.where("year IS NOT NULL").select("year").distinct().withColumn("p", F.lit(None).cast(known.schema["p"].dataType))
    # A year that both sides have appears twice; the pass sees its population at both places.
    so_far = F.last("p", ignorenulls=True).over(Window.orderBy("year").rangeBetween(Window.unboundedPreceding, 0))
    found = known.unionByName(asked).select(F.col("year").alias("as_of"), so_far.alias("p")).where("p IS NOT NULL").distinct()
    joined = joins.left_join_small(obs.select("series_id", "year", "period", "value"), found, left_key="year", right_key="as_of")
    return joined.select("series_id", "year", "period", "value", "p.Population", "p.population_year")
