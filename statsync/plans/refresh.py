"""The whole daily run, from the sources to the reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.operators import indicator as I
from statsync.operators import mirror as M
from statsync.operators import reports as R
from statsync.plans import indicator, mirror
from statsync.plans.files import mirrored_files_load
from statsync.plans.observations import DEFAULT_HI, DEFAULT_LO, DEFAULT_PERIOD, DEFAULT_SERIES
from statsync.sources import storage, versioned
from statsync.sources.tables import API_RESPONSES, MIRROR_OBJECTS, new_work_dir, read_table

DEFAULT_COUNTRY_CODE = "VLT"


def daily_refresh(spark: SparkSession, root: str, work_dir: str | None = None, country_code: str = DEFAULT_COUNTRY_CODE,
                  now: datetime | None = None) -> DataFrame:
    """Update the mirror, save new population data, and report every series' best year with that year's population.

    All files that the mirror then holds count, also those whose last download
    failed and those of directories that the run leaves untouched.  Under
    work_dir lie the mirror's store, manifests and list of untouched
    directories, the population snapshot, invalid API answers (`quarantine`),
    the observations, and the three reports (`best_year`, `range_stats`,
    `combined_report`).  Without any valid API answer no snapshot is written,
    and the reports have no population.
    """
    work_dir = work_dir or new_work_dir(spark, "daily-refresh")
    now = now or datetime.now(timezone.utc)
    run_dir = storage.join(work_dir, "reports", now.strftime("%Y%m%d_%H%M%S_%f"))
    mirror.run_mirror(spark, mirror.load_inputs(spark, root), work_dir, now=now)

    responses = read_table(spark, root, API_RESPONSES)
    try:
        indicator.ingest_responses(responses, storage.join(work_dir, "population"), now)
    except indicator.NoValidResponseError:
        I.error_responses(responses).write.parquet(storage.join(run_dir, "quarantine"))
    latest = I.latest_values(I.population_rows(responses, extra=["requested_at"]))
    population = versioned.write_once(
        latest.where(F.col("country_code") == country_code).select("year", "value"), storage.join(run_dir, "population")
    )

    held = M.target_inventory(mirror.objects_after_runs(spark, read_table(spark, root, MIRROR_OBJECTS), work_dir))
    observations = mirrored_files_load(spark, root, storage.join(run_dir, "files"), only=held)
    best = R.best_year(observations)
    of_year = population.select(F.col("year").alias("best_year"), F.col("value").alias("Population"))
    R.range_stats(population, DEFAULT_LO, DEFAULT_HI).write.parquet(storage.join(run_dir, "range_stats"))
    combined = R.combined_report(observations, population, DEFAULT_SERIES, DEFAULT_PERIOD)
    combined.write.parquet(storage.join(run_dir, "combined_report"))
    report = best.join(of_year, "best_year", "left").select("series_id", "best_year", "max_value", "Population")
    return versioned.write_once(report, storage.join(run_dir, "best_year"))
