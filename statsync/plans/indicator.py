"""Jobs over stored indicator API responses (api_responses)."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import lenient_int
from statsync.operators import indicator as I
from statsync.sources import fetch, parts
from statsync.sources import snapshots as S
from statsync.sources import storage, versioned
from statsync.sources.tables import API_RESPONSES, new_work_dir, read_table

INGEST_COLUMNS = ["response_id", "country_code", "country", "year", "value"]


class NoValidResponseError(RuntimeError):
    """Raised when an ingest has no valid response, before anything is written."""


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_RESPONSES)


def request_urls(spark: SparkSession, root: str, base: str = I.DEFAULT_BASE) -> DataFrame:
    """The request URL of every stored request."""
    return I.request_urls(_responses(spark, root), base)


REQUEST_KEYS = ("country_code", "indicator", "date_range", "page")


def fetch_responses(requests: DataFrame, out_uri: str, transport=None, base: str = I.DEFAULT_BASE,
                    contact: str | None = None) -> DataFrame:
    """Request every (country_code, indicator, date_range, page) row from the API, once.

    The answers are written to out_uri in the shape of stored responses, so
    they can be flattened and ingested like them; url and error are added.
    response_id is a hash of the request and its time.
    """
    urls = requests.select(
        *[F.col(k).cast("string").alias(k) for k in REQUEST_KEYS], I.request_url(base).alias("url")
    ).where(F.col("url").isNotNull())
    answers = versioned.write_once(fetch.fetch(urls, transport, contact, keys=REQUEST_KEYS), out_uri)
    return answers.select(
        F.xxhash64(*REQUEST_KEYS, "fetched_at").alias("response_id"),
        "country_code", "indicator", "date_range", F.col("page").cast("int").alias("page"),
        F.col("fetched_at").alias("requested_at"), "status",
        F.col("content").cast("string").alias("body"), "url", "error",
    )


def fetch_indicator(spark: SparkSession, root: str, transport=None, out_root: str | None = None,
                    contact: str | None = None) -> DataFrame:
    """Population rows (url, country, year, value) of every range ever asked for, requested anew from the API.

    All first pages are requested, then the further pages that they name.
    Requests without a valid answer are written to `<out_root>/failed` with url
    and reason and affect no others, but it is an error if all fail.
    """
    out_root = out_root or new_work_dir(spark, "indicator-fetch")
    wanted = _responses(spark, root).select("country_code", "indicator", "date_range").distinct()
    first = fetch_responses(wanted.withColumn("page", F.lit(1)), storage.join(out_root, "first-pages"), transport,
                            contact=contact)
    first = I.checked_first_pages(first)
    more = fetch_responses(I.further_pages(first), storage.join(out_root, "further-pages"), transport, contact=contact)
    answers = first.drop("pages").unionByName(I.with_validity(more))
    if answers.where("valid").isEmpty():
        raise NoValidResponseError("no request of the indicator API succeeded")
    failed = answers.where("NOT valid").select("url", F.coalesce("error", "reason").alias("reason"))
    failed.write.parquet(storage.join(out_root, "failed"))
    rows = I.flatten_records(answers.where("valid"), ["url"])
    return rows.withColumn("year", lenient_int(F.col("year"), trimmed=True)).select("url", "country", "year", "value")


def api_envelope_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Records of every [metadata, records] body, whatever the status."""
    return I.flatten_envelopes(_responses(spark, root))


def api_error_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that cannot be flattened, with the first reason."""
    return I.error_responses(_responses(spark, root))


def ingest_responses(responses: DataFrame, out_root: str, ts: datetime) -> dict[str, str]:
    """Quarantine invalid responses and save the valid ones' rows as a new snapshot.

    Fails before writing anything when no response is valid.  Returns the
    folders written (the snapshot and the quarantine table) and the number of
    rows saved, observed while writing rather than counted by another job.
    """
    snapshots_root = storage.join(out_root, "snapshots")
    stamp = S.snapshot_stamp(ts)
    if storage.exists(storage.join(snapshots_root, f"{S.STAMP_PREFIX}{stamp}")):
        raise FileExistsError(f"snapshot {stamp} already exists under {snapshots_root}")
    checked = I.with_validity(responses)
    if checked.where("valid").isEmpty():
        raise NoValidResponseError("no valid indicator response; nothing written")
    written = Observation("indicator_ingest")
    rows = I.population_rows(responses).select(*INGEST_COLUMNS).observe(
        written, F.count(F.lit(1)).alias("n_rows")
    )
    quarantine_dir = storage.join(out_root, "quarantine", f"run={stamp}-{uuid.uuid4().hex[:8]}")
    I.error_responses(responses).write.parquet(quarantine_dir)
    snapshot_dir = S.write_snapshot(rows, snapshots_root, ts)
    return {"snapshot": snapshot_dir, "quarantine": quarantine_dir, "n_rows": written.get["n_rows"]}


INGEST_SCHEMA = "response_id bigint, country_code string, country string, year int, value bigint"


def indicator_ingest(spark: SparkSession, root: str, out_root: str | None = None,
                     ts: datetime | None = None) -> DataFrame:
    """Flatten valid responses into population rows, saved as a new stamped snapshot."""
    out_root = out_root or new_work_dir(spark, "indicator-ingest")
    written = ingest_responses(_responses(spark, root), out_root, ts or datetime.now(timezone.utc))
    return spark.read.schema(INGEST_SCHEMA).json(written["snapshot"])


LATEST_SCHEMA = (
    "country_code string, year int, country string, value bigint, response_id bigint, "
    "requested_at timestamp"
)


def merge_responses(spark: SparkSession, table_root: str, responses: DataFrame) -> DataFrame:
    """Merge a batch of responses into the newest-value table; only years that they name are rewritten."""
    rows = I.latest_values(I.population_rows(responses, extra=["requested_at"]))
    return parts.merge(spark, table_root, LATEST_SCHEMA, rows, I.merge_latest_values)


def indicator_latest_values(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Newest known population per country code and year."""
    table_root = table_root or new_work_dir(spark, "indicator-latest")
    merged = merge_responses(spark, table_root, _responses(spark, root))
    return merged.select("country_code", "year", "country", "value", "response_id")


def indicator_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Requested years whose population is still unknown."""
    return I.backlog(_responses(spark, root))


# ---------------------------------------------------------------- expected results as DuckDB SQL

REQUEST_URLS_SQL = r"""
SELECT response_id,
       'https://api.example.org/v2/country/' || country_code || '/indicator/' || indicator
       || '?format=json&date=' || date_range || '&page=' || CAST(page AS VARCHAR) AS url
FROM api_responses
"""

ENVELOPE_OK_SQL = r"""(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
  AND json_array_length(body) = 2 AND json_type(json_extract(body, '$[1]')) = 'ARRAY')"""

RECORD_FIELDS_SQL = r"""
  json_extract_string(rec, '$.country.value') AS country,
  json_extract_string(rec, '$.date') AS year,
  CASE WHEN json_type(rec, '$.value') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(rec, '$.value') AS BIGINT) END AS value
"""

API_ENVELOPE_FLATTEN_SQL = f"""
SELECT response_id, country, year, value FROM (
  SELECT response_id, rec, {RECORD_FIELDS_SQL}
  FROM (SELECT response_id, unnest(json_extract(body, '$[1][*]')) AS rec
        FROM api_responses WHERE {ENVELOPE_OK_SQL}))
WHERE json_type(rec) = 'OBJECT'
"""

API_ERROR_RESPONSES_SQL = f"""
SELECT response_id, country_code, status, reason FROM (
  SELECT response_id, country_code, status,
    CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
         WHEN {ENVELOPE_OK_SQL} THEN NULL
         WHEN json_type(body) = 'ARRAY' AND json_type(json_extract(body, '$[0]')) = 'OBJECT'
              AND json_exists(json_extract(body, '$[0]'), '$.message') THEN 'api_message'
         ELSE 'bad_envelope' END AS reason
  FROM api_responses)
WHERE reason IS NOT NULL
"""

INDICATOR_ROWS_SQL = f"""
SELECT response_id, country_code, requested_at, country,
       CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, value
FROM (
  SELECT response_id, country_code, requested_at, rec, {RECORD_FIELDS_SQL}
  FROM (SELECT response_id, country_code, requested_at, unnest(json_extract(body, '$[1][*]')) AS rec
        FROM api_responses WHERE status = 200 AND {ENVELOPE_OK_SQL}))
WHERE json_type(rec) = 'OBJECT'
"""

INDICATOR_INGEST_SQL = f"""
SELECT response_id, country_code, country, year, value FROM ({INDICATOR_ROWS_SQL})
"""

INDICATOR_LATEST_VALUES_SQL = f"""
SELECT country_code, year, country, value, response_id FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, year
      ORDER BY requested_at DESC, response_id DESC, value DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM ({INDICATOR_ROWS_SQL}) WHERE year IS NOT NULL)
WHERE rn = 1
"""
