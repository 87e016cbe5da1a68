"""Indicator API responses: request URLs, envelope checks, flattening, quarantine, upsert.

A good response body is a JSON array [metadata, records]; each record has
date (year text), value (integer or null) and country {id, value}.  Bodies are
checked and flattened with the JVM's JSON functions, one response per row,
so a malformed answer only affects itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.functions.jsonenv import bigint_at, elements, members, parsed, text_at
from statsync.functions.text import lenient_int

DEFAULT_BASE = "https://api.example.org/v2"

#: An answer that names more pages, or a range of more years, is taken for a mistake.
MAX_PAGES = 1_000_000
MAX_YEARS = 10_000


def request_url(base: str = DEFAULT_BASE) -> F.Column:
    """The request URL from country_code, indicator, date_range and page, inserted as stored.

    Any NULL part gives NULL.
    """
    return F.concat(
        F.lit(base), F.lit("/country/"), F.col("country_code"),
        F.lit("/indicator/"), F.col("indicator"),
        F.lit("?format=json&date="), F.col("date_range"),
        F.lit("&page="), F.col("page").cast("string"),
    )


def request_urls(requests: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Request URL of every stored request."""
    return requests.select("response_id", request_url(base).alias("url"))


def with_envelope(responses: DataFrame) -> DataFrame:
    """Adds doc, the parsed body, and records, the array of a well-formed envelope or NULL."""
    two = F.size(elements("doc")) == 2
    return responses.withColumn("doc", parsed("body")).withColumn("records", F.when(two, elements("doc", "$[1]")))


def with_validity(responses: DataFrame) -> DataFrame:
    """Adds doc, records, valid (status 200 and a good envelope) and the first reason a response is invalid."""
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))
    reason = (
        F.when(~status_ok, F.lit("http_status"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("records").isNotNull(), F.lit(None).cast("string"))
        .when(F.map_contains_key(members("doc", "$[0]"), "message"), F.lit("api_message"))
        .otherwise(F.lit("bad_envelope"))
    )
    return with_envelope(responses).withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def flatten_records(responses_with_records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per JSON object in the records array, with country, date text and value."""
    exploded = responses_with_records.select(*keep, F.explode("records").alias("rec"))
    return exploded.where(members("rec").isNotNull()).select(
        *keep,
        text_at("rec", "$.country.value").alias("country"),
        text_at("rec", "$.date").alias("year"),
        bigint_at("rec", "$.value").alias("value"),
    )


def flatten_envelopes(responses: DataFrame) -> DataFrame:
    """Records of every well-formed envelope, whatever the status."""
    env = with_envelope(responses).where(F.col("records").isNotNull())
    return flatten_records(env, ["response_id"]).select("response_id", "country", "year", "value")


def error_responses(responses: DataFrame) -> DataFrame:
    """Invalid responses with the first matching reason."""
    return (
        with_validity(responses)
        .where(~F.col("valid"))
        .select("response_id", "country_code", "status", "reason")
    )


def population_rows(responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows of valid responses: response_id, country_code, country, year (int or NULL), value."""
    keep = ["response_id", "country_code"] + list(extra or [])
    valid = with_validity(responses).where(F.col("valid"))
    flat = flatten_records(valid, keep)
    return flat.withColumn("year", lenient_int(F.col("year"), trimmed=True))


def checked_first_pages(answers: DataFrame) -> DataFrame:
    """First pages with validity and pages, the number of pages they name (1 if none).

    One that names more than MAX_PAGES is invalid, with the reason page_count.
    """
    pages = F.coalesce(bigint_at("doc", "$[0].pages"), F.lit(1))
    checked = with_validity(answers).withColumn("pages", pages)
    reason = F.when(F.col("valid") & (F.col("pages") > MAX_PAGES), F.lit("page_count")).otherwise(F.col("reason"))
    return checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def further_pages(checked: DataFrame) -> DataFrame:
    """Requests for the pages after the first, as many as each valid first page names."""
    more = checked.where("valid AND pages > 1")
    pages = F.explode(F.sequence(F.lit(2), F.col("pages").cast("int"))).alias("page")
    return more.select("country_code", "indicator", "date_range", pages)


def latest_values(rows: DataFrame) -> DataFrame:
    """Newest value per (country_code, year): latest requested_at, a tie to the greater response_id.

    Rows need requested_at.  Within one response the greater value counts.
    """
    best = F.max(F.struct("requested_at", "response_id", "value", "country")).alias("best")
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("country_code", "year")
        .agg(best)
        .select("country_code", "year", F.col("best.country").alias("country"),
                F.col("best.value").alias("value"), F.col("best.response_id").alias("response_id"),
                F.col("best.requested_at").alias("requested_at"))
    )


def backlog(responses: DataFrame) -> DataFrame:
    """Years asked for in any request whose newest answer holds no population.

    state is missing without an answer and unpublished when the newest one has no number.
    A range of more than MAX_YEARS years asks for none.
    """
    span = F.split("date_range", ":")
    years = F.when(F.col("date_range").rlike("^[0-9]+:[0-9]+$"), span)
    lo, hi = years[0].try_cast("int"), years[1].try_cast("int")
    sensible = (lo <= hi) & (hi.cast("bigint") - lo < MAX_YEARS)
    ranges = responses.groupBy("country_code", "date_range").agg(F.max("requested_at").alias("at"))
    asked = (
        ranges.select("country_code", "at", F.explode(F.when(sensible, F.sequence(lo, hi))).alias("year"))
        .groupBy("country_code", "year")
        .agg(F.max("at").alias("last_requested_at"))
    )
    known = latest_values(population_rows(responses, extra=["requested_at"]))
    known = known.select("country_code", "year", "value", F.lit(True).alias("answered"))
    state = F.when(F.col("answered"), "unpublished").otherwise("missing").alias("state")
    return asked.join(known, ["country_code", "year"], "left").where("value IS NULL").select(
        "country_code", "year", state, "last_requested_at"
    )


def merge_latest_values(current: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Merge a batch of population rows into the newest-value table."""
    cols = ["country_code", "year", "country", "value", "response_id", "requested_at"]
    return latest_values(current.select(*cols).unionByName(incoming_rows.select(*cols)))
