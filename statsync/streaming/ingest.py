"""Streaming indicator ingest: flatten responses as they are stored, quarantining bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statsync.operators import indicator as I
from statsync.plans.indicator import INDICATOR_INGEST_SQL, INGEST_COLUMNS, INGEST_SCHEMA
from statsync.sources import storage, versioned
from statsync.sources.tables import API_RESPONSES, new_work_dir, table_path
from statsync.streaming.common import checkpoint, parquet_stream, run_until_caught_up

QUARANTINE_SCHEMA = "response_id bigint, country_code string, status int, reason string"


def start_ingest(spark: SparkSession, source_uri: str, out_root: str, checkpoint_uri: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Each micro-batch writes its rows and its quarantine once, keyed by batch id."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = I.with_validity(batch).drop("doc", "records").persist()
        try:
            rows = I.population_rows(checked.drop("valid", "reason"))
            versioned.commit_batch(rows.select(*INGEST_COLUMNS), storage.join(out_root, "rows"), batch_id)
            bad = checked.where("not valid").select("response_id", "country_code", "status", "reason")
            versioned.commit_batch(bad, storage.join(out_root, "quarantine"), batch_id)
        finally:
            checked.unpersist()

    writer = parquet_stream(spark, source_uri, max_files_per_trigger).writeStream.foreachBatch(ingest).option(
        "checkpointLocation", checkpoint_uri
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def indicator_ingest_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Population rows of every valid response, as appended by the stream."""
    work_dir = work_dir or new_work_dir(spark, "indicator-stream")
    out_root = storage.join(work_dir, "out")
    q = start_ingest(spark, table_path(root, API_RESPONSES), out_root, checkpoint(work_dir, "ingest"))
    run_until_caught_up(q)
    return versioned.read_batches(spark, storage.join(out_root, "rows"), INGEST_SCHEMA)


def quarantined_responses(spark: SparkSession, out_root: str) -> DataFrame:
    """Invalid responses the stream has set aside, with their reasons."""
    return versioned.read_batches(spark, storage.join(out_root, "quarantine"), QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- expected results as DuckDB SQL

INDICATOR_INGEST_STREAM_SQL = INDICATOR_INGEST_SQL
