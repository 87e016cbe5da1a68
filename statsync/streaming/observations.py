"""Streaming observation loads: clean and append, and keep the current table merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statsync.operators import observations as O
from statsync.plans.observations import CLEANED_OBSERVATIONS_SQL as _CLEANED
from statsync.plans.observations import CURRENT_SCHEMA, UPSERT_COLUMNS, merge_into_current
from statsync.sources import parts, storage
from statsync.sources.tables import OBSERVATIONS, new_work_dir, table_path
from statsync.streaming.common import checkpoint, parquet_stream, run_until_caught_up

STREAM_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "load_id", "loaded_at"]


def start_clean_append(spark: SparkSession, source_uri: str, sink_uri: str, checkpoint_uri: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Clean observation rows as they arrive and append them to a Parquet table.

    The file sink commits each micro-batch exactly once against the checkpoint.
    """
    cleaned = O.clean(parquet_stream(spark, source_uri, max_files_per_trigger)).select(*STREAM_COLUMNS)
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", sink_uri)
        .option("checkpointLocation", checkpoint_uri)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def observations_stream_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned rows appended by the stream, read back from the sink."""
    work_dir = work_dir or new_work_dir(spark, "observations-stream")
    sink = storage.join(work_dir, "observations")
    q = start_clean_append(spark, table_path(root, OBSERVATIONS), sink, checkpoint(work_dir, "load"))
    run_until_caught_up(q)
    return spark.read.parquet(sink).select(*STREAM_COLUMNS)


def start_upsert(spark: SparkSession, source_uri: str, table_root: str, checkpoint_uri: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Merge every micro-batch into the current table (newest load per key wins).

    The merge is idempotent, so a batch replayed after a restart changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, table_root, O.clean(batch))

    writer = parquet_stream(spark, source_uri, max_files_per_trigger).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_uri
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def observations_upsert_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The current observations table after the stream has merged every load."""
    work_dir = work_dir or new_work_dir(spark, "observations-upsert-stream")
    table_root = storage.join(work_dir, "current")
    q = start_upsert(spark, table_path(root, OBSERVATIONS), table_root, checkpoint(work_dir, "upsert"))
    run_until_caught_up(q)
    return parts.read(spark, table_root, CURRENT_SCHEMA).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- expected results as DuckDB SQL



OBSERVATIONS_STREAM_LOAD_SQL = f"""
SELECT series_id, year, period, value, footnote_codes, load_id, loaded_at FROM ({_CLEANED})
"""
