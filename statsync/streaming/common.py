"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statsync.sources import storage


def source_path(uri: str) -> str:
    """A stream source path: a folder as it is, a single file as a glob matching only it.

    The file source watches folders; a glob lets it read one Parquet file too.
    """
    if storage.is_file(uri):
        head, _, base = uri.rpartition("/")
        return f"{head}/[{base[0]}]{base[1:]}"
    return uri


def parquet_stream(spark: SparkSession, uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) as a stream, with the schema of what is there now.

    max_files_per_trigger bounds each micro-batch, so a large backlog is taken in steps.
    """
    schema = spark.read.parquet(uri).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(uri))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def checkpoint(work_dir: str, name: str) -> str:
    """Checkpoint folder of one stream inside a work folder."""
    return storage.join(work_dir, "checkpoints", name)
