"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources.tables import shared_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def text_bytes(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the text as UTF-8 bytes (a null text as no bytes) and the named other columns."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, *others)


def map_texts(rows: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Apply make(doc_ids, texts) -> dict of columns to every Arrow batch of doc_id and text bytes.

    make() is called once in each task and returns the function for its batches,
    so a task builds its tables and caches once.
    """
    arrow_schema = _arrow_schema(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                out = work(batch.column("doc_id"), batch.column("text").to_pylist())
                columns = [_as_arrow(out[f.name], f.type) for f in arrow_schema]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def _arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _as_arrow(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, type=kind)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder below the cluster's shared one."""
    return f"{shared_folder(spark)}/statsync/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to the cluster's shared folder and read it back.

    What follows starts from the table, so a lost executor costs a task and
    not the steps before it.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each with as many underscores behind it as make it new to df."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
        taken.add(name.lower())
    return found
