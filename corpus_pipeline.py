"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage
before it kept, and returns the documents it leaves; the last one returns
packed pieces of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statsync.llm import boilerplate, common, packing, pii, quality, simhash
from statsync.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs.select(common.DOCUMENT_COLUMNS))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return boilerplate.remove_shared_lines(docs).select(common.DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs).select(common.DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask_personal_data(docs).select(common.DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage starts from the table the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = common.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
