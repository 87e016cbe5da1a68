"""The corpus operators applied to the tables of a folder.

Each function takes (spark, tables_dir) and returns one row for each document,
piece or query vector, over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.llm import (
    boilerplate,
    common,
    divergence,
    language,
    packing,
    pieces,
    pii,
    quality,
    scoring,
    simhash,
    token_files,
    toxicity,
    vectors,
)
from statsync.sources.tables import read_table

DOCUMENTS = "documents"
QUERY_STEP = 50
NEIGHBOURS = 5


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, DOCUMENTS))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that learns from three quarters of them."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    found = language.predict(docs, language.fit(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    return pieces.encode(read_table(spark, tables_dir, DOCUMENTS))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    usable = vectors.usable(read_table(spark, tables_dir, "embeddings"))
    return vectors.nearest(usable, usable.where(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    return toxicity.predict(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in binary files of token ids, from the files themselves."""
    folder = common.new_folder(spark, "token-ids")
    files = token_files.write_token_files(read_table(spark, tables_dir, DOCUMENTS), folder)
    read = token_files.document_starts(files, token_files.read_token_files(spark, folder))
    return read.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    found = pii.find_personal_data(docs)
    base = [k.name for k in pii.BASE_KINDS]
    counts = {f"n_{k}": F.size(F.filter("spans", _of_kind(k))).cast("long") for k in base}
    base_spans = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *[c.alias(name) for name, c in counts.items()],
        F.sha2(pii.describe(base_spans), 256).alias("base_sha256"),
        pii.describe(F.col("spans")).alias("spans"),
    )


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, DOCUMENTS))
    code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return found.select("doc_id", code.alias("fingerprint"), "component_id")


def quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and the quality verdict of every document."""
    return quality.measure(read_table(spark, tables_dir, DOCUMENTS))


def without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return boilerplate.remove_shared_lines(read_table(spark, tables_dir, DOCUMENTS))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the vocabulary of each source apart from the others of its language."""
    return divergence.divergences(read_table(spark, tables_dir, DOCUMENTS))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by a model that learns from nine tenths of them."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = scoring.fit(docs.where(~held_out))
    return scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
