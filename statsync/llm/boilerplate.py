"""Removal of lines that many sites share.

A line's spread is its number of distinct sites.  HyperLogLog sketches, merged
by Spark's partial aggregation, estimate it for every line; lines whose
estimate lies near the threshold are counted exactly.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.llm import common

MIN_SITES = 10
#: Long lines are no chance matches, so fewer sites tell; one site may hold many of their copies.
PASSAGE_SITES = 6
PASSAGE_CHARS = 150
#: Relative standard error of the sketches; 64 small registers for each line.
SKETCH_ERROR = 0.14
#: Estimates within so many standard errors of the threshold are counted exactly.
NEAR = 4


def _line_hash(line):
    return F.xxhash64(line)


def line_table(docs: DataFrame) -> DataFrame:
    """doc_id, site, line hash and whether it is a long passage, of every line that holds a word, once for each document."""
    lines = F.array_distinct(F.split(F.coalesce("text", F.lit("")), "\n"))
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(F.coalesce("source", F.lit(""))).alias("site"),
            F.explode(lines).alias("line"),
        )
        .where(F.col("line").rlike(r"[^ \t-\r]"))
        .select("doc_id", "site", _line_hash(F.col("line")).alias("line"), (F.length("line") >= PASSAGE_CHARS).alias("passage"))
    )


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on at least min_sites distinct sites, passages on PASSAGE_SITES if that is less, with the smallest doc_id that holds each."""
    spread = lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
        F.min("doc_id").alias("keeper"),
        F.min("site").alias("low"),
        F.max("site").alias("high"),
        F.max("passage").alias("passage"),
    )
    # A line of one site needs no count, however rough its sketch.
    spread = spread.where("low < high").drop("low", "high")
    margin = NEAR * SKETCH_ERROR
    needed = F.when(F.col("passage"), min(min_sites, PASSAGE_SITES)).otherwise(min_sites)
    spread = spread.withColumn("needed", needed)
    lowest, highest = F.col("needed") * (1 - margin), F.col("needed") * (1 + margin)
    near = spread.where(F.col("sites").between(lowest, highest))
    # Lines are first reduced to one row for each site, so a very common line is no large group here.
    counted = (
        lines.groupBy("line", "site")
        .agg(F.min("doc_id").alias("keeper"))
        .join(near.select("line", "needed"), "line")
        .groupBy("line", "needed")
        .agg(F.count("*").alias("sites"), F.min("keeper").alias("keeper"))
        .where(F.col("sites") >= F.col("needed"))
    )
    return spread.where(F.col("sites") > highest).select("line", "keeper").unionByName(counted.select("line", "keeper"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """docs with lines of min_sites or more sites, and passages of PASSAGE_SITES, taken out of every document but one.

    The document with the smallest doc_id keeps such a line, so no text leaves
    the corpus.  All rows and columns stay; n_chars, if present, follows the
    text; the column n_removed_lines is added or replaced.  A null text stays
    null; a null source counts as one site; rows with a null doc_id are
    counted but not changed; rows that share a doc_id are one document.
    """
    lines = common.saved(line_table(docs), "lines")
    shared = common.saved(shared_lines(lines, min_sites), "shared-lines")
    docs = docs.drop("n_removed_lines")
    doc, gone, rest = common.unused_names(docs, "_doc", "_lines", "_left")
    removals = (
        lines.join(shared, "line")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias(doc))
        .agg(F.collect_set("line").alias(gone))
    )
    hit = F.col(gone).isNotNull() & F.col("text").isNotNull()
    parts = F.split("text", "\n")
    left = F.filter(parts, lambda x: ~F.array_contains(F.col(gone), _line_hash(x)))
    out = docs.join(removals, F.col("doc_id") == F.col(doc), "left")
    out = out.withColumn(rest, F.when(hit, left)).withColumns(
        {
            "n_removed_lines": F.when(hit, F.size(parts) - F.size(rest)).otherwise(0).cast("long"),
            "text": F.when(hit, F.array_join(rest, "\n")).otherwise(F.col("text")),
        }
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return out.drop(doc, gone, rest)
