"""How the vocabulary of each source differs from that of its language and of other sources.

Tasks fold whole documents into stripes: for each term of a language, the
number of documents that hold it and its occurrences by source.  Stripes are
handed on when a task holds many, merged by term, and compared with exact
integer arithmetic.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsync.llm import common

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

#: Counts that a task holds before it hands its stripes on; bounds its memory, but for one longer document.
MAX_COUNTS = 1 << 20
#: Terms that are compared together.
BLOCK_TERMS = 1 << 16
#: Counts in one matrix while terms are compared.
MATRIX_COUNTS = 1 << 20

#: Lower-cases ASCII letters and turns all other ASCII characters into spaces; other characters stay.
TO_TERMS = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))

_ENTRY = pa.struct([("source", pa.string()), ("n", pa.int64())])
_STRIPES = pa.schema(
    [("lang", pa.string()), ("term", pa.binary()), ("n_docs", pa.int64()), ("sources", pa.list_(_ENTRY))]
)


class Stripes:
    """Terms of the documents added so far: documents of each language that hold them, occurrences in each source."""

    def __init__(self):
        self.n_docs: dict[str, Counter] = defaultdict(Counter)
        self.occurrences: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
        self.added = 0

    def add(self, text: bytes, lang: str, source: str) -> None:
        terms = text.translate(TO_TERMS).split()
        once = set(terms)
        self.n_docs[lang].update(once)
        self.occurrences[lang][source].update(terms)
        self.added += len(once)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """One row for each term of a language; the empty term stands for a source's existence."""
        for lang, n_docs in self.n_docs.items():
            place = {term: k for k, term in enumerate(n_docs, start=1)}
            rows, names, counts = [], [], []
            for source, seen in self.occurrences[lang].items():
                rows.append(np.array([0, *map(place.__getitem__, seen)]))
                names.append(pa.array([source] * (len(seen) + 1)))
                counts.append(np.array([0, *seen.values()]))
            row = np.concatenate(rows)
            order = np.argsort(row, kind="stable")
            entries = pa.StructArray.from_arrays(
                [pa.concat_arrays(names), pa.array(np.concatenate(counts))], fields=list(_ENTRY)
            ).take(pa.array(order))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(place) + 1))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * (len(place) + 1)),
                    pa.array([b"", *n_docs], pa.binary()),
                    pa.array([0, *n_docs.values()], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
                ],
                schema=_STRIPES,
            )


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = Stripes()
    for batch in batches:
        for text, lang, source in zip(*[batch.column(k).to_pylist() for k in ("text", "lang", "source")], strict=True):
            held.add(text, lang, source)
            if held.added > MAX_COUNTS:
                yield from held.batches()
                held = Stripes()
    yield from held.batches()


def vocabulary(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """lang, term (UTF-8 bytes) and sources (source, n) of the terms that at least min_docs of a language's documents hold.

    The empty term of each language lists all its sources, those without terms too.
    """
    rows = common.text_bytes(docs, *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in ("lang", "source")])
    schema = "lang string, term binary, n_docs long, sources array<struct<source: string, n: long>>"
    stripes = rows.drop("doc_id").mapInArrow(_fold, schema)
    # A stripe's number of documents travels as one more entry, without a source.
    total = F.array(F.struct(F.lit(None).cast("string").alias("source"), F.col("n_docs").alias("n")))
    entries = F.inline(F.concat("sources", total))
    counts = stripes.repartition("lang", "term").select("lang", "term", entries).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    merged = counts.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("n_docs"),
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("sources"),
    )
    kept = merged.where((F.col("n_docs") >= min_docs) | (F.length("term") == 0))
    return common.saved(kept.select("lang", "term", "sources"), "vocabulary")


def scaled_share(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exactly, by long division in three steps of a thousand."""
    whole = np.asarray(total, dtype=np.int64) + terms
    share, rest = np.zeros(np.broadcast_shapes(counts.shape, whole.shape), dtype=np.int64), counts + 1
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digit
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


_FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.binary()), ("value", pa.int64())])


def _compare(block: pa.Table, totals: pa.Table) -> pa.Table:
    """Divergences that a block of a language's terms adds: by pair of sources, and by source and term."""
    if not block.num_rows or not totals.num_rows:
        return _FOUND.empty_table()
    lang, n_terms = totals["lang"][0].as_py(), totals["n_terms"][0].as_py()
    everything = totals["sources"].combine_chunks().flatten()
    names, sizes = everything.field("source"), everything.field("n").to_numpy()
    block = block.filter(pc.greater(pc.binary_length(block["term"]), 0)).combine_chunks()
    lists = block["sources"].combine_chunks()
    entries = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    column = pc.index_in(entries.field("source"), names).to_numpy(zero_copy_only=False)
    pairs = np.zeros((len(names), len(names)), dtype=np.int64)
    terms = []
    step = max(1, MATRIX_COUNTS // len(names))
    for at in range(0, len(lists), step):
        mine = slice(*np.searchsorted(row, [at, at + step]))
        counts = np.zeros((min(step, len(lists) - at), len(names)), dtype=np.int64)
        counts[row[mine] - at, column[mine]] = entries.field("n").to_numpy()[mine]
        p = scaled_share(counts, sizes, n_terms)
        for k in range(len(names)):
            pairs[k] += _divergence(p[:, k : k + 1], p).sum(axis=0)
        q = scaled_share(counts.sum(axis=1, keepdims=True), sizes.sum(), n_terms)
        term, source = np.nonzero((counts > 0) & (p > q))
        terms.append((term + at, source, _divergence(p[term, source], q[term, 0])))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    found = [(one, "pair", names.cast(pa.binary()).take(pa.array(other)), pairs[one, other])]
    found += [(source, "term", block["term"].take(pa.array(term)), value) for term, source, value in terms]
    return pa.concat_tables(
        pa.table([pa.array([lang] * len(value), pa.string()), names.take(pa.array(source)), pa.array([part] * len(value), pa.string()), item, pa.array(value)], schema=_FOUND)
        for source, part, item, value in found
    )


def divergences(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart: lang, source, part, item, value, rank.

    Part `pair` compares a source with every other of its language, over all
    kept terms; part `term` lists the top_terms terms that it uses most beyond
    the language's share.  A null text, lang or source counts as empty, a
    repeated row as one more document; other columns are not read.  A source
    without terms still takes part, and an empty table gives no rows.

    The pairs of a language, and the work on them, grow with the square of its sources.
    """
    terms = vocabulary(docs, min_docs)
    by_source = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = by_source.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
    n_terms = terms.groupBy("lang").agg(F.count_if(F.length("term") > 0).alias("n_terms"))
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    # Every block of a language's terms meets the sizes of the language's sources.
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    totals = sizes.join(n_terms, "lang").select(F.col("lang").alias("lang"), "sources", "n_terms", every_block)
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    found = dealt.groupBy("lang", "block").cogroup(totals.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, part string, item binary, value long"
    )
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = found.where("part = 'term'").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(best)).unionByName(top)
    return ranked.select("lang", "source", "part", F.col("item").cast("string").alias("item"), "value", "rank")
