"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Vectors are scaled to integers and compared by exact inner products.  Blocks of
anchors are multiplied with shards of vectors modulo several small primes, in
single precision, where every sum stays exact; the remainders then give the
signed product back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsync.llm import common

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive's score.
WINDOW = (30, 90)

SHARD_ROWS = 32_768
ANCHOR_BLOCK = 1024
#: Anchors whose products with a shard are held at once.
ANCHOR_ROWS = 128

#: Odd primes below 512; eight of them tell all numbers of 64 bits apart, with room to spare.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
#: So many products of two remainders of at most 256 add up exactly in single precision.
SLICE = 256


def _remainder(x: np.ndarray, prime: int) -> np.ndarray:
    """x modulo a prime, around zero; x holds whole numbers below 2**24, in single precision.

    Rounding may leave a remainder just beyond half the prime, which `products` allows for.
    """
    return x - np.rint(x * np.float32(1 / prime)) * np.float32(prime)


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of two arrays of whole numbers, by remainders.

    No product exceeds the product of lengths.  As many primes are used as tell
    apart four times that range, so remainders slightly out of place still
    lead to the right number and not to one a whole range away.
    """
    reach = _longest(anchors) * _longest(vectors)
    used = next(k for k in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:k]) > 4 * reach or k == len(PRIMES))
    total = np.zeros((len(anchors), len(vectors)), dtype=np.int64)
    digits: list[np.ndarray] = []
    for k, prime in enumerate(PRIMES[:used]):
        left, right = (np.mod(x, prime).astype(np.float32) for x in (anchors, vectors))
        left, right = _remainder(left, prime), _remainder(right, prime)
        digit = np.zeros(total.shape, dtype=np.float32)
        for at in range(0, anchors.shape[1], SLICE):
            digit = _remainder(digit + _remainder(left[:, at : at + SLICE] @ right[:, at : at + SLICE].T, prime), prime)
        # The number is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...)).
        for known, before in zip(digits, PRIMES, strict=False):
            digit = _remainder(_remainder(digit - known, prime) * np.float32(pow(before, -1, prime)), prime)
        digits.append(digit)
        total += digit.astype(np.int64) * np.int64(_wrapped(math.prod(PRIMES[:k])))
    return total


def _wrapped(x: int) -> int:
    """x in 64 signed bits; sums that leave them come back once the last digit is added."""
    return (x + 2**63) % 2**64 - 2**63


def _longest(rows: np.ndarray) -> int:
    return math.ceil(math.sqrt(float((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0)))) + 1


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """id, label, vector (scaled to whole numbers) and size of the rows that take part.

    Rows with a null id, label or vector, or any null or non-finite component,
    do not.  Nor do vectors so long that a score of theirs could exceed 64 bits.
    """
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
                           F.col(vector_col).cast("array<double>").alias("given"))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    good = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("given", fine) & (F.size("vector") > 0)
    return named.where(good).where(length < 2.0**62).select("id", "label", "vector", F.size("vector").alias("size"))


def _packed(rows: DataFrame, part: Column, extra: str = "") -> DataFrame:
    """One row for each size and part: ids, labels and vectors in order of id, and any extra column, as arrays.

    Of rows that repeat an id, the first by label and vector counts.
    """
    columns = ["id", "label", "vector", *extra.split()]
    in_order = F.sort_array(F.collect_list(F.struct(*columns))).alias("rows")
    parts = rows.withColumn("part", part).groupBy("size", "part").agg(in_order)
    new = lambda row, k: F.coalesce(row["id"] != F.get("rows", k - 1)["id"], F.lit(True))
    once = parts.withColumn("rows", F.filter("rows", new))
    return once.select("size", "part", *[F.col(f"rows.{c}").alias(c) for c in columns])


def _search(anchors: DataFrame, shards: DataFrame, n_shards: int, find: Callable, schema: str, extra: str = "") -> DataFrame:
    """find(anchor block, shard) for every block of anchors and every shard, each pair in a row of its own.

    Shards are dealt to as many tasks, however few bytes they hold.
    """
    blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    packed = _packed(anchors, F.pmod(F.xxhash64("id"), F.lit(blocks)), extra)
    renamed = packed.select("size", *[F.col(c).alias(f"anchor_{c}") for c in packed.columns if c not in ("size", "part")])
    every_shard = renamed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield from find(row)

    sides = [side.repartition(n_shards, "size", "part") for side in (every_shard, shards)]
    return sides[0].join(sides[1], ["size", "part"]).mapInPandas(run, schema)


def _scores(row) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place in its block with its scores against the shard."""
    vectors, anchors = np.stack(row.vector), np.stack(row.anchor_vector)
    for at in range(0, len(anchors), ANCHOR_ROWS):
        yield from enumerate(products(anchors[at : at + ANCHOR_ROWS], vectors), start=at)


def _first(scores: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Places by falling score; equal scores keep their order, that of ids."""
    return places[np.argsort(-scores[places], kind="stable")]


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables come from usable().  An anchor's positives are its best other
    rows of the same label; each is paired with the best rows of other labels
    whose score lies in the window, in percent of the positive's.  Ties go to
    the smaller id.  Vectors of different sizes are never compared.
    """
    low, high = window
    n_shards = max(1, math.ceil(rows.count() / shard_rows))
    shards = common.saved(_packed(rows, F.pmod(F.xxhash64("id"), F.lit(n_shards))), "vector-shards")

    def find_positives(row) -> Iterator[pd.DataFrame]:
        found = []
        for k, scores in _scores(row):
            same = np.flatnonzero((row.label == row.anchor_label[k]) & (row.id != row.anchor_id[k]))
            found += [(row.anchor_id[k], row.id[p], scores[p]) for p in _first(scores, same)[:positives]]
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(row) -> Iterator[pd.DataFrame]:
        found = []
        for k, scores in _scores(row):
            bounds = [(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in row.anchor_positives[k]]
            lowest, highest = min(b[2] for b in bounds), max(b[3] for b in bounds)
            other = (row.label != row.anchor_label[k]) & (scores >= lowest) & (scores <= highest)
            best = _first(scores, np.flatnonzero(other))
            falling = -scores[best]
            for positive, score, least, most in bounds:
                start, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
                picked = best[start : min(end, start + negatives)]
                found += [(row.anchor_id[k], positive, row.id[n], score, scores[n]) for n in picked]
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    offered = _search(anchors, shards, n_shards, find_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    lists = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    ready = common.saved(anchors.join(lists, "id"), "anchors")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _search(ready, shards, n_shards, find_negatives, schema, "positives")
    nearest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
