"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.llm import common


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """node and root, the smallest node reachable, for every node that a link (a, b) names.

    Each round hangs every node's neighbours on the smallest node among them,
    first for larger neighbours and then for the others, which at least
    halves long chains.  A node's minimum is an aggregate that Spark combines
    before it shuffles, so a node with very many links gathers nowhere.
    """
    edges = common.saved(_smaller_last(links.select("a", "b")), "links")
    state = _state(edges)
    for _ in range(max_rounds):
        edges = common.saved(_small_star(_large_star(edges)), "links")
        now = _state(edges)
        if now == state:
            return _with_roots(edges)
        state = now
    raise RuntimeError(f"components are still changing after {max_rounds} rounds")


def _smaller_last(pairs: DataFrame) -> DataFrame:
    """Each link once, the larger node first."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links: equal sets give equal values."""
    row = edges.agg(
        F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _smaller_last(hung.unionByName(least.select("a", F.col("least").alias("b"))))


def _with_roots(edges: DataFrame) -> DataFrame:
    """All links now lead from a node to its component's smallest node."""
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
