"""Approximate nearest neighbours by cosine on robustly pruned graphs.

Vectors are dealt to shards of bounded size.  In a shard, greedy searches of the
graph built so far propose a vector's neighbours; pruning then keeps those
that no kept neighbour already covers, with some slack, so edges stay diverse.
A query is answered by a beam search in every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsync.llm import common

SHARD_ROWS = 4096
QUERY_BLOCK = 4096
DEGREE = 24
BUILD_BEAM = 48
QUERY_BEAM = 128
SLACK = 1.2


class Graph:
    """A search graph over unit vectors; unused places in links hold -1."""

    def __init__(self, points: np.ndarray, links: np.ndarray, entry: int):
        self.points, self.links, self.entry = points, links, entry

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows (-1 where none is left) and similarities of the beam that each query ends with, best first."""
        n = len(queries)
        rows = np.full((n, beam), -1)
        rows[:, 0] = self.entry
        near = np.full((n, beam), -np.inf, dtype=np.float32)
        near[:, 0] = queries @ self.points[self.entry]
        done = np.zeros((n, beam), dtype=bool)
        seen = np.zeros((n, len(self.points)), dtype=bool)
        seen[:, self.entry] = True
        active = np.arange(n)
        while len(active):
            open_near = np.where(done[active], -np.inf, near[active])
            best = open_near.argmax(axis=1)
            left = open_near[np.arange(len(active)), best] > -np.inf
            active, best = active[left], best[left]
            if not len(active):
                break
            done[active, best] = True
            found = self.links[rows[active, best]]
            fresh = (found >= 0) & ~seen[active[:, None], found]
            seen[active[:, None], np.where(fresh, found, rows[active, best][:, None])] = True
            score = np.einsum("nkd,nd->nk", self.points[found], queries[active])
            score = np.where(fresh, score, -np.inf)
            all_near = np.concatenate([near[active], score], axis=1)
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[active] = np.take_along_axis(all_near, order, axis=1)
            rows[active] = np.take_along_axis(np.concatenate([rows[active], found], axis=1), order, axis=1)
            moved = np.concatenate([done[active], np.zeros(found.shape, dtype=bool)], axis=1)
            done[active] = np.take_along_axis(moved, order, axis=1)
        rows[near == -np.inf] = -1
        return rows, near


def prune(points: np.ndarray, rows: np.ndarray, offered: np.ndarray, degree: int) -> np.ndarray:
    """Up to `degree` of the offered neighbours (-1: none) of each row.

    The nearest is kept; those that lie closer to it than to the row, by the factor SLACK, go; and so on.
    """
    places = points[offered]
    away = 2 - 2 * np.einsum("nkd,nd->nk", places, points[rows])
    away[(offered < 0) | (offered == rows[:, None])] = np.inf
    kept = np.full((len(rows), degree), -1)
    each = np.arange(len(rows))
    for k in range(degree):
        best = away.argmin(axis=1)
        some = away[each, best] < np.inf
        if not some.any():
            break
        kept[some, k] = offered[each, best][some]
        between = 2 - 2 * np.einsum("nkd,nd->nk", places, places[each, best])
        away[between * SLACK**2 <= away] = np.inf
        away[each, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> Graph:
    """Insert unit vectors into a graph in growing batches."""
    n = len(points)
    links = np.full((n, 2 * degree), -1)
    entry = int((points @ points.mean(axis=0)).argmax())
    graph = Graph(points, links, entry)
    order = np.random.default_rng(n).permutation(n)
    order = order[order != entry]
    at = 0
    while at < len(order):
        batch = order[at : at + min(512, at + 1)]
        at += len(batch)
        links[batch, :degree] = prune(points, batch, graph.search(points[batch], beam)[0], degree)
        _link_back(points, links, batch, degree)
    return graph


def _link_back(points: np.ndarray, links: np.ndarray, batch: np.ndarray, degree: int) -> None:
    """Add the links from a batch's neighbours to the batch; a full list is pruned."""
    ends = links[batch, :degree]
    sources, targets = np.repeat(batch, degree)[ends.ravel() >= 0], ends.ravel()[ends.ravel() >= 0]
    order = np.argsort(targets, kind="stable")
    sources = sources[order]
    targets, first, counts = np.unique(targets[order], return_index=True, return_counts=True)
    room = links.shape[1] - (links[targets] >= 0).sum(axis=1)
    for target, start, count, left in zip(targets, first, counts, room, strict=True):
        new = sources[start : start + count]
        if count <= left:
            links[target, np.flatnonzero(links[target] < 0)[:count]] = new
        else:
            offered = np.concatenate([links[target], new])[None, :]
            links[target] = -1
            links[target, :degree] = prune(points, np.array([target]), offered, degree)[0]


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id, vector and size of the vectors that take part: not null or zero, all components finite."""
    vector = F.col(vector_col).cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)
    named = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return named.where(F.col("id").isNotNull() & good).withColumn("size", F.size("vector"))


def index(vectors: DataFrame, top: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of usable vectors: its ids, distinct vectors and graph, as bytes.

    Equal vectors share a place in the graph.  A place keeps the top + 1
    smallest ids, all that an answer of `top` neighbours can need.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        every = np.stack(group["vector"].to_numpy())
        distinct, place = np.unique(every, axis=0, return_inverse=True)
        ids = group["id"].to_numpy()
        order = np.argsort(place, kind="stable")
        first = np.searchsorted(place[order], np.arange(len(distinct)))
        nth = np.arange(len(ids)) - first[place[order]]
        kept = nth <= top
        graph = build_graph(_units(distinct))
        row = {
            "size": int(group["size"].iloc[0]),
            "shard": int(group["shard"].iloc[0]),
            "vectors": distinct.tobytes(),
            "links": graph.links.astype(np.int32).tobytes(),
            "entry": graph.entry,
            "ids": ids[order][kept].tobytes(),
            "places": place[order][kept].astype(np.int64).tobytes(),
        }
        return pd.DataFrame([row])

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    schema = "size int, shard long, vectors binary, links binary, entry long, ids binary, places binary"
    return common.saved(dealt.groupBy("size", "shard").applyInPandas(build, schema), "vector-index")


def meetings(shards: DataFrame, packed: DataFrame) -> DataFrame:
    """Every block of queries beside every shard of its vector size, as rows of packed vectors.

    A shard is searched in a task of its own, however few bytes the shards hold.
    """
    n = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    asked = packed.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    return shards.repartition(n, "size", "shard").join(asked.repartition(n, "size", "shard"), ["size", "shard"])


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 5, beam: int = QUERY_BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The `top` nearest vectors found for each query by cosine: query_id, rank, vec_id, score.

    Both tables come from usable().  A query's own id is no answer; ties go to
    the smaller vec_id; vectors of different sizes are never compared.  Rows
    that repeat an id with the same vector count once.
    """
    shards = index(vectors, top, shard_rows)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        row = {
            "size": int(group["size"].iloc[0]),
            "queries": np.stack(group["vector"].to_numpy()).tobytes(),
            "query_ids": group["id"].to_numpy(np.int64).tobytes(),
        }
        return pd.DataFrame([row])

    packed = (
        queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("size", "block")
        .applyInPandas(gather, "size int, queries binary, query_ids binary")
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield _search_shard(row, top, beam)

    found = meetings(shards, packed).mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(row, top: int, beam: int) -> pd.DataFrame:
    """The best `top` answers of one shard to a block of queries, with exact scores."""
    points = np.frombuffer(row.vectors).reshape(-1, row.size)
    queries = np.frombuffer(row.queries).reshape(-1, row.size)
    query_ids = np.frombuffer(row.query_ids, np.int64)
    ids, places = np.frombuffer(row.ids, np.int64), np.frombuffer(row.places, np.int64)
    links = np.frombuffer(row.links, np.int32).reshape(len(points), -1)
    graph = Graph(_units(points), links, row.entry)
    first, last = np.searchsorted(places, np.arange(len(points))), np.searchsorted(places, np.arange(len(points)), "right")
    lengths = np.linalg.norm(points, axis=1)
    out = []
    for k in range(0, len(queries), 512):
        part = queries[k : k + 512]
        for query_id, query, found in zip(query_ids[k : k + 512], part, graph.search(_units(part), beam)[0], strict=True):
            found = found[found >= 0]
            score = points[found] @ query / (lengths[found] * np.linalg.norm(query))
            answers = [(-s, i) for s, p in zip(score, found, strict=True) for i in ids[first[p] : last[p]] if i != query_id]
            out += [(query_id, i, -s) for s, i in sorted(answers)[:top]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
