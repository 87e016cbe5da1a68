"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint's bit is the majority of that bit over the hashes of the text's
word shingles.  Fingerprints within a few bits of each other are found with
vantage-point trees: points are split by their Hamming distance to a chosen
point, and the triangle inequality tells which points of one side can have
neighbours on the other.  The upper levels of the tree deal the fingerprints to
shards, with the points near a boundary sent along to the shards they may
have neighbours in; a task searches its shard with the levels below.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.llm import common
from statsync.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints that a shard should hold.
SHARD_ROWS = 40_000
#: Fingerprints sampled to balance the shards: these, and some more for each shard, so that every shard can be cut.
SAMPLE_ROWS = 20_000
SAMPLE_PER_SHARD = 64
LEAF_ROWS = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):  # a very long text is counted piece by piece
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row; a null text counts as empty."""

    def make():
        def work(doc_ids, texts):
            codes = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return {"doc_id": doc_ids, "code": codes.view(np.int64)}

        return work

    return common.map_texts(common.text_bytes(docs), make, "doc_id long, code long")


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the largest distance of its inner half; None if no point splits well."""
    for k in (0, len(points) // 3, 2 * len(points) // 3):
        distance = np.bitwise_count(points ^ points[k])
        edge = int(np.median(distance))
        inner = np.count_nonzero(distance <= edge)
        if inner == len(points):
            edge -= 1
            inner = np.count_nonzero(distance <= edge)
        if min(inner, len(points) - inner) * 16 >= len(points):
            return points[k], edge
    return None


def _sides(codes: np.ndarray, home: np.ndarray, vantage, edge: int, bits: int) -> Iterator[tuple]:
    """Rows that go to the inner and to the outer side, and which of them have their home there.

    A guest may have neighbours on both sides.  A point at home on the inner
    side is also a guest on the outer one if a neighbour there is possible;
    the other direction would find the same pairs again.
    """
    distance = np.bitwise_count(codes ^ vantage).astype(np.int64)
    inner = distance <= edge
    yield np.flatnonzero(np.where(home, inner, distance <= edge + bits)), home & inner
    yield np.flatnonzero(np.where(home, ~inner | (distance > edge - bits), distance > edge - bits)), home & ~inner


class _Forest:
    """Groups of linked rows, joined pair by pair."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, k: int) -> int:
        while self.up[k] != k:
            self.up[k] = k = self.up[self.up[k]]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.up[max(a, b)] = min(a, b)


def link_neighbours(codes: np.ndarray, home: np.ndarray, bits: int) -> np.ndarray:
    """For each row the first row of its group, linking rows at most `bits` apart if one is at home."""
    forest = _Forest(len(codes))
    work = [(np.arange(len(codes)), home)]
    while work:
        rows, at_home = work.pop()
        here = rows[at_home]
        if not len(here):
            continue
        cut = _split(codes[here]) if len(here) > LEAF_ROWS else None
        if cut is None:
            _link_all(forest, codes, rows, here, bits)
            continue
        for side, home_there in _sides(codes[rows], at_home, *cut, bits):
            work.append((rows[side], home_there[side]))
    return np.array([forest.root(k) for k in range(len(codes))])


def _link_all(forest: _Forest, codes: np.ndarray, rows: np.ndarray, here: np.ndarray, bits: int) -> None:
    """Compare rows with the points at home, in blocks of bounded size."""
    block = max(1, (1 << 22) // len(here))
    for k in range(0, len(rows), block):
        part = rows[k : k + block]
        near = np.bitwise_count(codes[part][:, None] ^ codes[here][None, :]) <= bits
        near &= part[:, None] != here[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        _, first = np.unique(a, return_index=True)
        anchor = np.zeros(len(part), dtype=np.int64)
        anchor[a[first]] = b[first]
        # A row joins its first neighbour, and that neighbour the row's others.
        links = np.unique(anchor[a] * len(here) + b)
        for x, y in zip(part[a[first]].tolist(), here[b[first]].tolist(), strict=True):
            forest.join(x, y)
        for x, y in zip(here[links // len(here)].tolist(), here[links % len(here)].tolist(), strict=True):
            forest.join(x, y)


def _shard_cuts(sample: np.ndarray, levels: int) -> dict[int, tuple]:
    """The upper tree: a vantage point and edge for each inner node, numbered like a heap from 1."""
    cuts, parts = {}, {1: sample}
    for node in range(1, 1 << levels):
        points = parts.pop(node, sample[:0])
        cut = _split(points) if len(points) > 16 else None
        if cut is None:
            continue
        cuts[node] = cut
        inner = np.bitwise_count(points ^ cut[0]) <= cut[1]
        parts[2 * node], parts[2 * node + 1] = points[inner], points[~inner]
    return cuts


def _deal(codes: np.ndarray, cuts: dict[int, tuple], bits: int) -> Iterator[tuple]:
    """(shard, rows, at home) for every shard that some of the codes go to."""
    work = [(1, np.arange(len(codes)), np.ones(len(codes), dtype=bool))]
    while work:
        node, rows, home = work.pop()
        if node not in cuts:
            yield node, rows, home
            continue
        for k, (side, home_there) in enumerate(_sides(codes[rows], home, *cuts[node], bits)):
            if len(side):
                work.append((2 * node + k, rows[side], home_there[side]))


def _sample(codes: DataFrame, n: int, rows: int) -> np.ndarray:
    """About `rows` of n distinct codes, chosen by a hash in the tasks that read them."""
    below = min((1 << 63) - 1, int((rows / n - 0.5) * (1 << 64)))
    found = codes.where(F.xxhash64("code") <= below).orderBy("code").toPandas()["code"]
    return found.to_numpy(np.int64).view(np.uint64)


def near_links(codes: DataFrame, bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that join all of the distinct codes lying at most `bits` apart into their groups.

    Each shard returns one link for each code that has a neighbour there, not all pairs.
    """
    n = codes.count()
    levels = max(0, math.ceil(math.log2(max(1, n / shard_rows))))
    cuts = _shard_cuts(_sample(codes, n, SAMPLE_ROWS + (SAMPLE_PER_SHARD << levels)), levels) if levels else {}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame["code"].to_numpy(np.int64).view(np.uint64)
            for shard, rows, home in _deal(own, cuts, bits):
                yield pd.DataFrame({"shard": shard, "code": own[rows].view(np.int64), "home": home})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["code"].to_numpy(np.int64).copy()
        first = link_neighbours(own.view(np.uint64), shard["home"].to_numpy(bool), bits)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[first[linked]]})

    dealt = codes.mapInPandas(deal, "shard long, code long, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """doc_id, code and component_id, the smallest doc_id reachable over near fingerprints.

    One row for each row of docs.  Texts without words (null, empty, blank)
    have fingerprint zero and link like any other.  Rows with a null doc_id
    get a component but never name one, unless it has no other rows.
    """
    marked = common.saved(fingerprints(docs, shingle_words), "fingerprints")
    codes = common.saved(marked.groupBy("code").agg(F.min("doc_id").alias("first_doc")), "codes")
    groups = connected_components(near_links(codes.select("code"), bits))
    rooted = codes.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "first_doc", F.coalesce("root", "code").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(names, "root").select("code", "component_id")
    return marked.join(named, "code").select("doc_id", "code", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """docs without the near duplicates of another document with a smaller doc_id.

    Rows that share a doc_id are one document and stay together, as do rows with a null doc_id.
    """
    found = near_duplicates(docs, shingle_words, bits)
    (doc,) = common.unused_names(docs, "_doc")
    removed = found.where("doc_id <> component_id").select(F.col("doc_id").alias(doc)).distinct()
    return docs.join(removed, F.col("doc_id") == F.col(doc), "left_anti")
