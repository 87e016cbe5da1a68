"""File versions in chunks, similar files, load summaries and level shifts, against plain versions of each."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random

import numpy as np
import pytest

from statsync.operators import deltas as D
from statsync.operators import similar
from statsync.operators import sketches as K
from statsync.plans import deltas as PD
from statsync.plans import observations as PO
from statsync.sources import versioned

T0 = dt.datetime(2025, 1, 1)
VERSIONS = "file string, changed_at timestamp, version_id bigint, content binary"


def chunks_of(content):
    ends = D.chunk_ends(content).tolist()
    return [content[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def test_chunks_are_whole_and_neither_short_nor_long():
    draw = np.random.default_rng(1)
    texts = [b"", b"q", b"a" * 5000, b"ab" * 3000 + b"x" + b"ab" * 3000, draw.integers(0, 256, 100_000).astype(np.uint8).tobytes()]
    for text in texts:
        found = chunks_of(text)
        assert b"".join(found) == text and all(found) and len(found) <= 1 + len(text) / 64
        assert all(D.MIN_CHUNK <= len(c) <= D.MAX_CHUNK for c in found[:-1]) and all(len(c) <= D.MAX_CHUNK for c in found[-1:])


def test_chunks_do_not_depend_on_the_block_size(monkeypatch):
    text = np.random.default_rng(2).integers(0, 256, 50_000).astype(np.uint8).tobytes()
    whole = D.chunk_ends(text)
    monkeypatch.setattr(D, "BLOCK", 1000)
    assert D.chunk_ends(text).tolist() == whole.tolist()


def test_an_edit_renews_only_chunks_near_it():
    draw = random.Random(3)
    text = "".join(draw.choices("abcdefgh \n<>", k=40_000)).encode()
    renewed = []
    for _ in range(300):
        at, gone, new = draw.randrange(40_000), draw.choice([0, 1, 30]), bytes(draw.choices(range(256), k=draw.choice([0, 1, 20])))
        known = set(chunks_of(text))
        renewed.append(sum(len(c) for c in chunks_of(text[:at] + new + text[at + gone :]) if c not in known) - len(new))
    assert sum(renewed) / len(renewed) < 256 and max(renewed) < 1000


def test_each_chunk_is_stored_once_and_versions_come_back(spark, workdir):
    old = np.random.default_rng(4).integers(0, 256, 5000).astype(np.uint8).tobytes()
    new = old[:2000] + b"inserted" + old[2000:]
    rows = [("f", T0, 1, old), ("f", T0 + dt.timedelta(1), 2, new), ("g", T0, 3, old), ("g", T0, 4, b""), ("g", T0, 5, None)]
    plan = PD.store_versions(spark, spark.createDataFrame(rows[:1], VERSIONS), workdir).collect()
    assert not any(r.stored for r in plan)
    plan = PD.store_versions(spark, spark.createDataFrame(rows, VERSIONS), workdir).collect()
    by_version = {v: sorted((r for r in plan if r.version_id == v), key=lambda r: r.pos) for v in range(1, 6)}
    for _, _, v, content in rows:
        assert [r.md5 for r in by_version[v]] == [hashlib.md5(c).hexdigest() for c in chunks_of(content or b"")]
        assert [r.pos for r in by_version[v]] == list(range(1, len(by_version[v]) + 1))
    assert sum(r.n_bytes for r in by_version[2] if not r.stored) < 600
    assert not any(r.stored for r in by_version[3])  # another file
    stored = versioned.read_batches(spark, workdir, PD.STORE_SCHEMA)
    assert stored.count() == len({c for r in rows for c in chunks_of(r[3] or b"")})


def test_a_damaged_store_is_noticed(spark, workdir):
    row = spark.createDataFrame([("f", T0, 1, b"some bytes")], VERSIONS)
    bad = spark.createDataFrame([(hashlib.md5(b"some bytes").hexdigest(), b"other bytes")], PD.STORE_SCHEMA)
    versioned.commit_batch(bad, workdir, "made-up")  # made up for the test: a chunk that is not what its name says
    with pytest.raises(PD.DamagedVersionError):
        PD.store_versions(spark, row, workdir)


def test_similar_files_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    pool = [f"line {k}" for k in range(60)]
    base = [draw.sample(pool, 12) for _ in range(8)]
    def near(lines):
        return [x for x in lines if draw.random() > 0.2] + draw.sample(pool, 2) + ["", lines[0]]

    left = [(f"l{k}", draw.choice(base) if k % 3 else near(draw.choice(base))) for k in range(40)] + [("none", ["", ""])]
    right = [(f"r{k}", near(draw.choice(base)) if k % 3 else draw.choice(base)) for k in range(40)] + [("none", [])]
    got = {(r.left_name, r.right_name): r.similarity for r in similar.similar_files(
        *[spark.createDataFrame(side, "name string, lines array<string>") for side in (left, right)], "name").collect()}
    want = {}
    for (a, x), (b, y) in itertools.product(left, right):
        x, y = set(x) - {""}, set(y) - {""}
        if x and y and len(x & y) / len(x | y) >= 0.5:
            want[a, b] = len(x & y) / len(x | y)
    assert got.items() <= want.items() and len(got) >= 0.95 * len(want)
    assert all(pair in got for pair, s in want.items() if s == 1)


def test_windows_from_summaries_equal_those_from_rows(spark, workdir):
    draw = random.Random(6)
    loads = [(k, T0 + dt.timedelta(days=draw.randrange(900), microseconds=draw.randrange(3))) for k in range(30)]
    loads += [(30, loads[0][1] + dt.timedelta(365)), (31, loads[0][1])]
    rows = [(f"S{draw.randrange(200)}", draw.choice([None, draw.random()]), k, at) for k, at in loads for _ in range(60)]
    rows += [(None, None, 32, T0 - dt.timedelta(5000))]
    loads.append((32, T0 - dt.timedelta(5000)))
    obs = spark.createDataFrame(rows, "series_id string, value double, load_id bigint, loaded_at timestamp")
    PO.summarise_loads(spark, obs.where("load_id < 20"), workdir)
    summaries = PO.summarise_loads(spark, obs, workdir)
    assert summaries.count() == len(loads)
    got = {r.load_id: r for r in K.trailing_windows(summaries).collect()}
    for k, at in loads:
        inside = {j for j, a in loads if at - dt.timedelta(365) < a <= at}
        mine = [r for r in rows if r[2] in inside]
        values = sorted(r[1] for r in mine if r[1] is not None)
        assert (got[k].n_loads, got[k].n_rows) == (len(inside), len(mine))
        assert got[k].approx_series == pytest.approx(len({r[0] for r in mine if r[0]}), rel=0.05)
        if values:
            assert abs(values.index(got[k].approx_median) + 1 - len(values) / 2) <= 0.02 * len(values) + 1
        else:
            assert got[k].approx_median is None


def best_split(years, x):
    """The cheapest split by trying all of them."""
    n, price = len(x), 5 * np.log(len(x)) * np.mean((x[:-2] - 2 * x[1:-1] + x[2:]) ** 2) / 6

    def line(a, b):
        slope, level = np.polyfit(years[a:b] - years[a], x[a:b], 1)
        return slope, level, ((x[a:b] - level - slope * (years[a:b] - years[a])) ** 2).sum()

    best = None
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) >= 3:
                lines = [line(a, b) for a, b in zip(ends, ends[1:], strict=False)]
                cost = sum(s for _, _, s in lines) + k * price
                if best is None or cost < best[0] - 1e-9 * (x * x).sum():
                    best = cost, [(int(years[c]), lines[i + 1][1] - lines[i][0] * (years[c] - years[ends[i]]) - lines[i][1]) for i, c in enumerate(cuts)]
    return best[1]
