"""Source divergences, language model scores and hard negatives against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from statsync.llm import divergence, negatives, queries, scoring

SCHEMA = "doc_id long, text string, lang string, source string, term string, word string, n long, row string, sources string"
LONG = "x" * 5000 + " " + " ".join(f"w{k * k % 997}" for k in range(20_000))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows and columns named like those of the operators."""
    texts = [
        (1, "The cat, the CAT and thé dog.", "en", "a"), (2, None, "en", "b"), (3, "", None, None),
        (4, " \t\n ", "en", "c"), (5, LONG, "en", "a"), (6, "the dog and the cat", "en", "b"),
        (6, "the dog and the cat", "en", "b"), (None, "the end", "en", None), (7, "cat cat dog", "fr", "a"),
        (8, LONG, "en", "b"), (9, "and 12 the\x0bdog", "en", "c"),
    ]
    return spark.createDataFrame([(*t, "x", "x", 1, "x", "x") for t in texts], SCHEMA).repartition(3)


def expected_divergences(docs, min_docs, top):
    n_docs, seen = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        n_docs[r.lang or ""].update(set(terms))
        seen[r.lang or "", r.source or ""].update(terms)
    rows = []
    for lang in {k[0] for k in seen}:
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]
        sources = {k[1]: v for k, v in seen.items() if k[0] == lang}

        def shares(count):
            whole = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // whole for t in kept}

        p = {s: shares(count) for s, count in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s, mine in p.items():
            far = lambda other, t: (mine[t] - other[t]) ** 2 // other[t]
            pairs = sorted((-sum(far(p[o], t) for t in kept), o.encode()) for o in p if o != s)
            terms = sorted((-far(q, t), t.encode()) for t in kept if sources[s][t] and mine[t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                rows += [(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.mark.parametrize("held", [1 << 20, 5])
def test_divergences_equal_plain_arithmetic(odd, monkeypatch, held):
    monkeypatch.setattr(divergence, "MAX_COUNTS", held)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 300)
    monkeypatch.setattr(divergence, "MATRIX_COUNTS", 40)
    got = sorted(map(tuple, divergence.divergences(odd, min_docs=2, top_terms=20).collect()))
    assert got == expected_divergences(odd, 2, 20)


def test_shares_stay_exact_for_huge_counts():
    counts, total = np.array([0, 10**15 - 7, 123_456_789_012]), 3 * 10**15
    want = [1 + 10**9 * (int(c) + 1) // (total + 11) for c in counts]
    assert divergence.scaled_share(counts, total, 11).tolist() == want


def test_base_scores_equal_plain_counts(spark, odd, monkeypatch):
    monkeypatch.setattr(scoring, "KNOWN_WORDS", 50)
    model = scoring.fit(odd.where("doc_id < 8"))
    tokens = lambda r: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None]
    count = Counter(t for r in odd.where("doc_id < 8").collect() for t in tokens(r))
    whole = sum(count.values()) + 0.1 * (len(count) + 1)
    want = sorted(
        (str(r.doc_id), len(t), sum(count[w] > 0 for w in t), sum(math.log10((count[w] + 0.1) / whole) for w in t))
        for r in odd.collect() for t in [tokens(r)]
    )
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in scoring.score(odd, model).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want])


def test_the_model_beats_plain_counts_where_order_matters(spark):
    draw = np.random.default_rng(3)
    ring = [f"w{k}" for k in range(20)]
    texts = [" ".join(ring[(start + k) % 20] for k in range(60)) for start in draw.integers(0, 20, 400)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    rows = scoring.score(docs.where("doc_id % 10 = 0"), scoring.fit(docs.where("doc_id % 10 > 0"))).collect()
    assert sum(r.score for r in rows) > 0.7 * sum(r.base_score for r in rows)


def test_probabilities_of_all_words_add_up_to_one(monkeypatch):
    monkeypatch.setattr(scoring, "CLASSES", 9)
    network = scoring.LogBilinear(np.arange(9))
    last, earlier, word = np.repeat(4, 9), np.repeat(7, 9), np.arange(9)
    assert np.isclose(np.exp(scoring.log_probabilities(network, last, earlier, word)).sum(), 1, atol=1e-5)


def test_model_slopes_match_differences():
    network = scoring.LogBilinear(np.arange(6))
    for name in ("before", "after", "log_share"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    last, earlier, word, noise = np.array([1, 2, 2]), np.array([0, 1, 2]), np.array([3, 4, 3]), np.array([5, 3, 0, 0])

    def value():
        level = network.log_share + math.log(len(noise))
        context = network.contexts(last, earlier)
        true = np.einsum("ij,ij->i", context, network.after[word]) - level[word]
        false = context @ network.after[noise].T - level[noise]
        return -np.log1p(np.exp(-true)).sum() - np.log1p(np.exp(false)).sum()

    slopes = network.gradients(last, earlier, word, noise)
    for weights, slope, cells in ((network.before, slopes[0], [(1, 0), (7, 3)]), (network.after, slopes[1], [(3, 2), (0, 5), (4, 15)])):
        for cell in cells:
            held = weights[cell]
            weights[cell] = held + 1e-5
            up = value()
            weights[cell] = held - 1e-5
            assert np.isclose((up - value()) / 2e-5, slope[cell], rtol=1e-3, atol=1e-5)
            weights[cell] = held


@pytest.mark.parametrize("largest", [3, 300, 70_000, 2**26])
def test_products_by_remainders_are_exact(largest):
    draw = np.random.default_rng(largest)
    left, right = (draw.integers(-largest, largest + 1, (n, 300)).astype(float) for n in (7, 11))
    want = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in right] for x in left]
    assert negatives.products(left, right).tolist() == want


def test_hard_negatives_equal_a_full_comparison(spark):
    draw = np.random.default_rng(5)
    vectors = [(k, int(draw.integers(0, 3)), (draw.normal(size=6).round(1) + 0.5).tolist()) for k in range(160)]
    whole = {k: (label, np.floor(256 * np.array(v)).astype(int)) for k, label, v in vectors}
    odd = [(160, None, [1.0] * 6), (161, 1, None), (162, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (163, 1, [math.nan] * 6),
           (None, 1, [1.0] * 6), (164, 1, [math.inf] * 6), (165, 1, [1e300] * 6), vectors[0], vectors[7]]
    table = spark.createDataFrame([(*v, "x", "x") for v in vectors + odd], "vec_id long, label int, embedding array<double>, part string, size string")
    rows = negatives.usable(table)
    got = sorted(map(tuple, negatives.hard_negatives(rows, rows.where("id % 10 = 0"), shard_rows=40).collect()))
    want = []
    for a in range(0, 160, 10):
        label, mine = whole[a]
        scores = sorted((-int(mine @ v), k) for k, (_, v) in whole.items() if k != a)
        for p_score, p in [(-s, k) for s, k in scores if whole[k][0] == label][:5]:
            near = [(k, -s) for s, k in scores if whole[k][0] != label and 30 * p_score <= -100 * s <= 90 * p_score]
            want += [(a, p, rank, k, p_score, s) for rank, (k, s) in enumerate(near[:10], 1)]
    assert got == sorted(want)


def test_empty_tables_give_no_rows(spark, odd):
    nothing = odd.limit(0)
    assert divergence.divergences(nothing).isEmpty()
    assert scoring.score(nothing, scoring.fit(nothing)).isEmpty()
    assert scoring.score(odd, scoring.fit(nothing)).count() == odd.count()
    rows = negatives.usable(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))
    assert negatives.hard_negatives(rows, rows).isEmpty()


def test_queries_name_their_columns(spark, tables):
    found = queries.language_model_scores(spark, tables.replace("sf0.01", "sf0.001"))
    assert found.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    found = queries.source_divergences(spark, tables.replace("sf0.01", "sf0.001"))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
