"""Corpus operators against plain versions of what they compute, with odd rows throughout.

All texts, names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import re
import tempfile
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from statsync.llm import (
    boilerplate,
    common,
    language,
    packing,
    pieces,
    pii,
    quality,
    simhash,
    token_files,
    tokens,
    toxicity,
    vectors,
)
from statsync.llm.components import connected_components

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # Names that operators use for their own columns.
    "spans string, n_words string, code string, line string, ids string, n_removed_lines string, root string"
)


def table(spark, rows):
    """Documents of (doc_id, text, source) with clashing extra columns."""
    full = [(d, t, None, s, None if t is None else len(t), *["x"] * 7) for d, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


LONG = " ".join(f"word{k * k % 9973}" for k in range(30_000))
ODD = [
    (1, "Plain words of one short text, repeated nowhere at all in here.", "a"),
    (2, None, None),
    (3, "", "b"),
    (4, " \n\t ", "b"),
    (5, LONG, "c"),
    (6, "Same text twice over, as copies are wont to be in any table.", "c"),
    (6, "Same text twice over, as copies are wont to be in any table.", "c"),
    (7, "Same text twice over, as copies are wont to be in any table.", None),
    (None, "A row without a number still has words in it, ten or more.", "d"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, [])


def test_quality_rules_match_their_definition(spark, odd, nothing):
    repeated = "one two three four five six seven\n" * 3 + "eight nine # ten"
    docs = odd.unionByName(table(spark, [(20, repeated, "a")]))
    rows = {r.doc_id: r for r in quality.measure(docs).collect()}
    assert quality.measure(docs).count() == len(ODD) + 1
    for doc_id, text, _ in [*ODD, (20, repeated, "a")]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else dict.fromkeys(windows, 1)
        inside = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        r = rows[doc_id]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        if len(words) < 1000:
            assert r.n_repeat_words == len(inside)
            assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert (rows[20].n_dup_lines, rows[20].n_symbols, rows[20].kept) == (2, 1, False)
    assert rows[1].kept and not rows[2].kept
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.measure(nothing).count() == quality.keep_good(nothing).count() == 0


def test_shared_lines_stay_in_one_document(spark, odd, nothing):
    notice = "All rights reserved by nobody."
    rows = [(k, f"Own line {k}\n{notice}\n\nanother {k}", f"site{k}") for k in range(100, 106)]
    rows += [(200 + k, f"Kept\nOnly two sites {k % 2}", f"site{k % 2}") for k in range(6)]
    docs = odd.unionByName(table(spark, rows))
    out = boilerplate.remove_shared_lines(docs, min_sites=5)
    found = {r.doc_id: r for r in out.collect()}
    assert out.count() == docs.count() and set(out.columns) == set(docs.columns)
    assert found[100].text == rows[0][1] and found[100].n_removed_lines == 0
    for k in range(101, 106):
        assert found[k].text == f"Own line {k}\n\nanother {k}"
        assert (found[k].n_removed_lines, found[k].n_chars) == (1, len(found[k].text))
    assert all(found[200 + k].n_removed_lines == 0 for k in range(6))
    assert found[2].text is None and found[3].text == "" and found[None].text == ODD[-1][1]
    assert boilerplate.remove_shared_lines(nothing).count() == 0


def test_passages_are_found_although_one_site_holds_many_copies(spark):
    passage = " ".join(f"term{k}" for k in range(40))
    # A third of the copies lies on one site, the others on seven.
    rows = [(k, f"Own line {k}\n{passage}\nWell.", "hot" if k % 3 == 0 else f"site{k % 7}") for k in range(21)]
    found = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(table(spark, rows)).collect()}
    assert found[0] == rows[0][1]
    assert all(found[k] == f"Own line {k}\nWell." for k in range(1, 21))


def test_fingerprints_link_like_a_comparison_of_all_pairs():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in draw.integers(0, 63, 1600)]
    codes = np.unique(np.concatenate([centres, centres[draw.integers(0, 400, 1600)] ^ np.array(flips), centres ^ np.uint64(7)]))
    groups = simhash.link_neighbours(codes, np.ones(len(codes), dtype=bool), 3)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    expected = np.arange(len(codes))
    while True:
        lower = np.where(near, expected[None, :], len(codes)).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower
    assert (groups == expected).all()


@pytest.mark.parametrize("text", ["One two THREE four two one two three", "just two", "ÄB\u00a0c d\x0be f", "a a a a", " "])
def test_fingerprint_bits_are_majorities_of_shingle_hashes(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected


def test_every_shard_can_be_cut_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SAMPLE_ROWS", 0)
    codes = spark.range(40_000).select(F.xxhash64("id").alias("code"))
    sample = simhash._sample(codes, 40_000, simhash.SAMPLE_PER_SHARD << 6)
    assert len(sample) == pytest.approx(64 * 64, rel=0.1)
    cuts = simhash._shard_cuts(sample, 6)
    own = codes.toPandas()["code"].to_numpy().view(np.uint64)
    at_home = [home.sum() for _, _, home in simhash._deal(own, cuts, 3)]
    assert len(cuts) == 63 and sum(at_home) == 40_000 and max(at_home) < 6 * 40_000 / 64


def test_near_duplicates_over_several_shards(spark, odd, nothing):
    base = [f"w{k * 7 % 1000}" for k in range(400)]
    rows = [(300 + k, " ".join([*base[: 399 - k % 2], f"end{k % 3}"]), "a") for k in range(30)]
    docs = odd.unionByName(table(spark, rows))
    found = simhash.near_duplicates(docs).toPandas()
    codes = found["code"].to_numpy().view(np.uint64)
    label = {k: k for k in range(len(codes))}
    for _ in range(5):
        for a, b in combinations(range(len(codes)), 2):
            if int(codes[a] ^ codes[b]).bit_count() <= 3:
                label[a] = label[b] = min(label[a], label[b])
    groups = found.assign(label=[label[k] for k in range(len(codes))]).groupby("label")
    assert all(g["component_id"].nunique(dropna=False) == 1 for _, g in groups)
    assert all(g["component_id"].iloc[0] == g["doc_id"].min() for _, g in groups if g["doc_id"].notna().any())
    assert set(found[found["doc_id"].isin([2, 3, 4])]["component_id"]) == {2}
    kept = [r.doc_id for r in simhash.keep_one(docs).collect()]
    assert kept.count(6) == 2 and 7 not in kept and kept.count(2) == 1 and None in kept
    assert simhash.near_duplicates(nothing).count() == simhash.keep_one(nothing).count() == 0

    many = spark.range(3000).select(F.xxhash64("id").alias("code"))
    close = many.unionByName(many.select(F.col("code").bitwiseXOR(F.lit(5)).alias("code"))).distinct()
    groups = connected_components(simhash.near_links(close, shard_rows=500))
    assert groups.count() == close.count() and groups.select("root").distinct().count() == 3000


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} == {(k, 0) for k in range(41)} | {(k, 100) for k in range(100, 160)}


PII_TEXTS = [
    "mail a.b@c-d.example.org.x@y.zz or @no, a@b and q@w.e.",
    "at 10.0.0.255 and 300.1.1.1 then 1.2.3.4.5.6.7.8 ok",
    "card 4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111",
    "call +1 (504) 555-2652 or +12 or +44 20 7946 0958) é +1 2",
    "account GB82 WEST 1234 5698 7654 32 but not GB82 WEST 1234 5698 7654 33; ssn 078-05-1120, order 078-05-1121",
]
BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark, odd, nothing):
    rows = [(400 + k, t, "a") for k, t in enumerate([*PII_TEXTS, "x" * 50_000 + "@y.zz", "1" * 50_000])]
    docs = odd.unionByName(table(spark, rows))
    found = {r.doc_id: r.s.split(",") if r.s else [] for r in pii.find_personal_data(docs).select("doc_id", pii.describe(F.col("spans")).alias("s")).collect()}
    for doc_id, text, _ in rows:
        expected = [f"{k}:{m.start()}:{m.end()}" for k, p in BASE for m in re.finditer(p, text) if holds(k, m[0])] if doc_id < 406 else []
        assert [s for s in found[doc_id] if s.split(":")[0] in dict(BASE)] == expected
    assert [s.split(":")[0] for s in found[404]] == ["iban", "social_security"]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[403].startswith("call <PHONE> or +12 or <PHONE>) é")
    assert masked[2] is None and masked[1] == ODD[0][1]
    assert pii.mask_personal_data(docs).count() == docs.count()
    assert pii.mask_personal_data(nothing).count() == 0


def test_account_numbers_end_before_the_words_behind_them(spark):
    # Published example numbers in made-up sentences.
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    behind = ["", " Please pay", " BIC COBADEFFXXX", " 12 euros", " A", ", then", " GB82WEST12345698765432"]
    texts = [(number, f"IBAN {number}{more}") for number in numbers for more in behind]
    docs = table(spark, [(k, text, "a") for k, (_, text) in enumerate(texts)])
    found = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", F.filter("spans", lambda s: s["kind"] == "iban").alias("s")).collect()}
    for k, (number, text) in enumerate(texts):
        assert (found[k][0].start, found[k][0].end) == (5, 5 + len(number)), text
        assert len(found[k]) == 1 + text.endswith(" GB82WEST12345698765432")


def test_context_counts_for_every_number_of_a_list(spark):
    # Made-up numbers.
    texts = {
        "SSN: 123-45-6789, 987-65-4321 and 123-45-6780": 3,
        "123-45-6789 is my social security number": 1,
        "call 504-555-0100, 504-555-0101": 2,
        "504-555-0100 (mobile)": 1,
        "123-45-6789, 987-65-4321": 0,
        "ssn" + " far" * 12 + " 123-45-6789": 0,
        "ssn 123-45-6789, order 123-45-6780": 1,
    }
    docs = table(spark, [(k, text, "a") for k, text in enumerate(texts)])
    found = {r.doc_id: r.n for r in pii.find_personal_data(docs).select("doc_id", F.size("spans").alias("n")).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def whole_ids(text, end):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_word_ids_equal_whole_text_ids():
    coder = tokens.WordTokenizer(tokens.tokenizer_path())
    for text in ["Don't STOP!! it's <|endoftext|>x", "ÀÉ ß İst ΣΑΣ é ﬁ 3.14, a_b a\x1cb c\x85d", "日本語 '‘s' l'été!'", ""]:
        assert np.frombuffer(coder.encode(text.encode(), 1), "<u4").tolist() == whole_ids(text, 1)


def test_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 3)
    coder = tokens.WordTokenizer(tokens.tokenizer_path())
    encoded = []
    monkeypatch.setattr(coder, "_ids", lambda word, ids=coder._ids: encoded.append(word) or ids(word))
    # Made-up sentences; the cache starts anew before the second.
    for text in ["red, blue? green! gold;", "red; blue, green? gold! <|endoftext|>,é. été|", ""]:
        assert np.frombuffer(coder.encode(text.encode(), 1), "<u4").tolist() == whole_ids(text, 1)
    assert sorted(encoded) == sorted(set(encoded)) and not {"red,", "red;"} & set(encoded)


def test_slices_keep_texts_apart(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 8)
    coder = tokens.WordTokenizer(tokens.tokenizer_path())
    texts = ["", " ", "one two", "three, four five six", "", "seven"]
    found = coder.encode_all([text.encode() for text in texts], 1)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole_ids(text, 1) for text in texts]


def test_ranks_of_every_width_round_trip():
    for top in (1, 1 << 8, 1 << 16, 1 << 24, 1 << 32):
        ranks = np.array([top - 1, 0, top // 2, top // 300, top - 1], dtype=np.uint32)
        for n in range(6):
            control, data = token_files.encode_ranks(ranks[:n])
            back, used = token_files.decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n)
            assert back.tolist() == ranks[:n].tolist() and used == len(data)


def test_packing_places_every_token_once(odd, nothing):
    rows = packing.pack(odd, window=64).collect()
    texts, held = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= 64
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for spans in held.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, [*spans[1:], (sum(spans[-1]), 0)], strict=True))
    for doc_id, text, _ in ODD:
        ids = whole_ids(text, 1)
        got = sorted(texts[doc_id, len(ids)])
        copies = sum(d == doc_id for d, _, _ in ODD)
        assert [k for _, part in got[::copies] for k in part] == ids
    assert packing.pack(nothing).count() == 0


def test_best_fit_takes_the_tightest_window():
    placed = packing.best_fit_decreasing([7, 6, 3, 4, 25, 0], 10)
    assert {(item, window) for item, _, _, window, _ in placed if item != 4} == {(0, 2), (2, 2), (1, 3), (3, 3)}
    assert sum(n for item, _, n, _, _ in placed if item == 4) == 25


def test_token_files_round_trip(spark, odd, nothing, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_IDS", 20)
    folder = "file://" + tempfile.mkdtemp(prefix="statsync-test-") + "/ids"
    files = token_files.write_token_files(odd, folder, file_ids=5000)
    assert files.count() > 1
    read = token_files.document_starts(files, token_files.read_token_files(spark, folder)).orderBy("start").collect()
    expected = sorted(((d is not None, d or 0, whole_ids(t, 2)) for d, t, _ in ODD), key=lambda x: x[:2])
    at = 0
    for r, (_, doc_id, ids) in zip(read, expected, strict=True):
        assert (r.doc_id or 0, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)
    empty = "file://" + tempfile.mkdtemp(prefix="statsync-test-") + "/ids"
    assert token_files.write_token_files(nothing, empty).count() == 0


def test_ranks_of_all_widths_round_trip():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1, 3, 9], dtype=np.uint32)
    control, data = (np.frombuffer(x, np.uint8) for x in token_files.encode_ranks(ranks))
    back, used = token_files.decode_ranks(control, data, len(ranks))
    assert (back == ranks).all() and used == len(data)


def test_language_is_learned_and_labels_every_row(spark, odd, nothing):
    draw = np.random.default_rng(1)
    words = {"aa": ["lumi", "tuuli", "metsä", "joki"], "bb": ["krzak", "szczyt", "wrzos", "brzeg"]}
    rows = [(k, " ".join(draw.choice(words["ab"[k % 2] * 2], 12)), None) for k in range(400)]
    docs = table(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    network = language.fit(docs, steps=60)
    found = language.predict(docs, network).join(docs.select("doc_id", "lang", language.held_out().alias("out")), "doc_id")
    assert found.where("out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    rest = {r.doc_id: r.lang_pred for r in language.predict(odd, network).collect()}
    assert rest[2] == rest[3] == rest[4] == "und" and rest[5] in ("aa", "bb")
    assert language.fit(nothing) is None and language.predict(odd, None).where("lang_pred = 'und'").count() == len(ODD)


def test_language_samples_are_the_texts_with_the_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(language, "SLICE_BITS", 5)
    docs = table(spark, [(k, f"text {k}", None) for k in range(900)] + [(5, "text 5", None)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 9 > 0, "aa").when(F.col("doc_id") < 90, "bb"))
    found = language.training_sample(docs, 40)
    usable = docs.where(~language.held_out() & F.col("lang").isNotNull())
    ordered = usable.select("lang", "text", F.xxhash64("doc_id").alias("key")).toPandas().sort_values("key")
    for name, rows in ordered.groupby("lang"):
        assert sorted(found[found["lang"] == name]["text"]) == sorted(rows["text"][:40])


def test_language_scores_are_means_over_all_positions(spark):
    network = language.ByteNetwork(["aa", "bb"], hidden=3)
    texts = ["short", "long text " * 30, "größer als ein Fenster " * 5]
    found = language.predict(table(spark, [(k, t, None) for k, t in enumerate(texts)]), network).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        raw, total = text.encode(), np.zeros(2)
        for k in range(0, len(raw), 64):
            codes = np.frombuffer(raw[k : k + 64].ljust(64, b"\0"), np.uint8)
            states = {}
            for side, order in (("ahead", range(64)), ("back", range(63, -1, -1))):
                state = np.zeros((3, 1), dtype=np.float32)
                for t in order:
                    state = states[side, t] = network._step(side, codes[t : t + 1], state)[0]
            for t in range(min(64, len(raw) - k)):
                logits = sum(network.weights[f"{s}_out"] @ states[s, t] for s in ("ahead", "back")) + network.weights["bias"]
                total += np.exp(logits[:, 0]) / np.exp(logits).sum()
        assert row.score == pytest.approx(total.max() / len(raw), rel=1e-4)
        assert row.lang_pred == ["aa", "bb"][total.argmax()]


def test_recurrent_gradients_match_differences():
    network = language.ByteNetwork(["a", "b", "c"], hidden=3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    windows, used, _ = language.to_windows([b"gradient", b"check"])
    windows, used, truth = windows[:8], used[:8], np.array([0, 2])

    def loss():
        steps = [np.zeros((3, 2)), np.zeros((3, 2))]
        ahead, back = [], []
        for t in range(8):
            steps[0] = network._step("ahead", windows[t], steps[0])[0]
            steps[1] = network._step("back", windows[7 - t], steps[1])[0]
            ahead.append(steps[0])
            back.insert(0, steps[1])
        w = network.weights
        shares = [language._softmax(w["ahead_out"] @ a + w["back_out"] @ b + w["bias"]) for a, b in zip(ahead, back, strict=True)]
        return sum(-np.log(s[truth, [0, 1]]) @ u for s, u in zip(shares, used, strict=True)) / used.sum()

    grads = network.gradients(windows, used, truth)
    for name, place in (("ahead_state", (1, 2)), ("back_state", (4, 0)), ("ahead_in", (7, ord("e"))), ("back_out", (2, 1))):
        network.weights[name][place] += 1e-4
        more = loss()
        network.weights[name][place] -= 2e-4
        less = loss()
        network.weights[name][place] += 1e-4
        assert grads[name][place] == pytest.approx((more - less) / 2e-4, abs=1e-4)


def test_ordinal_fit_has_no_slope_left():
    draw = np.random.default_rng(4)
    grades = draw.integers(0, 3, 600)
    texts = [np.flatnonzero(draw.random(6) < 0.2 + 0.2 * g * (np.arange(6) < 3)) for g in grades]
    model = toxicity.fit_ordinal(texts, grades, steps=2000)
    used = np.flatnonzero(model.weights)

    def loss(weights, thresholds):
        above = [1 / (1 + np.exp(thresholds - weights[t].sum())) for t in texts]
        chance = [-np.diff([1.0, *a, 0.0])[g] for a, g in zip(above, grades, strict=True)]
        return -np.mean(np.log(chance)) + toxicity.PENALTY / 2 * (weights**2).sum()

    weights, thresholds = model.weights.astype(np.float64)[:6], model.thresholds
    least = loss(weights, thresholds)
    assert len(used) == 3
    for place in used:
        for step in (-0.05, 0.05):
            assert loss(weights + step * (np.arange(6) == place), thresholds) > least
    for place in (0, 1):
        for step in (-0.05, 0.05):
            assert loss(weights, thresholds + step * (np.arange(2) == place)) > least
    assert model.severity(texts[0]) == pytest.approx(sum(1 / (1 + np.exp(thresholds - weights[texts[0]].sum()))))


def test_toxicity_orders_severity(spark, odd, nothing):
    draw = np.random.default_rng(2)
    plain, bad = [f"calm{k}" for k in range(200)], ["grumble", "snarl", "sneer"]
    rows = [(k, " ".join([*draw.choice(plain, 20), *bad[: k % 4]]), None) for k in range(1200)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(800)], "doc_id long, toxic int")
    found = toxicity.predict(docs, toxicity.fit(docs, labels)).where("doc_id >= 800")
    assert found.where("toxic <> (doc_id % 4 > 0)").count() == 0
    by_grade = [r[1] for r in found.groupBy((F.col("doc_id") % 4).alias("k")).agg(F.avg("severity")).orderBy("k").collect()]
    assert by_grade == sorted(by_grade)
    assert toxicity.fit(nothing, labels) is None
    assert toxicity.predict(odd, None).where("toxic").count() == 0


def test_pieces_are_those_of_the_model_and_restore_the_text(odd, nothing):
    coder = pieces.PieceCoder(pieces.model_path())
    model = SentencePieceProcessor(model_file=pieces.model_path())
    assert len(coder.encode("The quick framework")) == 3
    draw = np.random.default_rng(7)
    mixed = ["".join(draw.choice(list("aaeinrst  hlo.é\n一"), 60)) for _ in range(3000)]
    known = ["".join(model.id_to_piece(int(k)).replace("▁", " ") for k in draw.integers(260, 32_000, 8)) for _ in range(3000)]
    for text in ["The  quick brown fox.\n", "naïve déjà-vu 一\U0001f600!", " lead and trail  ", "a" * 99, " " * 77, "", *mixed, *known]:
        ids = coder.encode(text).tolist()
        assert ids == model.encode(text)
        assert coder.decode(ids) == text
    assert coder.decode(coder.encode("no ▁ space").tolist()) == "no ▁ space"
    encoded = pieces.encode(odd)
    assert encoded.where("restored").count() == len(ODD)
    assert {r.doc_id: r.text for r in pieces.decode(encoded).collect()}[5] == LONG
    assert pieces.encode(nothing).count() == 0


def test_nearest_vectors_find_most_true_neighbours(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(1500, 12))
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(2000 + k, points[0].tolist()) for k in range(300)]  # one very common vector
    odd_rows = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12), (9004, [1.0, 2.0]), (None, [1.0] * 12)]
    table_ = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    usable = vectors.usable(table_)
    found = vectors.nearest(usable, usable.where("id % 50 = 0"), shard_rows=600).toPandas()
    units = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    ids = np.array([k for k, _ in rows])
    hits = 0
    queries = [k for k in ids if k % 50 == 0]
    for query in queries:
        score = (units @ units[ids == query][0]).round(12)
        score[ids == query] = -2
        expected = ids[np.lexsort((ids, -score))[:5]].tolist()
        got = found[found["query_id"] == query].sort_values("rank")
        assert got["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(expected) & set(got["vec_id"]))
    assert hits >= 0.95 * 5 * len(queries)
    assert found[found["query_id"] == 0]["vec_id"].tolist() == [2000, 2001, 2002, 2003, 2004]
    assert vectors.nearest(usable.limit(0), usable.limit(0)).count() == 0


def test_shards_are_searched_in_several_tasks(spark):
    rows = spark.range(400).selectExpr("id as vec_id", "array(id + 1.0, id % 7 + 1.0, id % 11 + 1.0) as embedding")
    shards = vectors.index(vectors.usable(rows), 5, shard_rows=50)
    packed = spark.createDataFrame([(3, b"", b"")], "size int, queries binary, query_ids binary")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        met = vectors.meetings(shards, packed).select("shard", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.shard for r in met) == list(range(8)) and len({r.task for r in met}) >= 4


def test_columns_named_like_helpers_stay(spark):
    names = ["_doc", "_lines", "_left", "_email", "_ip", "_spans", "spans"]
    text = "Write to someone@example.org about the one line that all of these sites have in common."
    rows = [(k, f"{text}\nand line {k}", None, f"s{k}", 9, *[f"{n}{k}" for n in names]) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for found in (boilerplate.remove_shared_lines(docs), pii.mask_personal_data(docs), pii.find_personal_data(docs.drop("spans"))):
        kept = [n for n in names if n in found.columns and n != "spans"]
        assert kept == names[:-1]
        assert {(r.doc_id, *[r[n] for n in kept]) for r in found.collect()} == {(k, *[f"{n}{k}" for n in kept]) for k in range(30)}
    assert {r.spans for r in pii.mask_personal_data(docs).collect()} == {f"spans{k}" for k in range(30)}
    assert simhash.keep_one(docs).columns == docs.columns
    assert boilerplate.remove_shared_lines(docs).where("n_removed_lines = 1").count() == 29


def test_pipeline_stages_take_odd_rows_and_empty_tables(spark, odd, nothing):
    for start in (odd, nothing):
        docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = common.saved(stage(spark, docs, ""), "test")
            assert docs.columns == common.DOCUMENT_COLUMNS
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert {r.doc_id for r in packed.select("doc_id").collect()} == ({1, 6, None} if start is odd else set())


def test_checksums_of_ids_are_plain_crc32(odd):
    row = packing.pack(odd).where("doc_id = 1").select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(bytes(row.ids))
