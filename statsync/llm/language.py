"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions, gives each position a
probability for every language, and a text's probabilities are the mean over all
of its positions.  It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsync.llm import common

UNKNOWN = "und"
WINDOW_BYTES = 64
HIDDEN = 8
#: Training texts of each language, chosen by a hash of their doc_id.
SAMPLE_PER_LANGUAGE = 1000
#: Bits of a doc_id's hash that tell apart the groups in which a language's texts are counted before sampling.
SLICE_BITS = 16
STEPS = 300
BATCH = 256
#: Windows read together when predicting; bounds a task's memory.
BLOCK_WINDOWS = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax over both.

    Arrays hold one column for each window: a state is (hidden, windows).
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.languages = languages
        self.hidden = hidden
        self.weights = {}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = draw(0, 0.3, (3 * hidden, 256)).astype(np.float32)
            self.weights[f"{side}_state"] = draw(0, 0.3, (3 * hidden, hidden)).astype(np.float32)
            self.weights[f"{side}_out"] = draw(0, 0.3, (len(languages), hidden)).astype(np.float32)
        self.weights["bias"] = np.zeros((len(languages), 1), dtype=np.float32)

    def _step(self, side: str, codes: np.ndarray, state: np.ndarray) -> tuple:
        """The next state, and what its gradient needs: gates, candidate and the state's share in it."""
        h = self.hidden
        seen = np.take(self.weights[f"{side}_in"], codes, axis=1)
        held = self.weights[f"{side}_state"] @ state
        gates = _sigmoid(seen[: 2 * h] + held[: 2 * h])
        fresh = np.tanh(seen[2 * h :] + gates[h:] * held[2 * h :])
        return fresh + gates[:h] * (state - fresh), gates, fresh, held[2 * h :]

    def predict(self, windows: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Sum over each window's used positions of the languages' probabilities: (languages, windows)."""
        length, n = windows.shape
        start = np.zeros((self.hidden, n), dtype=np.float32)
        state, scores = start, []
        for t in range(length):
            state = self._step("ahead", windows[t], state)[0]
            scores.append(self.weights["ahead_out"] @ state + self.weights["bias"])
        state, total = start, np.zeros((len(self.languages), n), dtype=np.float32)
        for t in reversed(range(length)):
            state = self._step("back", windows[t], state)[0]
            total += _softmax(scores[t] + self.weights["back_out"] @ state) * used[t]
        return total

    def gradients(self, windows: np.ndarray, used: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all used positions."""
        length, n = windows.shape
        steps = {}
        for side, order in (("ahead", range(length)), ("back", range(length - 1, -1, -1))):
            state = np.zeros((self.hidden, n), dtype=np.float32)
            for t in order:
                before = state
                state, *rest = self._step(side, windows[t], before)
                steps[side, t] = (before, state, *rest)
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        truth = np.eye(len(self.languages), dtype=np.float32)[:, labels]
        errors = []
        for t in range(length):
            logits = sum(self.weights[f"{s}_out"] @ steps[s, t][1] for s in ("ahead", "back")) + self.weights["bias"]
            error = (_softmax(logits) - truth) * used[t] / max(1, used.sum())
            errors.append(error)
            grads["bias"] += error.sum(axis=1, keepdims=True)
        for side, order in (("ahead", range(length - 1, -1, -1)), ("back", range(length))):
            self._backward(side, order, windows, steps, errors, grads)
        return grads

    def _backward(self, side: str, order, windows: np.ndarray, steps: dict, errors: list, grads: dict) -> None:
        """Carry the errors back through the steps of one direction."""
        h = self.hidden
        later = np.zeros((h, windows.shape[1]), dtype=np.float32)
        inputs = []
        for t in order:
            before, state, gates, fresh, held = steps[side, t]
            keep, reset = gates[:h], gates[h:]
            grads[f"{side}_out"] += errors[t] @ state.T
            down = later + self.weights[f"{side}_out"].T @ errors[t]
            to_fresh = down * (1 - keep) * (1 - fresh**2)
            to_keep = down * (before - fresh) * keep * (1 - keep)
            to_reset = to_fresh * held * reset * (1 - reset)
            seen = np.concatenate([to_keep, to_reset, to_fresh])
            inner = np.concatenate([to_keep, to_reset, to_fresh * reset])
            inputs.append(seen)
            grads[f"{side}_state"] += inner @ before.T
            later = down * keep + self.weights[f"{side}_state"].T @ inner
        codes = windows[list(order)].reshape(-1)
        by_step = np.concatenate(inputs, axis=1)
        grads[f"{side}_in"] += np.stack([np.bincount(codes, row, minlength=256) for row in by_step])


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=0))
    return shares / shares.sum(axis=0)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows: bytes (position, window), which positions are used, and windows of each text."""
    counts = np.array([-(-len(t) // WINDOW_BYTES) for t in texts], dtype=np.int64)
    padded = b"".join([t.ljust(c * WINDOW_BYTES, b"\0") for t, c in zip(texts, counts.tolist(), strict=True)])
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T
    lengths = np.full(len(padded) // WINDOW_BYTES, WINDOW_BYTES)
    last = np.cumsum(counts)[counts > 0] - 1
    lengths[last] = [(len(t) - 1) % WINDOW_BYTES + 1 for t in texts if t]
    return windows, np.arange(WINDOW_BYTES)[:, None] < lengths, counts


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> ByteNetwork:
    """Fit a network to all windows of labelled texts, with Adam."""
    languages = sorted(set(labels))
    network = ByteNetwork(languages, seed=seed)
    windows, used, counts = to_windows([t or b" " for t in texts])
    truth = np.repeat([languages.index(x) for x in labels], counts)
    draw = np.random.default_rng(seed)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    spread = {k: np.zeros_like(w) for k, w in network.weights.items()}
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(truth), BATCH)
        grads = network.gradients(windows[:, rows], used[:, rows], truth[rows])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            seen = (1 - 0.9**step), (1 - 0.99**step)
            network.weights[k] -= (rate * (mean[k] / seen[0]) / (np.sqrt(spread[k] / seen[1]) + 1e-8)).astype(np.float32)
    return network


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """text and lang of at most per_language labelled texts of each language, none of them held out.

    A text gives one stretch of as many characters as a window has bytes, at a place that depends on its doc_id.
    The texts with the smallest hashes are taken.  Counts by slices of the hash tell first up to which slice
    that takes a language, so that only about per_language rows of each are sent on, however many there are.
    """
    key = F.xxhash64("doc_id")
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    place = F.pmod(key, F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))).cast("int") + 1
    stretch = F.substr("text", place, F.lit(WINDOW_BYTES))
    rows = usable.select(stretch.alias("text"), "lang", "doc_id", F.shiftright(key, 64 - SLICE_BITS).alias("slice"))
    counts = rows.groupBy("lang", "slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("slice")) - F.col("n")
    needed = counts.withColumn("before", before).where(F.col("before") < per_language)
    last = needed.groupBy("lang").agg(F.max("slice").alias("last"))
    # One row for each language, as many as the network has outputs.
    near = rows.join(F.broadcast(last), "lang").where("slice <= last")
    best = Window.partitionBy("lang").orderBy(key, "doc_id", "text")
    picked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    return picked.select("text", "lang", "doc_id").orderBy("lang", "doc_id", "text").toPandas()


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, steps: int = STEPS) -> ByteNetwork | None:
    """A network trained on a bounded sample of docs; None if no text has a language."""
    sample = training_sample(docs, per_language)
    if not len(sample):
        return None
    return train([t.encode() for t in sample["text"]], list(sample["lang"]), steps)


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score, the mean probability of that language over the whole text.

    A text that is null or has no letter gives `und` and score 0, as does every text without a network.
    """
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    rows = common.text_bytes(docs.select("doc_id", lettered.alias("text")))

    def work(doc_ids, texts):
        if network is None:
            return {"doc_id": doc_ids, "lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        windows, used, counts = to_windows(texts)
        sums = [
            network.predict(windows[:, k : k + BLOCK_WINDOWS], used[:, k : k + BLOCK_WINDOWS])
            for k in range(0, windows.shape[1], BLOCK_WINDOWS)
        ]
        blocks = np.concatenate([np.zeros((len(network.languages), 1)), *sums], axis=1).cumsum(axis=1)
        ends = np.cumsum(counts)
        totals = blocks[:, ends] - blocks[:, ends - counts]
        lengths = np.array([max(1, len(t)) for t in texts])
        best = totals.argmax(axis=0)
        names = [network.languages[k] if t else UNKNOWN for k, t in zip(best, texts, strict=True)]
        return {"doc_id": doc_ids, "lang_pred": names, "score": np.clip(totals.max(axis=0) / lengths, 0, 1)}

    return common.map_texts(rows, lambda: work, "doc_id long, lang_pred string, score double")
