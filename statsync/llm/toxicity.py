"""Severity of toxic language by cumulative-link ordinal regression.

A text's score is a weighted sum over its distinct words and their beginnings,
hashed to a fixed number of features.  Ordered thresholds cut the score into
grades: the chance of a grade above k is a logistic function of the score less
threshold k, with the same weights for every k.  The expected grade is the sum
of those chances.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.llm import common

FEATURES = 1 << 18
STEM_BYTES = (4, 5, 6)
#: Labelled texts used for training, chosen by a hash of their doc_id.
SAMPLE_ROWS = 8000
STEPS = 300
PENALTY = 1e-4
MIN_TEXTS = 5
CLEAR = 5
#: Expected severity from which a text counts as toxic.
TOXIC_FROM = 0.5

#: Lower-cases A to Z and turns other ASCII characters into spaces.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def features(text: bytes) -> np.ndarray:
    """Feature numbers of a text's distinct words and word beginnings, which inflected forms share."""
    words = set(text.translate(_LETTERS).split())
    stems = {word[:size] + b"-" for word in words if len(word) > STEM_BYTES[0] for size in STEM_BYTES}
    found = np.fromiter(map(crc32, chain(words, stems)), np.int64, len(words) + len(stems))
    return np.unique(found % FEATURES)


@dataclass
class OrdinalModel:
    """Weights of the features, shared by all thresholds, which ascend."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, found: np.ndarray) -> float:
        """Expected grade of a text with these features."""
        return float(_sigmoid(self.weights[found].sum() - self.thresholds).sum())


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> OrdinalModel:
    """Fit weights and thresholds to graded texts by maximum likelihood, with Adam.

    Only words count whose texts' mean grade is CLEAR standard errors from the
    mean of all texts; chance alone seldom does that.  grades run from 0 without gaps.
    """
    levels = int(grades.max()) + 1
    flat, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    held = np.maximum(np.bincount(flat, minlength=FEATURES), 1)
    shift = np.bincount(flat, grades[owner] - grades.mean(), minlength=FEATURES) / np.sqrt(held)
    telling = ((held >= MIN_TEXTS) & (np.abs(shift) > CLEAR * grades.std()))[flat]
    used, column = np.unique(flat[telling], return_inverse=True)
    owner = owner[telling]
    shares = np.array([max(1e-4, np.mean(grades > k)) for k in range(levels - 1)])
    first = np.log((1 - shares) / shares)
    # Parameters: weights, the first threshold, and the logarithms of the steps between thresholds.
    at = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, gaps = at[: len(used)], np.exp(at[len(used) + 1 :])
        thresholds = at[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(owner, weights[column], minlength=len(texts))
        above = _sigmoid(score[:, None] - thresholds)
        chance = np.concatenate([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))], axis=1)
        slope = np.pad(above * (1 - above), ((0, 0), (1, 1)))
        row = np.arange(len(texts))
        own = np.maximum(chance[row, grades] - chance[row, grades + 1], 1e-9)
        upper, lower = slope[row, grades] / own, slope[row, grades + 1] / own
        by_score = -(upper - lower) / len(texts)
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grades, upper / len(texts))
        np.add.at(by_threshold, grades + 1, -lower / len(texts))
        by_threshold = by_threshold[1:levels]
        by_gap = np.cumsum(by_threshold[::-1])[::-1][1:] * gaps
        by_weight = np.bincount(column, by_score[owner], minlength=len(used)) + penalty * weights
        grad = np.concatenate([by_weight, [by_threshold.sum()], by_gap])
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        at = at - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[used] = at[: len(used)]
    return OrdinalModel(weights, at[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(at[len(used) + 1 :]))]))


def grade_toxic(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from yes-or-no labels: 2 for the toxic texts with most words that mark toxic texts.

    A word marks them if it occurs in at least five and is ten times as common there as elsewhere.
    """
    counts = [
        np.bincount(np.concatenate([t for t, x in zip(texts, toxic, strict=True) if x == side]), minlength=FEATURES)
        for side in (0, 1)
    ]
    rate = [(c + 0.5 * k) / max(1, np.sum(toxic == k)) for k, c in enumerate(counts)]
    marks = (counts[1] >= 5) & (rate[1] > 10 * rate[0])
    held = np.array([marks[t].sum() for t in texts])
    return np.where(toxic == 1, 1 + (held > np.median(held[toxic == 1])), 0)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """A model from a bounded sample of the labelled documents; None unless both labels occur in it."""
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("_doc"), "toxic")
    picked = known.orderBy(F.xxhash64("_doc"), "_doc").limit(sample_rows)
    rows = docs.join(picked, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "toxic")

    def work(batches):
        import pyarrow as pa

        for batch in batches:
            found = [features(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *batch.columns[1:]], names=["found", "toxic", "doc_id"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    sample = rows.select(text, F.col("toxic").cast("int"), "doc_id").mapInArrow(work, "found binary, toxic int, doc_id long")
    sample = sample.toPandas().sort_values("doc_id")
    toxic = (sample["toxic"].to_numpy() > 0).astype(np.int64)
    if len(set(toxic)) < 2:
        return None
    texts = [np.frombuffer(x, np.int64) for x in sample["found"]]
    grades = grade_toxic(texts, toxic)
    return fit_ordinal(texts, np.unique(grades, return_inverse=True)[1])


def predict(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """doc_id, severity (the expected grade) and toxic of every row; an empty or null text has severity 0.

    Without a model every severity is null and nothing is toxic.
    """

    def work(doc_ids, texts):
        found = [None if model is None else model.severity(features(t)) if t else 0.0 for t in texts]
        return {"doc_id": doc_ids, "severity": found, "toxic": [x is not None and x >= TOXIC_FROM for x in found]}

    return common.map_texts(common.text_bytes(docs), lambda: work, "doc_id long, severity double, toxic boolean")
