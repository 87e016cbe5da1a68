"""Log probability of texts by a log-bilinear model of their words.

The two words before a place predict its word: their vectors add up, and the
sum's product with a word's vector, which holds a bias too, is that word's
score.  Every task trains a copy on all its documents, telling their words from
noise, and the copies are averaged.  Frequent words are predicted one by one,
all others as one class and then by their share in it, so the probabilities of
all words, unknown ones included, add up to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.llm import common

#: Words that are predicted one by one, and the class of all others.
CLASSES = 1024
WIDTH = 16
BATCH = 2048
NOISE = 128
RATE = 0.2
#: Added to the count of every word, and of one unknown word.
PRIOR = 0.1

#: The most frequent words, whose counts every task holds; those of other words are joined.
KNOWN_WORDS = 1 << 18
KNOWN_WORD_BYTES = 64
#: Distinct words that a counting task holds before it hands its counts on.
MAX_COUNTED = 1 << 20
#: Tokens that are handled together, but for a longer document.
TOKENS = 1 << 20
#: Models that one task averages.
AVERAGED = 64

#: The end of a document, a token like any word; it also stands before the first word.
END = b""


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


class LogBilinear:
    """Vectors of the classes: as the last word, as the one before it, and as the word to predict."""

    def __init__(self, counts: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.log_share = np.log((counts + 1) / (counts + 1).sum()).astype(np.float32)
        self.before = draw.normal(0, 0.1, (2 * len(counts), WIDTH)).astype(np.float32)
        self.after = draw.normal(0, 0.1, (len(counts), WIDTH)).astype(np.float32)
        # The last column is the bias: contexts hold one half each, so that it counts once.
        self.before[:, -1], self.after[:, -1] = 0.5, self.log_share

    def contexts(self, last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Sum of the vectors of the two words before each place."""
        return self.before[last] + self.before[earlier + len(self.after)]

    def gradients(self, last: np.ndarray, earlier: np.ndarray, word: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes, for `before` and `after`, of the log probability of telling the words from the noise words.

        Each word stands against all noise words, which are drawn by their share.
        """
        context, true, false = self.contexts(last, earlier), self.after[word], self.after[noise]
        level = self.log_share + np.float32(math.log(len(noise)))
        missed = _logistic(level[word] - np.einsum("ij,ij->i", context, true))[:, None]
        taken = _logistic(context @ false.T - level[noise])
        to_context = missed * true - taken @ false
        to_context[:, -1] = 0
        to_after = np.concatenate([missed * context, -(taken.T @ context)])
        before = _added_up(np.concatenate([last, earlier + len(self.after)]), np.tile(to_context, (2, 1)), len(self.before))
        return before, _added_up(np.concatenate([word, noise]), to_after, len(self.after))

    def log_normalisers(self, last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Natural logarithm of the sum over all classes of exp(score), for each context."""
        scores = self.contexts(last, earlier) @ self.after.T
        top = scores.max(axis=1, keepdims=True)
        return np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _added_up(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each of n rows."""
    cells = (rows[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(cells, values.ravel(), n * WIDTH).reshape(n, WIDTH).astype(np.float32)


class Trainer:
    """Fits a model with steps that shrink, for each vector and bias, as its slopes add up."""

    def __init__(self, model: LogBilinear, seed: int = 7):
        self.model, self.draw = model, np.random.default_rng(seed)
        self.spread = [np.full((len(x), 2), 0.01, np.float32) for x in (model.before, model.after)]
        self.seen = 0

    def learn(self, last: np.ndarray, earlier: np.ndarray, word: np.ndarray) -> None:
        """One pass over places of texts, in random order."""
        order = self.draw.permutation(len(word))
        shares = np.cumsum(np.exp(self.model.log_share, dtype=np.float64))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            noise = np.minimum(np.searchsorted(shares, self.draw.random(NOISE)), len(shares) - 1)
            slopes = self.model.gradients(last[rows], earlier[rows], word[rows], noise)
            for weights, slope, spread in zip((self.model.before, self.model.after), slopes, self.spread, strict=True):
                spread[:, 0] += (slope[:, :-1] ** 2).mean(axis=1)
                spread[:, 1] += slope[:, -1] ** 2
                weights[:, :-1] += RATE * slope[:, :-1] / np.sqrt(spread[:, :1])
                weights[:, -1] += RATE * slope[:, -1] / np.sqrt(spread[:, 1])
        self.seen += len(word)


@dataclass
class WordModel:
    """What scoring needs: counts of all training words as a table, those of frequent words, and the network."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    frequent: list[bytes]
    frequent_counts: np.ndarray
    network: LogBilinear = field(repr=False)


class Places(dict):
    """Place of every frequent word, starting with END; other words are put aside and have the place -1."""

    def __init__(self, frequent: list[bytes]):
        super().__init__(zip(frequent, range(len(frequent)), strict=True))
        self.others: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.others.append(word)
        return -1


def _chunks(batches: Iterator[pa.RecordBatch], places: Places) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[Counter]]]:
    """doc_ids, places of all tokens, starts of the documents among them and each document's other words."""
    for batch in batches:
        tokens, lengths, others, first = [], [], [], 0
        for k, text in enumerate(batch.column("text").to_pylist(), start=1):
            found = [places[w] for w in words(text)]
            found.append(0)
            tokens += found
            lengths.append(len(found))
            others.append(Counter(places.others))
            places.others.clear()
            if len(tokens) >= TOKENS or k == batch.num_rows:
                starts = np.cumsum([0, *lengths[:-1]])
                yield batch.column("doc_id")[first:k], np.array(tokens), starts, others
                tokens, lengths, others, first = [], [], [], k


def _contexts(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of the last word, the one before it and the word itself at every place."""
    word = np.where((tokens < 0) | (tokens >= CLASSES - 1), CLASSES - 1, tokens)
    last, earlier = np.roll(word, 1), np.roll(word, 2)
    last[starts] = earlier[starts] = 0
    second = starts + 1
    earlier[second[second < len(word)]] = 0
    return last, earlier, word


def count_words(docs: DataFrame) -> DataFrame:
    """word (UTF-8 bytes) and n, its occurrences in all documents; END occurs once in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.update(words(text))
                held[END] += 1
                if len(held) > MAX_COUNTED:
                    yield _as_rows(held)
                    held = Counter()
        yield _as_rows(held)

    counted = common.text_bytes(docs).select("text").mapInArrow(count, "word binary, n long")
    return common.saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """Words by falling count, as many as fit: at most `limit`, and all or none of those with about the same count.

    The driver gets the number of words at each height first, and then only the words above the cut.
    """
    height = F.floor(F.log2("n") * 64)
    heights = counts.groupBy(height.alias("height")).agg(F.count("*").alias("words")).toPandas().sort_values("height", ascending=False)
    fitting = heights["height"][heights["words"].cumsum() <= limit]
    cut = int(fitting.min()) if len(fitting) else None
    return counts.where(height >= F.lit(cut)).toPandas().sort_values(["n", "word"], ascending=[False, True])


def _as_rows(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of all models, each weighted by the tokens that it has seen."""
    seen, total = 0, 0.0
    for batch in batches:
        for row in batch.to_pylist():
            seen += row["seen"]
            total = total + row["seen"] * np.frombuffer(row["weights"], np.float32).astype(np.float64)
    if seen:
        yield _model_row(seen, (total / seen).astype(np.float32))


def _model_row(seen: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([weights.tobytes()])], ["seen", "weights"])


def fit(docs: DataFrame) -> WordModel:
    """A model of all words of docs.

    Its tables and its training cover every document.  The driver receives the
    most frequent words, at most KNOWN_WORDS, and one averaged network, whatever the
    number of documents.
    """
    counts = count_words(docs)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_end = F.length("word") == 0
    top = most_frequent(counts.where(~is_end & (F.length("word") <= KNOWN_WORD_BYTES)), KNOWN_WORDS)
    ends = counts.where(is_end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [END, *map(bytes, top["word"])]
    frequent_counts = np.array([ends, *top["n"]], dtype=np.int64)

    own = np.zeros(CLASSES, dtype=np.int64)
    single = frequent_counts[: CLASSES - 1]
    own[: len(single)] = single
    own[-1] = n_tokens - single.sum()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(LogBilinear(own))
        for _, tokens, starts, _ in _chunks(batches, Places(frequent[: CLASSES - 1])):
            trainer.learn(*_contexts(tokens, starts))
        if trainer.seen:
            yield _model_row(trainer.seen, np.concatenate([trainer.model.before, trainer.model.after]).ravel())

    schema = "seen long, weights binary"
    models = common.saved(common.text_bytes(docs).mapInArrow(train, schema), "word-models")
    n = models.count()
    while n > 1:
        n = math.ceil(n / AVERAGED)
        models = models.repartition(n).mapInArrow(_averaged, schema)
    network, best = LogBilinear(own), models.first()
    if best:
        weights = np.frombuffer(best["weights"], np.float32).reshape(-1, WIDTH)
        network.before, network.after = weights[: 2 * CLASSES], weights[2 * CLASSES :]
    return WordModel(counts, n_tokens, n_words, frequent, frequent_counts, network)


#: Normalisers of the contexts that a Python worker has met, kept for its later tasks; of one network.
_normalisers: dict[bytes, np.ndarray] = {}


def log_probabilities(network: LogBilinear, last: np.ndarray, earlier: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability after the two before it."""
    key = network.after.tobytes()
    if key not in _normalisers:
        _normalisers.clear()
        _normalisers[key] = np.full(CLASSES * CLASSES, np.nan, dtype=np.float32)
    known, context = _normalisers[key], last * CLASSES + earlier
    new = np.unique(context[np.isnan(known[context])])
    for at in range(0, len(new), BATCH):
        part = new[at : at + BATCH]
        known[part] = network.log_normalisers(part // CLASSES, part % CLASSES)
    return np.einsum("ij,ij->i", network.contexts(last, earlier), network.after[word]) - known[context]


_SCORED = (
    "doc_id long, n_tokens long, n_known long, log_counts double, n_other long, log_other double, "
    "log_classes double, rare array<struct<word: binary, n: long>>"
)


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every text.

    n_known counts tokens that the training documents hold.  base_score is the
    text's log10 probability by the smoothed counts of its words alone, score
    that by the model.  A null text counts as empty, which still has its end;
    a repeated row is scored again; other columns are not read.
    """
    frequent, network = model.frequent, model.network
    log_counts = np.append(np.log10(model.frequent_counts + PRIOR), 0.0)
    known = np.append(model.frequent_counts > 0, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, starts, rare in _chunks(batches, Places(frequent)):
            last, earlier, word = _contexts(tokens, starts)
            logs, other = log_counts[tokens], word == CLASSES - 1
            each = lambda values: pa.array(np.add.reduceat(values, starts))
            pairs = pa.StructArray.from_arrays(
                [pa.array([w for r in rare for w in r], pa.binary()), pa.array([n for r in rare for n in r.values()], pa.int64())],
                ["word", "n"],
            )
            ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            by_class = log_probabilities(network, last, earlier, word).astype(np.float64) / math.log(10)
            columns = {
                "doc_id": doc_ids,
                "n_tokens": pa.array(np.diff(np.append(starts, len(tokens)))),
                "n_known": each(known[tokens].astype(np.int64)),
                "log_counts": each(logs),
                "n_other": each(other.astype(np.int64)),
                "log_other": each(np.where(other, logs, 0.0)),
                "log_classes": each(by_class),
                "rare": pa.ListArray.from_arrays(ends, pairs),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = common.text_bytes(docs).mapInArrow(run, _SCORED).withColumn("row", F.monotonically_increasing_id())
    rows = common.saved(rows, "scored-texts")
    # Words too rare for every task's memory get their counts by a join.
    rare = rows.select("row", F.inline("rare")).join(model.counts.withColumnRenamed("n", "count"), "word", "left")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + F.lit(PRIOR))
    sums = rare.groupBy("row").agg(
        F.sum(F.col("n") * log_count).alias("rare_logs"), F.sum(F.when(F.col("count") > 0, F.col("n"))).alias("rare_known")
    )
    single = model.frequent_counts[: CLASSES - 1]
    other_words = model.n_words - int((single > 0).sum())
    mass = math.log10(model.n_tokens + PRIOR * (model.n_words + 1))
    other_mass = math.log10(model.n_tokens - int(single.sum()) + PRIOR * (other_words + 1))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return rows.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("log_classes") + F.col("log_other") + rare_logs - F.col("n_other") * other_mass).alias("score"),
    )
