"""Quality rules that measure how much of a document repeats itself.

Word hashes are rolled into hashes of n-word windows; a window found twice or
more in one text marks its words as repeated.  A document fails when repeated
windows or lines hold too large a share of its characters, or when symbols
outnumber what prose holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statsync.llm import common

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_WORDS = 0.2
#: Largest share of characters inside repeated windows, by words in a window.
MAX_WINDOW_SHARE = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
MAX_LINE_SHARE = 0.3
MAX_SYMBOLS_PER_WORD = 0.3

MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, repeated_share double, dup_line_share double"
)
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def _found_again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once, every occurrence marked."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    marks = np.zeros(len(keys), dtype=bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def repeated_words(words: list[bytes], sizes) -> Iterator[tuple[int, np.ndarray]]:
    """For each window size in ascending order, the words inside windows found twice or more.

    Stops at the first size without any: a longer repeated window would hold a shorter one.
    """
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window, power = hashes.copy(), np.uint64(1)
    for size in range(2, max(sizes) + 1):
        if len(words) <= size:
            return
        with np.errstate(over="ignore"):
            power = power * _ROLL
            window = window[:-1] + hashes[size - 1 :] * power
        if size in sizes:
            again = _found_again(window)
            if not again.any():
                return
            covered = np.zeros(len(words), dtype=bool)
            for k in range(size):
                covered[k : k + len(again)] |= again
            yield size, covered


def measure_text(text: bytes) -> tuple:
    """The measures of one text, in the order of MEASURES after doc_id."""
    words = text.split()
    n = len(words)
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))

    seen: set[bytes] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)

    n_repeat, share, repeats = 0, 0.0, False
    chars = None
    for size, covered in repeated_words(words, MAX_WINDOW_SHARE):
        if size == BASE_WINDOW:
            n_repeat = int(covered.sum())
            chars = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, n)
        inside = float(chars[covered].sum()) / word_chars
        share = max(share, inside)
        repeats = repeats or inside > MAX_WINDOW_SHARE[size]

    line_share = dup_line_chars / word_chars if word_chars else 0.0
    base_failed = n < MIN_WORDS or n_repeat > MAX_REPEATED_WORDS * n
    kept = not (base_failed or repeats or line_share > MAX_LINE_SHARE or n_symbols > MAX_SYMBOLS_PER_WORD * n)
    return n, word_chars, n_symbols, n_dup_lines, n_repeat, base_failed, kept, share, line_share


def measure(docs: DataFrame) -> DataFrame:
    """Repetition measures and the verdict for every document.

    A null or empty text has no words and fails; repeated rows are judged one by
    one; columns besides doc_id and text are ignored.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def make():
        def work(doc_ids, texts):
            rows = list(zip(*map(measure_text, texts), strict=True))
            return {"doc_id": doc_ids} | dict(zip(names[1:], rows, strict=True))

        return work

    return common.map_texts(common.text_bytes(docs), make, MEASURES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs whose text passes, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([measure_text((t or "").encode())[6] for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
