"""Packing of tokenized documents into windows of a fixed length.

Best-fit decreasing: documents longer than a window are first cut into full
windows; what is left goes, longest piece first, into the open window with the
least room that still takes it.  A segment tree over the remaining capacity
finds that window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from statsync.llm import common
from statsync.llm.tokens import tokenizer_path, word_tokenizer

WINDOW = 2048
END_ID = 1
#: Tokens packed together; bounds a task's memory.
POOL_TOKENS = 1 << 23
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node //= 2

    def put(self, window: int, room: int) -> None:
        """Offer a window that has room left."""
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room that is at least length."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(item, start, length, window, offset) for every piece of the items; no window exceeds capacity."""
    pieces, rest, n = [], [], 0
    for item, length in enumerate(lengths):
        full = length // capacity
        for k in range(full):
            pieces.append((item, k * capacity, capacity, n, 0))
            n += 1
        if length % capacity:
            rest.append((length % capacity, item, full * capacity))
    open_windows = OpenWindows(capacity)
    for length, item, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        found = open_windows.take(length)
        if found is None:
            found, n = (n, capacity), n + 1
        window, room = found
        pieces.append((item, start, length, window, capacity - room))
        open_windows.put(window, room - length)
    return pieces


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most `window` tokens.

    A document is its text's ids and end_id, so a null or empty text is that
    one id.  Columns: doc_id; start, the document's ids before the piece;
    length; doc_tokens; sequence_id; offset in the sequence; ids, the piece's
    ids as little-endian 32-bit integers.  Each task packs what it reads, so
    nothing is shuffled; repeated rows are packed as documents of their own.
    """
    path = tokenizer or tokenizer_path()
    names = [part.split()[0] for part in PIECES.split(", ")]

    def packed(doc_ids: list, ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        rows = []
        top = -1
        for item, start, length, number, offset in best_fit_decreasing([len(x) // 4 for x in ids], window):
            body = ids[item][4 * start : 4 * (start + length)]
            rows.append((doc_ids[item], start, length, len(ids[item]) // 4, first + number, offset, body))
            top = max(top, number)
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = [pa.array(x, type=kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names), first + top + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path)
        next_sequence = TaskContext.get().partitionId() << 33
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            found, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, encoded in zip(found, words.encode_all(texts, end_id), strict=True):
                doc_ids.append(doc_id)
                ids.append(encoded)
                held += len(ids[-1]) // 4
                if held >= POOL_TOKENS:
                    out, next_sequence = packed(doc_ids, ids, next_sequence)
                    yield out
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield packed(doc_ids, ids, next_sequence)[0]

    return common.text_bytes(docs).mapInArrow(run, PIECES)
