"""Encoding and decoding with the pieces of a SentencePiece BPE model.

An Aho-Corasick automaton over the pieces reports, at each position of a text,
every piece that ends there.  Exactly one of them ends the BPE encoding of the text
up to that position: the one that merging would leave beside the last piece before
it.  One pass finds it for each position, and the ids are read off backwards.
Characters without a piece are written as their bytes, so decoding gives the text
back exactly.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from statsync.llm import common

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MAX_CACHED_WORDS = 500_000
MAX_CACHED_PAIRS = 300_000
MAX_CACHED_CHARS = 64
#: Spaces stay with the word they precede.
_WORDS = re.compile(r" *[^ ]+| +")
NEVER = float("inf")
#: Symbols at one end of a piece, each with the merge it waits for.
Edge = list[tuple[str, float]]


def model_path(folder: str | None = None) -> str:
    """The model file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCoder(dict):
    """Ids of words as the model's own encoder gives them, each word encoded once while it stays in the cache.

    Only the character that the model writes for a space differs: in a text it is
    no space here, and becomes bytes.
    """

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        #: Merges with a smaller number come first.
        self.order: dict[str, float] = {}
        self.merges: dict[str, tuple[Edge, Edge] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        inner_space = False
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
                self.byte_ids[int(piece[3:5], 16)] = k
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                self.bytes_of.append(b"")
            else:
                plain = piece.replace(SPACE, " ")
                self.bytes_of.append(plain.encode())
                self.automaton.add_word(plain, (plain, k))
                self.order[plain] = -model.get_score(k)
                inner_space |= SPACE in piece.lstrip(SPACE)
        self.automaton.make_automaton()
        # A piece with a space after a letter would join words; texts are then encoded whole.
        self.split = (lambda text: [text]) if inner_space else _WORDS.findall

    def edges(self, piece: str) -> tuple[Edge, Edge] | None:
        """How the first and the last symbol of a piece grow while it is merged; None if merging never gives it.

        Each symbol comes with the latest merge that must be reached before it grows.
        """
        if piece not in self.merges:
            symbols = list(piece)
            first, last = [], []
            first_wait = last_wait = 0.0
            while len(symbols) > 1:
                at, wait = 0, NEVER
                for k in range(len(symbols) - 1):
                    order = self.order.get(symbols[k] + symbols[k + 1], NEVER)
                    if order < wait:
                        at, wait = k, order
                if wait == NEVER:
                    break
                first_wait, last_wait = max(first_wait, wait), max(last_wait, wait)
                if at == 0:
                    first.append((symbols[0], first_wait))
                    first_wait = 0.0
                if at == len(symbols) - 2:
                    last.append((symbols[-1], last_wait))
                    last_wait = 0.0
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            whole = [(piece, NEVER)]
            self.merges[piece] = (first + whole, last + whole) if len(symbols) == 1 else None
        return self.merges[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two pieces side by side; an empty left piece stands for no neighbour."""
        own = self.edges(right)
        if own is None or not left:
            return own is not None
        before, after = self.edges(left)[1], own[0]
        i = j = 0
        while True:
            (a, a_wait), (b, b_wait) = before[i], after[j]
            # Of equal merges the leftmost comes first.
            across = self.order.get(a + b, NEVER)
            if across < a_wait and across <= b_wait:
                return False
            if a_wait == b_wait == NEVER:
                return True
            if a_wait <= b_wait:
                i += 1
            else:
                j += 1

    def segment(self, text: str) -> list[int]:
        """Ids of the pieces that merging makes of a text."""
        # Length, text and id of the last piece up to each position; at first a character without a piece.
        came: list[tuple[int, str, int]] = [(1, "", -1)] * (len(text) + 1)
        done = -1
        pairs = self.pairs
        if len(pairs) > MAX_CACHED_PAIRS:
            pairs.clear()
        # Output links give the pieces that end at a character, the longest first.
        for end, (piece, k) in self.automaton.iter(text):
            if end == done:
                continue
            length = len(piece)
            if length > 1:
                pair = (came[end + 1 - length][1], piece)
                if pair not in pairs:
                    pairs[pair] = self.stay_apart(*pair)
                if not pairs[pair]:
                    continue
            came[end + 1] = (length, piece, k)
            done = end

        ids: list[int] = []
        at = len(text)
        while at:
            length, _, piece_id = came[at]
            ids += [piece_id] if piece_id >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
            at -= length
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.segment(word), dtype=np.int32).tobytes()
        if len(word) <= MAX_CACHED_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, to which a space is added in front, as the model's own encoder does."""
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        if not text:
            return np.zeros(0, dtype=np.int32)
        return np.frombuffer(b"".join([self[word] for word in self.split(" " + text)]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space in front."""
        return b"".join([self.bytes_of[k] for k in ids])[1:].decode("utf-8", "replace")


_loaded: dict[str, PieceCoder] = {}


def piece_coder(path: str) -> PieceCoder:
    """The coder of a model file, kept with its cache for the later tasks of a Python worker."""
    if path not in _loaded:
        _loaded[path] = PieceCoder(path)
    return _loaded[path]


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_pieces, ids (little-endian 32-bit) and restored of every row.

    restored says whether the ids decode to exactly the text they came from.  A
    null or empty text has no pieces.
    """
    path = model or model_path()

    def make():
        coder = piece_coder(path)

        def work(doc_ids, texts):
            ids = [coder.encode(t.decode("utf-8", "replace")) for t in texts]
            return {
                "doc_id": doc_ids,
                "n_pieces": [len(x) for x in ids],
                "ids": [x.tobytes() for x in ids],
                "restored": [coder.decode(x.tolist()).encode() == t for x, t in zip(ids, texts, strict=True)],
            }

        return work

    return common.map_texts(common.text_bytes(docs), make, "doc_id long, n_pieces long, ids binary, restored boolean")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and the text that its ids stand for; null ids give an empty text."""
    path = model or model_path()

    def run(batches):
        coder = piece_coder(path)
        for batch in batches:
            ids = [np.frombuffer(x or b"", "<i4").tolist() for x in batch.column(1).to_pylist()]
            texts = pa.array([coder.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
