"""Token ids of texts by a public tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words in a cache before it starts anew; those of the one before stay within reach.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_BYTES = 64
#: Bytes of text, but for a longer one, whose distinct words are looked up together; bounds memory.
SLICE_BYTES = 1 << 23


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Latin letters, in one composed character each.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"[{_LETTERS}]+")
#: A letter and the ASCII punctuation behind it, which the tokenizer parts anyway; "|" stands in special tokens.
_WORD_END = rf"([{_LETTERS}])([!-/:-@\[-`{{}}~])"


class WordTokenizer(dict):
    """Little-endian 32-bit ids of words, each encoded once while it stays in the cache.

    For tokenizers like TOKENIZER_FILE, which drop white space, lower-case
    letters and split them from punctuation: a text's ids are those of its
    words one after another, and a plain word needs only the tokenizer's model.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        accented = filter(_PLAIN.fullmatch, map(chr, range(0x80, 0x100)))
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in accented}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._ids(word.decode("utf-8", "replace"))
        if len(word) <= MAX_CACHED_BYTES:
            self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif not word.islower():
            return self[word.lower().encode()]
        else:
            letters = word if word.isascii() else word.translate(self.letters)
            ids = [token.id for token in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes, end_id: int) -> bytes:
        """Ids of a text followed by end_id."""
        return next(self.encode_all([text], end_id))

    def encode_all(self, texts: Iterable[bytes], end_id: int) -> Iterator[bytes]:
        """Ids of each text followed by end_id."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= SLICE_BYTES:
                yield from self._encode_slice(held, end_id)
                held, size = [], 0
        if held:
            yield from self._encode_slice(held, end_id)

    def _encode_slice(self, texts: list[bytes], end_id: int) -> Iterator[bytes]:
        if len(self) > MAX_CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        whole = pa.array(texts, pa.large_binary()).view(pa.large_string())
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(whole, _WORD_END, r"\1 \2"))
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.view(pa.large_binary()).to_pylist()
        ids = pa.array([self[word] for word in distinct], pa.large_binary()).take(found.indices)
        word_ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
        text_ends = word_ends[words.offsets.to_numpy()].tolist()
        data, end = memoryview(ids.buffers()[2] or b""), end_id.to_bytes(4, "little")
        for start, stop in zip(text_ends, text_ends[1:]):
            yield bytes(data[start:stop]) + end


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its cache for the later tasks of a Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
