"""Binary files of token ids, and reading them back.

Ids are replaced by their frequency rank, so common ids are small numbers, and
each rank takes one to four bytes.  Two-bit lengths lie apart from the data,
four to a control byte, so numpy decodes a whole document with table lookups.

A folder holds `ranks.bin`, the ids in rank order as little-endian 32-bit
integers, and files `<range>-<number>.ids` whose names sort in document order:

    magic "RKV1", documents (u64), bytes of their control parts together (u64)
    doc_id of each document (i64), whether it has one (u8), number of ids (u64)
    control bytes of all documents, data bytes of all documents
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsync.llm import common
from statsync.llm.tokens import tokenizer_path, word_tokenizer
from statsync.sources import storage

MAGIC = b"RKV1"
HEADER = struct.Struct("<4sQQ")
END_ID = 2
RANKS = "ranks.bin"
#: Ids in a file, but for a longer document.
FILE_IDS = 1 << 24
#: Ids that a reading task hands on together, but for a longer document; bounds its memory.
BATCH_IDS = 1 << 21

#: For each control byte, the data bytes of its four ranks.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    wide = ranks.astype("<u4")
    largest = int(wide.max(initial=0))
    width = 1 if largest <= 0xFF else 2 if largest <= 0xFFFF else 4
    padded = np.zeros(-(-len(wide) // 4) * 4, dtype=np.uint8)
    codes = padded[: len(wide)]
    for k in range(1, width):
        codes += wide >= 1 << 8 * k
    four = padded.view("<u4")
    control = (four | four >> 6 | four >> 12 | four >> 18).astype(np.uint8)
    used = np.arange(width, dtype=np.uint8) <= codes[:, None]
    return control.tobytes(), wide.astype(f"<u{width}").view(np.uint8)[used.reshape(-1)].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """The first n ranks of control and data bytes, and how many data bytes they took."""
    sizes = SIZES[control].reshape(-1)[:n]
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    ranks = data[starts].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=1))):
        more = data.take(starts + k, mode="clip") * (sizes > k)
        ranks |= more.astype(np.uint32) << np.uint32(8 * k)
    return ranks, int(ends[-1]) if n else 0


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, n_ids and ids (little-endian, 16 bits where all fit, else 32) of every row."""

    def make():
        words = word_tokenizer(tokenizer)
        kind = _id_type(words.tokenizer.get_vocab_size())

        def work(doc_ids, texts):
            ids = [np.frombuffer(x, "<u4").astype(kind) for x in words.encode_all(texts, end_id)]
            return {"doc_id": doc_ids, "n_ids": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]}

        return work

    return common.map_texts(common.text_bytes(docs), make, "doc_id long, n_ids long, ids binary")


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def ids_by_frequency(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """All ids that occur, most frequent first; ties go to the smaller id.

    Each task counts what it reads; at most one row for each id reaches the driver.
    """
    kind = _id_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            total += np.bincount(ids, minlength=vocabulary)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])
    return ranked["id"].to_numpy(dtype="<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID, file_ids: int = FILE_IDS
) -> DataFrame:
    """Write the token ids of all documents in ascending order of doc_id; returns file and n_ids of each file.

    A null or empty text has end_id alone.  Rows with a null doc_id come first;
    rows that share a doc_id are ordered by their ids.
    """
    path = tokenizer or tokenizer_path()
    vocabulary = max(word_tokenizer(path).tokenizer.get_vocab_size(), end_id + 1)
    kind = _id_type(vocabulary)
    tokens = common.saved(tokenize(docs, path, end_id), "tokens")
    order = ids_by_frequency(tokens, vocabulary)
    storage.make_dirs(folder)
    _put(storage.join(folder, RANKS), [order.tobytes()])
    rank = np.zeros(vocabulary, dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    total = tokens.agg(F.sum("n_ids")).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, size = [], 0, 0
        for batch in batches:
            for at, doc_id, n_ids, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((doc_id, n_ids, *encode_ranks(rank[np.frombuffer(ids, kind)])))
                size += n_ids
                if size >= file_ids:
                    yield _write_file(folder, at, number, held)
                    held, number, size = [], number + 1, 0
        if held:
            yield _write_file(folder, at, number, held)

    # Every range of doc_ids is a task of its own, and ranges ascend with the number of their partition.
    placed = tokens.repartitionByRange(max(1, -(-total // file_ids)), "doc_id")
    ordered = placed.sortWithinPartitions("doc_id", "ids")
    numbered = ordered.select(F.spark_partition_id().cast("long").alias("range"), "doc_id", "n_ids", "ids")
    return common.saved(numbered.mapInArrow(write, "file string, n_ids long"), "token-files")


def _put(uri: str, parts: list[bytes]) -> None:
    """Write a file under another name and move it into place, so a repeated task leaves one whole file."""
    fs, path = storage.resolve(uri)
    draft = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    fs.move(draft, path)


def _write_file(folder: str, at: int, number: int, rows: list[tuple]) -> pa.RecordBatch:
    name = f"{at:08d}-{number:06d}.ids"
    doc_ids, n_ids, control, data = zip(*rows, strict=True)
    parts = [
        HEADER.pack(MAGIC, len(rows), sum(map(len, control))),
        np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
        np.array([d is not None for d in doc_ids], dtype=np.uint8).tobytes(),
        np.array(n_ids, dtype="<u8").tobytes(),
        *control,
        *data,
    ]
    _put(storage.join(folder, name), parts)
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([sum(n_ids)])], names=["file", "n_ids"])


def parse_file(content: bytes, order: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of every document in a file's bytes; order has the ids by rank."""
    magic, n, control_bytes = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a file of ranked token ids")
    at = HEADER.size
    doc_ids = np.frombuffer(content, "<i8", n, at)
    named = np.frombuffer(content, np.uint8, n, at + 8 * n)
    sizes = np.frombuffer(content, "<u8", n, at + 9 * n)
    raw = np.frombuffer(content, np.uint8, offset=at + 17 * n)
    control, data = raw[:control_bytes], raw[control_bytes:]
    for doc_id, has_id, size in zip(doc_ids.tolist(), named.tolist(), sizes.tolist(), strict=True):
        width = -(-size // 4)
        ranks, used = decode_ranks(control[:width], data, size)
        control, data = control[width:], data[used:]
        yield doc_id if has_id else None, order[ranks]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """file, doc_id, start (ids before the document in its file), n_ids and ids of every document in a folder."""
    ranks = spark.read.format("binaryFile").load(storage.join(folder, RANKS)).select("content").first()[0]
    order = np.frombuffer(bytes(ranks), "<u4")

    names = ["file", "doc_id", "start", "n_ids", "ids"]

    def part(file: str, docs: list[tuple], start: int) -> pa.RecordBatch:
        n_ids = np.array([len(ids) for _, ids in docs], dtype=np.int64)
        columns = [
            pa.array([file] * len(docs)),
            pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            pa.array(start + np.cumsum(n_ids) - n_ids),
            pa.array(n_ids),
            pa.array([ids.tobytes() for _, ids in docs], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file, docs, start, held = path.rsplit("/", 1)[-1], [], 0, 0
                for doc in parse_file(content.as_buffer(), order):
                    docs.append(doc)
                    held += len(doc[1])
                    if held >= BATCH_IDS:
                        yield part(file, docs, start)
                        docs, start, held = [], start + held, 0
                if docs:
                    yield part(file, docs, start)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder).select("path", "content")
    return files.mapInArrow(decode, "file string, doc_id long, start long, n_ids long, ids binary")


def document_starts(files: DataFrame, read: DataFrame) -> DataFrame:
    """read with start counted from the first file on; files has the number of ids in each, one row for a file."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_first"))
    return read.join(first, "file").withColumn("start", F.col("start") + F.col("_first")).drop("_first", "file")
