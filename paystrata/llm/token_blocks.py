"""Token ids in patched frame-of-reference blocks.

A token file holds documents in ascending id order as one run of token ids,
cut into blocks of 1,024. A block stores its smallest id, the differences to it
packed at the width that fits 90 % of them, and the remaining high bits in an
exception list. The file ends with the start of every block and the id and
token count of every document, so any document can be read by itself.

Layout (little endian)::

    blocks   | per block: u4 minimum, u2 exceptions, u1 width, u1 unused,
             |   u2 positions, u4 differences of the exceptions, then 32 * width u4 words
    starts   | u8 for each block
    document | i8 id, i8 tokens for each document
    tail     | u8 blocks, u8 documents, 8 bytes "PFORTOK1"

Words are laid out in 32 columns: row r of a block holds ids 32r to 32r+31, and
column c packs its 32 differences one after the other.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.llm.files import arrow_uri
from paystrata.operators.lineage import cut_lineage
from paystrata.session import fresh_folder

BLOCK, MAGIC = 1024, b"PFORTOK1"
HEAD = np.dtype([("low", "<u4"), ("exceptions", "<u2"), ("width", "u1"), ("unused", "u1")])
DOCUMENT = np.dtype([("id", "<i8"), ("tokens", "<i8")])


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 1024) differences below 2**width as (blocks, width, 32) words."""
    rows = values.reshape(-1, 32, 32)
    words = np.zeros((len(rows), width, 32), np.uint32)
    for r in range(32 if width else 0):
        word, shift = divmod(r * width, 32)
        words[:, word] |= rows[:, r] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= rows[:, r] >> np.uint32(32 - shift)
    return words


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    rows = np.zeros((len(words), 32, 32), np.uint32)
    for r in range(32 if width else 0):
        word, shift = divmod(r * width, 32)
        rows[:, r] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            rows[:, r] |= words[:, word + 1] << np.uint32(32 - shift)
    return rows.reshape(-1, BLOCK) & np.uint32((1 << width) - 1)


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """Blocks of token ids (unsigned 32-bit); the last one is filled up with its last id."""
    if not len(ids):
        return []
    rows = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1])).astype(np.uint32).reshape(-1, BLOCK)
    low = rows.min(axis=1)
    rows = rows - low[:, None]
    usual = np.partition(rows, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    blocks = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        own = rows[which]
        large = own >> np.uint32(width) if width < 32 else np.zeros_like(own)
        words = pack(own & np.uint32((1 << width) - 1), width)
        for k, row, packed in zip(which, large, words):
            at = np.flatnonzero(row)
            head = np.array([(low[k], len(at), width, 0)], HEAD)
            blocks[k] = b"".join(
                (head.tobytes(), at.astype("<u2").tobytes(), rows[k, at].astype("<u4").tobytes(), packed.tobytes())
            )
    return blocks


def decode_ids(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Token ids of the blocks that begin at ``starts``, filling included."""
    heads = np.array([np.frombuffer(data, HEAD, 1, at)[0] for at in starts.tolist()], HEAD)
    first_word = starts.astype(np.int64) + HEAD.itemsize + 6 * heads["exceptions"].astype(np.int64)
    out = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        which = np.flatnonzero(heads["width"] == width)
        words = [np.frombuffer(data, "<u4", 32 * width, at) for at in first_word[which].tolist()]
        out[which] = unpack(np.array(words, np.uint32).reshape(len(which), width, 32), width)
    for k in np.flatnonzero(heads["exceptions"]).tolist():
        n, at = int(heads["exceptions"][k]), int(starts[k]) + HEAD.itemsize
        out[k, np.frombuffer(data, "<u2", n, at)] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return (out + heads["low"][:, None]).reshape(-1)


def encode_file(ids: np.ndarray, documents: np.ndarray) -> bytes:
    """A whole token file."""
    blocks = encode_ids(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8")
    tail = np.array([len(blocks), len(documents)], "<u8").tobytes() + MAGIC
    return b"".join((*blocks, starts.tobytes(), documents.astype(DOCUMENT).tobytes(), tail))


def decode_file(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(token ids, documents) of a token file."""
    if data[-8:] != MAGIC:
        raise ValueError("not a token file")
    n_blocks, n_documents = np.frombuffer(data, "<u8", 2, len(data) - 24).tolist()
    at = len(data) - 24 - DOCUMENT.itemsize * n_documents
    documents = np.frombuffer(data, DOCUMENT, n_documents, at)
    starts = np.frombuffer(data, "<u8", n_blocks, at - 8 * n_blocks)
    return decode_ids(data, starts)[: int(documents["tokens"].sum())], documents


#: The character that byte-level vocabularies use for a byte: printable ones stand for
#: themselves, the others for the code points from 256 on, in ascending order.
_ODD_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(_ODD_BYTES)}
#: Lower-case Latin letters in UTF-8: the vocabulary's normalising and splitting leave such a word as it is.
_LETTER = rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])"
_WORD = re.compile(_LETTER + rb"+").fullmatch
_WORD_AND_MARKS = re.compile(rb"(.*" + _LETTER + rb")([.,;:!?)]+)", re.S).fullmatch


class WordIds(dict):
    """Token ids (as bytes) of white-space separated pieces, each encoded once.

    For vocabularies that drop white space and never join tokens across it, a
    text's ids are those of its pieces in turn. Plain words skip the tokenizer's
    normalising, and a word is cut from the marks behind it, since a token never
    holds both. The store starts anew beyond ``most`` pieces.
    """

    def __init__(self, tokenizer_path: str, most: int = 1_500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_path), most
        self.model = self.tokenizer.model

    def __missing__(self, piece: bytes) -> bytes:
        if _WORD(piece):
            tokens = self.model.tokenize(piece.decode("latin-1").translate(BYTE_CHARACTERS))
            ids = [t.id for t in tokens]
        elif parts := _WORD_AND_MARKS(piece):
            self[piece] = found = self[parts[1]] + self[parts[2]]
            return found
        else:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        data = text.encode()
        # Special tokens such as <|endoftext|> are found before lower-casing, so such texts keep their case.
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


@functools.cache
def worker_word_ids(tokenizer_path: str) -> WordIds:
    """The store of this Python worker, kept from task to task."""
    return WordIds(tokenizer_path)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_tokens: int = 4_000_000,
) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files in ascending id order.

    Returns the files that count: ``part``, ``file`` (its place in the part),
    ``path``, ``n_docs`` and ``n_tokens``. Documents are range-partitioned by id,
    so parts follow each other; a file is closed after ``file_tokens`` tokens, so
    no task holds more than a file and one document. A repeated task writes new
    names, and only the finished one is listed. Null texts are empty and still
    get the end id; rows without an id are left out; repeated ids are all kept,
    side by side. The vocabulary must drop white space.
    """
    uri = arrow_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = worker_word_ids(tokenizer_path)
        store, root = fs.FileSystem.from_uri(uri)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        held: list[bytes] = []
        documents: list[tuple[int, int]] = []
        size = written = 0

        def close() -> pa.RecordBatch:
            nonlocal held, documents, size, written
            name = f"{root}/{part:06d}-{written:06d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(name) as out:
                out.write(encode_file(np.frombuffer(b"".join(held), "<u4"), np.array(documents, DOCUMENT)))
            row = {"part": [part], "file": [written], "path": [name], "n_docs": [len(documents)], "n_tokens": [size]}
            held, documents, size, written = [], [], 0, written + 1
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                held.append(ids)
                documents.append((doc_id, len(ids) // 4))
                size += len(ids) // 4
                if size >= file_tokens:
                    yield close()
        if documents:
            yield close()

    store, root = fs.FileSystem.from_uri(uri)
    store.create_dir(root)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "part long, file long, path string, n_docs long, n_tokens long")
    return cut_lineage(files, "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read listed token files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    ``start`` counts the ids of all documents before it, over all files. The
    files' totals are added up first (one row a file), so every file is read by
    itself.
    """
    uri = arrow_uri(files.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(path) as source:
                    ids, documents = decode_file(source.read())
                ends = np.cumsum(documents["tokens"])
                starts = ends - documents["tokens"]
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": documents["id"], "start": before + starts, "n_tokens": documents["tokens"], "ids_crc32": pa.array(crc, pa.int64())}
                )

    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = parts.select("part", before.alias("part_before"))
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("file")) - F.col("n_tokens")
    placed = files.withColumn("in_part", in_part).join(parts, "part")
    placed = placed.select("path", (F.col("in_part") + F.col("part_before")).alias("before"))
    # A row stands for a whole file, so the rows are spread by count and not joined for being few bytes.
    placed = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_path: str, end_id: int, **columns: str) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return what the files hold."""
    folder = fresh_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id, **columns), folder)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
