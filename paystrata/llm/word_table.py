"""BPE encoding through a table of distinct words, and decoding back.

Texts are read in blocks of a few million words. A block holds its texts as word
numbers and lists each of its distinct words once, cut into parts by a hash of the
word. The lists of all blocks meet part by part, where every distinct word is
encoded once. Its ids go back to the place in the list that asked for them, and the
texts are put together from there. Only short lists and numbers are shuffled,
never texts.

Decoding looks the piece of every id up in the vocabulary's piece table.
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
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystrata.session import fresh_folder

#: Between a Latin letter and the closing marks behind it: no token spans that border.
_BEFORE_MARKS = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\x9f-\xb6\xb8-\xbf]))(?=[.,;:!?)]+(?:\s|$))")


def split_words(text: str) -> list[bytes]:
    """The words of a text, which a vocabulary that lower-cases and drops white space encodes one by one."""
    data = text.encode()
    # Special tokens such as <|endoftext|> are found before lower-casing, so such texts keep their case.
    return _BEFORE_MARKS.sub(b" ", data if b"<|" in data else data.lower()).split()


@functools.cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<u4").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4")


def _blocks(docs: DataFrame, block_words: int, parts: int) -> DataFrame:
    """Texts in blocks: ``block``, its distinct words in ``parts`` sorted ``lists``, and the word numbers of its documents."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        words: dict[bytes, int] = {}
        ids, texts = [], []
        size = 0

        def close() -> pa.RecordBatch:
            lists: list[list[bytes]] = [[] for _ in range(parts)]
            for word in sorted(words):
                lists[zlib.crc32(word) % parts].append(word)
            place = np.empty(len(words), np.uint32)
            place[[words[word] for own in lists for word in own]] = np.arange(len(words))
            row = {
                "block": [block],
                "lists": pa.array([[zstandard.compress(b" ".join(own), 3) for own in lists]], pa.list_(pa.binary())),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([list(map(len, texts))], pa.list_(pa.int32())),
                "numbers": [_packed(place[np.concatenate(texts)])],
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = split_words(text.as_py())
                for word in set(own).difference(words):
                    words[word] = len(words)
                ids.append(doc_id)
                texts.append(np.fromiter(map(words.__getitem__, own), np.uint32, len(own)))
                size += len(own)
                if size >= block_words:
                    yield close()
                    block, words, ids, texts, size = block + 1, {}, [], [], 0
        if ids:
            yield close()

    return docs.mapInArrow(number, "block long, lists array<binary>, doc_ids array<long>, sizes array<int>, numbers binary")


def _stored_by_block(blocks: DataFrame) -> DataFrame:
    """Write the blocks once, in buckets, so that joining them by block moves only what is joined to them."""
    spark = blocks.sparkSession
    name = f"word_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").saveAsTable(name, path=fresh_folder(spark, "word-blocks"))
    stored = spark.table(name).select("*")
    stored.schema  # resolved before the name goes; the files stay
    spark.sql(f"DROP TABLE {name}")
    return stored


def _encode_lists(tokenizer_path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for block, part, words in zip(*(batch.column(k).to_pylist() for k in range(3))):
                own = zstandard.decompress(words).split()
                new = [word for word in own if word not in known]
                found = _tokenizer(tokenizer_path).encode_batch([word.decode() for word in new], add_special_tokens=False)
                known.update(zip(new, (np.array(x.ids, np.uint32) for x in found)))
                ids = [known[word] for word in own]
                counts = np.fromiter(map(len, ids), np.uint32, len(ids))
                row = {"block": [block], "part": [part], "counts": [_packed(counts)], "ids": [_packed(np.concatenate([*ids, counts[:0]]))]}
                yield pa.RecordBatch.from_pydict(row, pa.schema({"block": pa.int64(), "part": pa.int32(), "counts": pa.binary(), "ids": pa.binary()}))

    return encode


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of a block's documents from their word numbers and the ids of its words."""
    for batch in batches:
        for doc_ids, sizes, numbers, answers in zip(*(batch.column(k) for k in range(4))):
            answers = sorted(answers.as_py(), key=lambda x: x["part"])
            counts = np.concatenate([_unpacked(x["counts"]) for x in answers]).astype(np.int64)
            word_ids = np.concatenate([_unpacked(x["ids"]) for x in answers]).astype(np.int32)
            starts = np.cumsum(counts) - counts
            each = _unpacked(numbers.as_py())
            ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
            # Some documents at a time keep the rows that leave the task small.
            for first in range(0, len(ends), 500):
                last = ends[first : first + 500]
                before = ends[first - 1] if first else 0
                own = each[before : last[-1]]
                lengths = counts[own]
                done = np.cumsum(lengths)
                at = np.repeat(starts[own] - (done - lengths), lengths) + np.arange(done[-1] if len(done) else 0)
                offsets = np.concatenate([[0], done])[np.concatenate([[0], last - before])].astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(word_ids[at]))
                yield pa.RecordBatch.from_arrays([doc_ids.values.slice(first, 500), ids], ["doc_id", "ids"])


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", block_words: int = 1_500_000
) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, without special tokens around them.

    Null and empty texts have no ids. Repeated rows and ids, and rows without an
    id, are all kept, each with the ids of its own text. A very long text makes
    a block of its own. Other columns are not read. An empty table gives none.
    A task holds a block of ``block_words`` words, or one part of all distinct words.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = _stored_by_block(_blocks(texts, block_words, parts=4 * tasks))
    lists = blocks.select("block", F.posexplode("lists").alias("part", "words")).repartition(tasks, "part")
    answers = lists.mapInArrow(_encode_lists(tokenizer_path), "block long, part int, counts binary, ids binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("part", "counts", "ids")).alias("answers"))
    whole = blocks.select("block", "doc_ids", "sizes", "numbers").join(answers, "block").drop("block")
    return whole.mapInArrow(_put_together, "doc_id long, ids array<int>")


@functools.cache
def _pieces(tokenizer_path: str) -> pa.Array:
    """The vocabulary's pieces in order of their ids."""
    pieces = {n: piece for piece, n in _tokenizer(tokenizer_path).get_vocab(with_added_tokens=True).items()}
    return pa.array([pieces.get(n) for n in range(max(pieces) + 1)], pa.large_string())


def with_decoded(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the pieces of all its ids, joined by spaces.

    For vocabularies without a decoding step of their own. Special tokens are
    kept. Null ids give null, as do ids between the vocabulary's; larger ones fail.
    """
    if _tokenizer(tokenizer_path).decoder is not None:
        raise ValueError("the vocabulary has a decoding step of its own")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                own = batch.slice(first, 500)
                ids = own.column(ids_col)
                ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0)).to_numpy()
                pieces = _pieces(tokenizer_path).take(ids.flatten())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pieces)
                text = pc.if_else(ids.is_valid(), pc.binary_join(lists, pa.scalar(" ", pa.large_string())), None)
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), text.cast(pa.string())], [*kept, "decoded"])

    kept = [c for c in encoded.columns if c != "decoded"]
    return encoded.select(kept).mapInArrow(decode, T.StructType([*encoded.select(kept).schema.fields, T.StructField("decoded", T.StringType())]))
