"""Removal of long byte strings that occur more than once in a corpus.

The method refines buckets of suffixes as suffix-array construction by bucket
pointers does, up to the depth that matters. At first, suffixes share a bucket if
they begin with the same short gram; suffixes alone in their bucket are settled.
Every further round takes up only what is still open, with the bucket of a longer
gram at a later offset, until the grams are as long as the strings sought.

Not every suffix needs a bucket of its own. Of all grams inside a string, the one
with the smallest hash stands for it, at whatever place it has there. Equal strings
have equal ones, and neighbouring strings mostly share theirs, so a round handles
*runs* of neighbouring starts: a run whose whole surroundings occur twice is
repeated throughout, a run whose gram is unique has no repeated string, and only
the runs at the edges of repeated passages go to the next round.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is one row: ``bucket`` and ``whole`` (hashes of its gram and of all its bytes), the
#: document's ``key``, first start and number of starts, and its state.
RUN = "bucket long, whole long, key long, start long, length long, state int"
SINGLE, SEVERAL, REPEATED, OPEN = range(4)
SEGMENT = 1 << 20  # starts handled at a time; their number takes 20 bits
_ODD = 0x9E3779B97F4A7C15


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and the powers of an odd number and of its inverse modulo 2**64."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
    powers = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        row = np.ones(SEGMENT + 4096, np.uint64)
        done = 1
        while done < len(row):
            more = min(done, len(row) - done)
            row[done : done + more] = row[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        powers.append(row)
    return values, *powers


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each ``gram`` neighbouring bytes."""
    values, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    out = (sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def cut_runs(text: bytes, first: int, n: int, gram: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, start, length) of the runs among the ``n`` strings of ``size`` bytes from ``first`` on.

    A run's strings share the smallest gram hash, the leftmost of equal ones.
    """
    found = []
    for at in range(first, first + n, SEGMENT):
        count = min(SEGMENT, first + n - at)
        hashes = gram_hashes(np.frombuffer(text, np.uint8, count + size - 1, at), gram)
        width = size - gram + 1
        # The hash's high bits, then the place: the minimum names its own position.
        ranked = (hashes & ~np.uint64(2 * SEGMENT - 1)) | np.arange(len(hashes), dtype=np.uint64)
        rows = np.append(ranked, np.full(-len(ranked) % width, (1 << 64) - 1, np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()[width - 1 : width - 1 + count]
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
        least = (np.minimum(ahead, behind) & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        found.append((hashes[least[start]].view(np.int64), at + start, np.diff(np.append(start, count))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in RUN.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names)


def _meet_locally(runs: list[np.ndarray]) -> pa.RecordBatch:
    """What a task can tell by itself, so that no bucket gathers a row from every document.

    Runs with equal bytes within the task are repeated, and one row of them is
    enough for others to see. Of a bucket with more than two kinds of runs, two
    are sent on and the others stay open.
    """
    bucket, whole, key, start, length = runs
    order = np.lexsort((whole, bucket))
    bucket, whole, key, start, length = (x[order] for x in (bucket, whole, key, start, length))
    new_bucket = np.append(True, bucket[1:] != bucket[:-1])
    new_whole = new_bucket | np.append(True, whole[1:] != whole[:-1])
    kind = np.cumsum(new_whole) - 1
    several = np.bincount(kind)[kind] > 1
    nth = kind - kind[np.flatnonzero(new_bucket)][np.cumsum(new_bucket) - 1]
    sent = new_whole & (nth < 2)
    left_open = new_whole & (nth >= 2)
    parts = ((sent, np.where(several, SEVERAL, SINGLE)), (several, None), (left_open, None))
    columns = []
    for (rows, state), fixed in zip(parts, (None, REPEATED, OPEN)):
        n = int(rows.sum())
        # Settled rows are dealt out by document; nothing has to meet them.
        own = (bucket[rows], whole[rows]) if fixed is None else (key[rows] ^ start[rows], np.zeros(n, np.int64))
        columns.append((*own, key[rows], start[rows], length[rows], state[rows] if fixed is None else np.full(n, fixed)))
    return _batch(*(np.concatenate(x) for x in zip(*columns)))


def _joined(ranges: list[dict]) -> Iterator[tuple[int, int]]:
    """(start, length) of the repeated ones of ``ranges``, neighbouring ones as one."""
    begin = end = None
    for first, stop in sorted((r["start"], r["start"] + r["length"]) for r in ranges if r["state"] == REPEATED):
        if begin is not None and first <= end:
            end = max(end, stop)
            continue
        if begin is not None:
            yield begin, end - begin
        begin, end = first, stop
    if begin is not None:
        yield begin, end - begin


def _find_runs(batches: Iterator[pa.RecordBatch], gram: int, size: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc_id, text, ranges) to runs; without ranges the whole text is open."""
    held: list[tuple[np.ndarray, ...]] = []
    count = 0
    for batch in batches:
        done: list[tuple[int, int, int]] = []
        ranges = batch.column(3).to_pylist() if batch.num_columns > 3 else [None] * batch.num_rows
        for key, text, own in zip(batch.column(0).to_pylist(), batch.column(2), ranges):
            text = text.as_py().encode()
            if own is None:
                own = [{"start": 0, "length": len(text) - size + 1, "state": OPEN}]
            done.extend((key, first, n) for first, n in _joined(own))
            for part in own:
                first, n = part["start"], part["length"]
                if part["state"] == OPEN and n > 0:
                    bucket, start, length = cut_runs(text, first, n, gram, size)
                    ends = (start + length + size - 1).tolist()
                    digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), ends)]
                    whole = np.array(digests, np.uint64).view(np.int64)
                    held.append((bucket, whole, np.full(len(start), key), start, length))
                    count += len(start)
            if count >= most:
                yield _meet_locally([np.concatenate(x) for x in zip(*held)])
                held, count = [], 0
        if done:
            key, start, length = np.array(done, np.int64).T
            yield _batch(key ^ start, np.zeros_like(key), key, start, length, np.full(len(key), REPEATED))
    if held:
        yield _meet_locally([np.concatenate(x) for x in zip(*held)])


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that met by bucket: repeated ones and those still open; unique ones are dropped."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    columns = [np.concatenate([b.column(k).to_numpy() for b in held]) for k in range(6)]
    known = columns[5] >= REPEATED
    yield _batch(*(c[known] for c in columns))
    bucket, whole, key, start, length, state = (c[~known] for c in columns)
    if not len(bucket):
        return
    order = np.lexsort((state, whole, bucket))
    bucket, whole, key, start, length, state = (x[order] for x in (bucket, whole, key, start, length, state))
    new_bucket = np.append(True, bucket[1:] != bucket[:-1])
    new_whole = new_bucket | np.append(True, whole[1:] != whole[:-1])
    group, kind = np.cumsum(new_bucket) - 1, np.cumsum(new_whole) - 1
    repeated = (np.bincount(kind)[kind] > 1) | (np.bincount(kind, state == SEVERAL)[kind] > 0)
    mixed = np.bincount(group, new_whole)[group] > 1
    # One of each kind goes on in a mixed bucket, so that open runs can meet the repeated ones again.
    for rows, value in ((repeated, REPEATED), (mixed & new_whole, OPEN)):
        yield _batch(*(c[rows] for c in (bucket, whole, key, start, length)), np.full(int(rows.sum()), value))


def _remove(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, ranges) to what stays of each text."""
    for batch in batches:
        out = []
        for text, own in zip(batch.column(1), batch.column(2).to_pylist()):
            text, kept, removed, spans, at = text.as_py().encode(), hashlib.sha256(), 0, 0, 0
            pieces = []
            for first, n in _joined(own or ()):
                end = first + n + size - 1
                if first > at or not spans:
                    pieces.append(text[at:first])
                    spans += 1
                removed += end - max(at, first)
                at = end
            pieces.append(text[at:])
            rest = b"".join(pieces)
            kept.update(rest)
            out.append((len(text), removed, spans, kept.hexdigest(), rest))
        names = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        made = [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * 5, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", *names])


def remove_repeated(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200, grams: tuple[int, ...] = (100, 180)
) -> DataFrame:
    """``docs`` without the bytes covered by a string of ``size`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept`` (the remaining bytes, which may break a
    character). Copies in the same document count, overlapping ones too, and
    strings never cross documents. ``grams`` are the lengths of the rounds before
    the last. Null texts are empty; rows without an id are left out; repeated
    rows repeat each other and so lose all long strings.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.where("doc_id IS NOT NULL").withColumn("key", F.xxhash64("doc_id", "text")).where("key IS NOT NULL")
    # Every round selects the same columns of the texts, so one exchange of them serves all.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.repartition(partitions, "key")
    ranges = None
    for gram in (*grams, size):
        found = texts.select("key", "doc_id", "text")
        if ranges is not None:
            found = texts.join(ranges, "key").select("key", "doc_id", "text", "ranges")
        runs = found.mapInArrow(functools.partial(_find_runs, gram=gram, size=size), RUN)
        runs = runs.repartition(partitions, "bucket").mapInArrow(_settle_runs, RUN)
        ranges = runs.groupBy("key").agg(F.collect_list(F.struct("start", "length", "state")).alias("ranges"))
    left = texts.join(ranges, "key", "left").select("doc_id", "text", "ranges")
    return left.mapInArrow(
        functools.partial(_remove, size=size),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
