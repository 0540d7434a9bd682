"""Near-duplicate documents by SimHash fingerprints and a binary trie join.

A fingerprint bit is the majority vote of a document's word shingles. Documents
are linked when their fingerprints differ in few bits, and linked documents form
a group. Equal fingerprints are joined first, so copies cost one entry.

Two fingerprints within ``d`` bits agree on at least one of ``d + 1`` blocks of
bits. For each block the fingerprints are turned so that this block leads, dealt
out by it and sorted: a sorted run is a binary trie whose node is a range of
rows. Pairs of nodes are followed downwards together from where the block ends,
adding up the bits in which they differ, and dropped once those exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.components import connected_components
from paystrata.operators.lineage import cut_lineage

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is
    one shingle. A bit is set if more than half of the XXH64 values have it.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(1, len(tokens) - words + 1)].tolist()
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(BITS, np.int64), len(starts)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def trie_links(keys: np.ndarray, agreed: int, distance: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (positions) that connect all ``keys`` within ``distance`` bits that agree on the first ``agreed`` bits.

    ``keys`` are ascending and distinct. A pair of nodes whose keys must all lie
    within the distance is linked by a chain instead of by all pairs: each row of
    one side with the first of the other. At most ``most`` node pairs are
    followed at a time; the others wait.
    """
    top = keys >> np.uint64(BITS - agreed) if agreed else np.zeros_like(keys)
    lo = np.flatnonzero(np.append(True, top[1:] != top[:-1])) if len(keys) else np.zeros(0, np.int64)
    hi = np.append(lo[1:], len(keys)) if len(keys) else lo
    own = hi - lo > 1
    waiting = [(agreed, lo[own], hi[own], lo[own], hi[own], np.zeros(own.sum(), np.int64))]
    while waiting:
        depth, lo1, hi1, lo2, hi2, differ = waiting.pop()
        if len(lo1) > most:
            half = len(lo1) // 2
            waiting.append((depth, lo1[half:], hi1[half:], lo2[half:], hi2[half:], differ[half:]))
            waiting.append((depth, lo1[:half], hi1[:half], lo2[:half], hi2[:half], differ[:half]))
            continue
        single = (hi1 - lo1 == 1) & (hi2 - lo2 == 1)
        a, b = lo1[single], lo2[single]
        near = np.bitwise_count(keys[a] ^ keys[b]) <= distance
        yield a[near], b[near]
        sure = ~single & (differ + BITS - depth <= distance)
        for a1, b1, a2, b2 in zip(lo1[sure], hi1[sure], lo2[sure], hi2[sure]):
            yield np.arange(a1, b1), np.full(b1 - a1, a2)
            yield np.arange(a2, b2), np.full(b2 - a2, a1)
        on = ~single & ~sure
        if not on.any():
            continue
        lo1, hi1, lo2, hi2, differ = lo1[on], hi1[on], lo2[on], hi2[on], differ[on]
        bit = np.uint64(1 << (BITS - 1 - depth))
        below = np.uint64((1 << (BITS - depth)) - 1)
        mid1 = np.searchsorted(keys, (keys[lo1] & ~below) | bit)
        mid2 = np.searchsorted(keys, (keys[lo2] & ~below) | bit)
        own = lo1 == lo2
        children = (
            (lo1, mid1, lo2, mid2, differ, own),
            (mid1, hi1, mid2, hi2, differ, own),
            (lo1, mid1, mid2, hi2, differ + 1, np.zeros_like(own)),
            (mid1[~own], hi1[~own], lo2[~own], mid2[~own], differ[~own] + 1, own[~own]),
        )
        kept = []
        for l1, h1, l2, h2, d, same in children:
            keep = (h1 > l1) & (h2 > l2) & (d <= distance) & ~(same & (h1 - l1 == 1))
            kept.append([x[keep] for x in (l1, h1, l2, h2, d)])
        waiting.append((depth + 1, *(np.concatenate(x) for x in zip(*kept))))


def _smallest_linked(ids: np.ndarray, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For every row the smallest id it reaches over ``links``."""
    parent = np.arange(len(ids))
    rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        # Pairs that already hang on one node need no further look.
        fresh = parent[a] != parent[b]
        for x, y in zip(a[fresh].tolist(), b[fresh].tolist()):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y, key=rank.__getitem__)] = min(x, y, key=rank.__getitem__)
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return ids[parent]


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all ids whose fingerprints lie within ``distance`` bits.

    ``prints`` has distinct ``fingerprint`` (long) and ``id``. A task links its
    rows to the smallest id they reach within it, so a dense group costs one
    link for each member and block.
    """
    edges = [round(k * BITS / (distance + 1)) for k in range(distance + 2)]
    turned = [
        F.struct(
            F.lit(k).alias("block"),
            F.lit(edges[k + 1] - edges[k]).alias("agreed"),
            (F.shiftleft("fingerprint", edges[k]).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - edges[k])) if edges[k] else F.col("fingerprint")).alias("key"),
        )
        for k in range(distance + 1)
    ]
    rows = prints.select("id", F.explode(F.array(*turned)).alias("t")).select("id", "t.*")
    lead = F.expr("shiftrightunsigned(key, 64 - agreed)")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, None) if (batches := list(batches)) else None
        if table is None:
            return
        ids, blocks, agreed = (table.column(c).to_numpy() for c in ("id", "block", "agreed"))
        keys = table.column("key").to_numpy().view(np.uint64)
        for block in np.unique(blocks):
            own = np.flatnonzero(blocks == block)
            own = own[np.argsort(keys[own])]
            least = _smallest_linked(ids[own], trie_links(keys[own], int(agreed[own[0]]), distance))
            far = least != ids[own]
            yield pa.RecordBatch.from_arrays([pa.array(ids[own][far]), pa.array(least[far])], ["a", "b"])

    return rows.repartition("block", lead).mapInArrow(link, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row with an id.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``distance`` bits. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Repeated rows come out as often as they
    go in; rows without an id are left out; an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    prints = cut_lineage(rows.select("doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")), "fingerprints")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    # A repeated id may have two texts, hence two fingerprints: its rows are one node.
    found = connected_components(near_fingerprints(distinct, distance))
    groups = distinct.join(found, distinct["id"] == found["node"], "left")
    groups = groups.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
