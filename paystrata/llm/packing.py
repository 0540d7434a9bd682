"""Best-fit packing of documents into training sequences.

Documents longer than a sequence fill whole sequences first; what is left over is
packed together. A piece goes into the open bin with the least room that still
fits it, holds no document of the same duplicate cluster, and is not yet full of
its source. Bins are kept in order of their room and carry a bitmap of
their sources and one of their clusters; the search starts at the first bin with
enough room and moves on to the next larger one until both bitmaps allow it.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_fit(
    sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, per_source: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece, largest pieces first.

    ``sources`` and ``clusters`` are small numbers from 0; -1 conflicts with
    nothing. A bin's bitmaps have one bit for each cluster and ``per_source`` bits
    for each source, set one after the other.
    """
    room: list[int] = []  # ascending, beside the bin numbers and bitmaps
    bins: list[int] = []
    taken: list[int] = []
    shift, full = per_source * (int(sources.max(initial=-1)) + 1), (1 << per_source) - 1
    placed, offsets, opened = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size, source, cluster = int(sizes[k]), int(sources[k]), int(clusters[k])
        same = 1 << shift + cluster if cluster >= 0 else 0
        low, most = max(0, source) * per_source, full if source >= 0 else -1
        at = bisect_left(room, size)
        while at < len(room) and (taken[at] & same or taken[at] >> low & full == most):
            at += 1
        if at < len(room):
            left, number, held = room.pop(at), bins.pop(at), taken.pop(at)
        else:
            left, number, held, opened = capacity, opened, 0, opened + 1
        placed[k], offsets[k] = number, capacity - left
        if left > size:
            to = bisect_left(room, left - size)
            room.insert(to, left - size)
            bins.insert(to, number)
            used = held >> low & full
            taken.insert(to, held | same | ((used + 1) << low if source >= 0 else 0))
    return placed, offsets


def pack_documents(
    docs: DataFrame,
    capacity: int,
    size_col: str,
    id_col: str = "doc_id",
    source_col: str = "source",
    cluster_col: str | None = None,
    per_source: int = 2,
    lot_pieces: int = 4096,
) -> DataFrame:
    """Where every document lies: ``doc_id``, ``piece``, ``doc_offset``, ``n_tokens``, ``lot``, ``bin`` and ``bin_offset``.

    A sequence is named by ``lot`` and ``bin`` and holds up to ``capacity``
    tokens, at most ``per_source`` of them last pieces from one source and one from
    a duplicate cluster. Documents are dealt at random into lots of about ``lot_pieces``, and
    each lot is packed by itself, so a task holds one lot of numbers whatever the
    size of the corpus; a lot leaves a few of its last bins partly empty. Whole
    sequences of a long document are its first pieces, in bins of their own with
    negative numbers. Null sources and clusters conflict with nothing. Documents
    without tokens and rows without an id have no place; repeated rows are packed
    as often as they occur.
    """
    cluster = F.xxhash64(cluster_col) if cluster_col else F.lit(None).cast("long")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(size_col).cast("long").alias("size"),
        F.xxhash64(source_col).alias("source") if source_col else F.lit(None).cast("long").alias("source"),
        cluster.alias("cluster"),
        (F.col(source_col).isNull() if source_col else F.lit(True)).alias("no_source"),
        (F.col(cluster_col).isNull() if cluster_col else F.lit(True)).alias("no_cluster"),
    ).where("doc_id IS NOT NULL AND size > 0")
    lots = max(1, math.ceil(rows.count() / lot_pieces))
    rows = rows.withColumn("lot", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(lots)))

    def pack(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["doc_id", "size"], ignore_index=True)
        whole, rest = lot["size"].to_numpy() // capacity, lot["size"].to_numpy() % capacity
        numbers = []
        for name in ("source", "cluster"):
            codes = pd.factorize(lot[name])[0]
            numbers.append(np.where(lot[f"no_{name}"], -1, codes)[rest > 0])
        bins, offsets = best_fit(rest[rest > 0], *numbers, capacity, per_source)
        last = pd.DataFrame({"doc": np.flatnonzero(rest > 0), "piece": whole[rest > 0], "n_tokens": rest[rest > 0], "bin": bins, "bin_offset": offsets})
        doc = np.repeat(np.arange(len(lot)), whole)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
        full = pd.DataFrame({"doc": doc, "piece": piece, "n_tokens": capacity, "bin": -1 - np.arange(len(doc)), "bin_offset": 0})
        out = pd.concat([full, last], ignore_index=True)
        out["doc_id"], out["lot"], out["doc_offset"] = lot["doc_id"].to_numpy()[out["doc"]], lot["lot"].iloc[0], out["piece"] * capacity
        return out[["doc_id", "piece", "doc_offset", "n_tokens", "lot", "bin", "bin_offset"]]

    return rows.groupBy("lot").applyInPandas(
        pack, "doc_id long, piece long, doc_offset long, n_tokens long, lot long, bin long, bin_offset long"
    )
