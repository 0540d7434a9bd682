"""The tree of common beginnings of conversations.

A node stands for the first turns that some conversations share. Every turn
becomes a 128-bit id, and conversations are dealt to shards by ranges of their id
sequences. A shard lays its ids out as a padded matrix, a few columns at a time,
and sorts the rows. Where a row differs from the one above in any column so far, a
node starts; every depth is then summed up between these starts.

Only the nodes above a shard's first and last row can reach into other shards.
Their parts are added up afterwards, two paths for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage

#: Columns of the matrix that are sorted at a time.
WIDTH = 8
NODE = {
    "key": pa.binary(), "parent_key": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(), "size": pa.int64(), "first_end": pa.int64(), "ends": pa.binary(),
}


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, its turns' ids one after the other as ``path``, and the bytes of their texts as ``sizes``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    same = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", same.alias("id"), F.octet_length(text).alias("size"))
    found = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    found = found.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.size").alias("sizes"))
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    return ids.join(found, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes")
    )


def _added(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.int64)
    np.add.at(out, places, values)
    return out


def _levels(conv: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[dict[str, np.ndarray]]]:
    """The rows in order of their sequences, and the nodes of every depth.

    ``ids`` (two numbers a turn) and ``sizes`` hold the turns of all rows one after the other.
    """
    offsets = np.cumsum(lengths) - lengths
    rows = np.lexsort((conv, lengths > 0))
    new = np.zeros(len(rows), bool)
    levels = [{"start": np.zeros(1, np.int64), "n": np.array([len(rows)]), "conv": np.array([conv.min()]), "parent": np.zeros(1, np.int64), "size": np.zeros(1, np.int64)}]
    for first in range(0, int(lengths.max()), WIDTH):
        live = np.flatnonzero(lengths[rows] > first)
        own = rows[live]
        matrix = np.zeros((len(own), WIDTH, 2), np.uint64)
        for k in range(WIDTH):
            on = lengths[own] > first + k
            matrix[on, k] = ids[offsets[own[on]] + first + k]
        group = np.cumsum(new)[live]
        # Sequences that end come before longer ones, and equal ones stand in order of their conversations.
        columns = matrix.reshape(len(own), -1).T[::-1]
        order = np.lexsort((conv[own], lengths[own] > first + WIDTH, *columns, group))
        own, matrix, group = own[order], matrix[order], group[order]
        rows[live] = own
        differs = np.ones((len(own), WIDTH + 1), bool)
        differs[1:, 0] = group[1:] != group[:-1]
        differs[1:, 1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        differs = np.logical_or.accumulate(differs, axis=1)[:, 1:]
        new[live] = differs[:, -1]
        for k in range(min(WIDTH, int(lengths.max()) - first)):
            on = np.flatnonzero(lengths[own] > first + k)
            starts = np.flatnonzero(differs[on, k])
            at = live[on[starts]]
            levels.append(
                {
                    "start": at,
                    "n": np.diff(np.append(starts, len(on))),
                    "conv": np.minimum.reduceat(conv[own[on]], starts),
                    "parent": np.searchsorted(levels[-1]["start"], at, side="right") - 1,
                    "size": sizes[offsets[own[on[starts]]] + first + k],
                }
            )
    return rows, levels


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A key for every beginning of a sequence, the empty one included."""
    digest = hashlib.sha256()
    keys = [digest.digest()[:16]]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.digest()[:16])
    return keys


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, deepest first; those with a ``key`` are parts that other shards may add to.

    Parts count only what hangs below them on whole nodes.
    """
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    conv = table.column("conv_id").to_numpy()
    ids = np.frombuffer(b"".join(table.column("path").to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
    sizes = table.column("sizes").combine_chunks()
    lengths, sizes = sizes.value_lengths().to_numpy().astype(np.int64), sizes.flatten().to_numpy().astype(np.int64)
    rows, levels = _levels(conv, lengths, ids, sizes)
    offsets = np.cumsum(lengths) - lengths
    edges = [(_path_keys(ids[offsets[r] : offsets[r] + lengths[r]]), at) for r, at in ((rows[0], 0), (rows[-1], -1))]
    sorted_conv, sorted_lengths = conv[rows], lengths[rows]

    below = {"n": np.zeros(0, np.int64), "leaves": np.zeros(0, np.int64), "saved": np.zeros(0, np.int64), "parent": np.zeros(0, np.int64)}
    for depth in range(len(levels) - 1, -1, -1):
        level = levels.pop()
        n = len(level["start"])
        keys: list[bytes | None] = [None] * n
        for path, at in edges:
            if depth < len(path):
                keys[at] = path[depth]
        whole = np.array([k is None for k in keys])
        children, leaves, saved = (_added(below["parent"], below[c], n) for c in ("n", "leaves", "saved"))
        leaves += whole & (children == 0)
        saved += whole * (level["n"] - 1) * level["size"]

        # Conversations that end in a node are the first rows of its range.
        ending = np.flatnonzero(sorted_lengths == depth)
        of_node = np.searchsorted(level["start"], ending, side="right") - 1
        first_end: list[int | None] = [None] * n
        ends: list[bytes | None] = [None] * n
        cuts = np.flatnonzero(np.diff(of_node, prepend=-1))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ending)]):
            node = of_node[a]
            members = sorted_conv[ending[a:b]].tolist()
            text = ",".join(map(str, members)).encode()
            first_end[node], ends[node] = members[0], hashlib.sha256(text).digest() if whole[node] else text

        parent_keys: list[bytes | None] = [None] * n
        parent_conv = None
        if depth:
            above = [None] * len(levels[-1]["start"])
            for path, at in edges:
                if depth - 1 < len(path):
                    above[at] = path[depth - 1]
            parent_keys = [above[p] for p in level["parent"].tolist()]
            parent_conv = levels[-1]["conv"][level["parent"]]
        values = (keys, parent_keys, np.full(n, depth), level["conv"], parent_conv if depth else [None] * n, level["n"], children, leaves, saved, level["size"], first_end, ends)
        yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, NODE.values())], list(NODE))
        below = {"n": np.ones(whole.sum(), np.int64), "leaves": leaves[whole], "saved": saved[whole], "parent": level["parent"][whole]}


def _whole_paths(nodes: pd.DataFrame) -> pd.DataFrame:
    """Finish the recombined nodes: add what hangs below them on each other, from the deepest up."""
    nodes = nodes.sort_values("depth", kind="stable").reset_index(drop=True)
    place = {key: k for k, key in enumerate(nodes["key"])}
    parent = np.array([place.get(key, -1) for key in nodes["parent_key"]])
    children, leaves, saved = (nodes[c].to_numpy(np.int64).copy() for c in ("n_children", "n_leaves", "saved"))
    own = (nodes["n_convs"].to_numpy() - 1) * nodes["size"].to_numpy()
    for k in range(len(nodes) - 1, -1, -1):
        leaves[k] += children[k] == 0
        saved[k] += own[k]
        if parent[k] >= 0:
            children[parent[k]] += 1
            leaves[parent[k]] += leaves[k]
            saved[parent[k]] += saved[k]
    above = nodes["conv_id"].to_numpy()[parent]
    parents = pd.Series(above).astype("Int64").mask(parent < 0)
    return nodes.assign(n_children=children, n_leaves=leaves, saved=saved, parent_conv_id=parents)[["key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]]


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its sorted pieces, joined by commas."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        for own, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends": [digest.digest()]})
                key, digest = own, hashlib.sha256()
            digest.update(piece)
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [digest.digest()]})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1_000_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` its number
    of turns, ``parent_conv_id`` the parent's ``conv_id`` (null for the root),
    ``n_convs`` the conversations, ``n_children`` the longer beginnings by one turn,
    ``n_leaves`` the nodes without children in its subtree, ``saved_tokens`` the
    bytes of text saved when the subtree stores shared turns once, ``ends_sha256``
    a digest of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal places by content. Null roles
    and texts are empty, rows without ``conv_id`` are left out, repeated rows are
    repeated turns. ``conversations`` may name (by conv_id) conversations without
    turns, which belong to the root only. Without any conversation there is no node.
    A shard holds about ``shard_turns`` turns; a longer conversation has one of its own.
    """
    sequences = cut_lineage(turn_sequences(turns, conversations), "turn-sequences")
    total = sequences.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    kinds = {pa.binary(): "binary", pa.int64(): "long"}
    schema = ", ".join(f"{name} {kinds[kind]}" for name, kind in NODE.items())
    nodes = cut_lineage(sequences.repartitionByRange(shards, "path", "conv_id").mapInArrow(_shard_nodes, schema), "prefix-nodes")

    parts = nodes.where("key IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    joined = parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.first("size").alias("size"))
    # Two paths for each shard, whatever the number of conversations.
    whole = joined.withColumn("tree", F.lit(0)).groupBy("tree").applyInPandas(
        _whole_paths, "key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"
    )
    whole = cut_lineage(whole, "prefix-paths")
    pieces = parts.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    digests = pieces.select("key", "ends").mapInArrow(_joined_digests, "key binary, ends binary")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]

    inner = nodes.where("key IS NULL")
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("whole_parent"))
    below = inner.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("whole_parent"))
    found = inner.where("parent_key IS NULL").select(columns).unionByName(below.select(columns)).unionByName(whole.join(digests, "key", "left").select(columns))
    ends = F.lower(F.hex("ends"))
    return found.withColumn("ends_sha256", F.coalesce(ends, F.lit(hashlib.sha256(b"").hexdigest()))).withColumnRenamed("saved", "saved_tokens").drop("ends")
