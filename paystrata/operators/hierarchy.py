"""Parent-pointer graphs (each node has at most one parent): depths, roots, cycles, subtree totals.

Everything is computed by *pointer jumping*: every round, each node's
pointer jumps to its pointer's pointer, so a round doubles the distance a
pointer covers and a chain of depth d is resolved in about log2(d) rounds,
each one join over the node table. No round materialises ancestor lists or
pairs of nodes; the work is O(nodes x log depth) however the graph is shaped.
A node with a very large number of children only makes its pointer a join
key with many rows on one side, which adaptive execution splits.

Every round's result is written to the shared checkpoint folder and read
back, which cuts the lineage so a lost executor recomputes one round, not
all of them. A round takes up only the nodes that are still open: what is
settled stays where it was written and is only looked up.

Inputs are DataFrames ``nodes(node)`` and ``links(node, parent)`` with at
most one link per node; a parent that is not a node is ignored by
:func:`chain_roots` (the node becomes a root) and treated as a root node by
:func:`subtree_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage


def chain_roots(nodes: DataFrame, links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per node: ``depth`` (steps to its root) and ``top`` (the root), NULL on or behind a cycle.

    A node without a link, or whose parent is not a node, is a root with
    depth 0 and itself as top.
    """
    node_ids = nodes.select("node").distinct()
    parents = links.join(node_ids.withColumnRenamed("node", "parent"), "parent", "left_semi")
    state = node_ids.join(parents, "node", "left").select(
        "node",
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("parent").isNull().alias("done"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("top"),
    )
    state = cut_lineage(state, "roots")
    settled, open_nodes = state.filter("done"), state.filter("NOT done")
    for _ in range(max_rounds):
        ahead = settled.unionByName(open_nodes).select(
            F.col("node").alias("ptr"),
            F.col("ptr").alias("_ptr"),
            F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
            F.col("top").alias("_top"),
        )
        open_rows = open_nodes.join(ahead, "ptr", "left")
        resolved = F.coalesce(F.col("_done"), F.lit(False))
        stepped = open_rows.select(
            "node",
            F.when(resolved, F.col("ptr")).otherwise(F.col("_ptr")).alias("ptr"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            resolved.alias("done"),
            F.when(resolved, F.col("_top")).alias("top"),
        )
        stepped = cut_lineage(stepped, "roots")
        newly_done, open_nodes = stepped.filter("done"), stepped.filter("NOT done")
        if newly_done.isEmpty():
            break
        settled = settled.unionByName(newly_done)
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    return settled.unionByName(open_nodes).select(
        "node",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("top")).alias("top"),
    )


def cycles(links: DataFrame, unresolved: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Nodes lying on a cycle, with ``cycle_id`` (smallest node of the cycle) and ``cycle_length``.

    ``unresolved`` lists the nodes whose chain never reaches a root (those
    :func:`chain_roots` leaves NULL). Their pointers stay among themselves;
    jumping them repeatedly shrinks the set of pointer targets until it is
    exactly the nodes on cycles. On the cycles, a second doubling spreads
    the smallest node id around each cycle.
    """
    ptr = cut_lineage(
        unresolved.select("node").join(links, "node", "inner").select("node", F.col("parent").alias("ptr")), "cycles"
    )
    jump = ptr
    previous = None
    for _ in range(max_rounds):
        targets = jump.select("ptr").distinct().count()
        if targets == previous:
            break
        previous = targets
        jump = cut_lineage(
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.ptr") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.col("b.ptr").alias("ptr")),
            "cycles",
        )
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    on_cycle = jump.select(F.col("ptr").alias("node")).distinct()
    label = cut_lineage(
        on_cycle.join(ptr, "node").select("node", "ptr", F.col("node").alias("low")), "cycles"
    )
    for _ in range(max_rounds):
        ahead = label.select(F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("low").alias("_low"))
        nxt = cut_lineage(
            label.join(ahead, "ptr").select(
                "node", F.col("_ptr").alias("ptr"), F.least("low", "_low").alias("low"), F.col("low").alias("_before")
            ),
            "cycles",
        )
        changed = nxt.filter(F.col("low") != F.col("_before")).count()
        label = nxt.drop("_before")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    sizes = label.groupBy("low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return label.join(sizes, "low").select("node", F.col("low").alias("cycle_id"), "cycle_length")


def subtree_totals(
    nodes: DataFrame, links: DataFrame, weights: Sequence[str], max_rounds: int = 64
) -> DataFrame:
    """Per node, the sums of ``weights`` over itself and everything below it.

    ``nodes`` holds one row per node with the weight columns (nodes only
    named as parents get zero weights). Each cycle is first collapsed into
    one node (its smallest id) that carries the weights of all its members
    and has no parent, which turns the graph into a forest. Totals then grow
    by doubling: after round k a node's total covers descendants closer
    than 2^k, and round k adds the totals of the nodes exactly 2^k below it,
    found as the nodes whose 2^k-th ancestor it is. A node without such an
    ancestor adds to nobody any more: it is written as it is, and what it still
    gains is written beside it and added up at the end.

    Returns ``node``, ``group`` (the collapsed node it belongs to) and, per
    weight, ``<weight>_below``: the total of its group's subtree.
    """
    all_nodes = (
        nodes.select("node", *weights)
        .unionByName(
            links.select(F.col("parent").alias("node")).join(nodes.select("node"), "node", "left_anti").distinct()
            .select("node", *[F.lit(0).cast(nodes.schema[w].dataType).alias(w) for w in weights]),
            allowMissingColumns=False,
        )
    )
    roots = chain_roots(all_nodes, links)
    stuck = roots.filter(F.col("depth").isNull()).select("node")
    on_cycle = cycles(links, stuck)
    group = all_nodes.join(on_cycle.select("node", "cycle_id"), "node", "left").select(
        "node", F.coalesce("cycle_id", "node").alias("group"), *weights
    )
    group = cut_lineage(group, "subtree")
    group_of = group.select(F.col("node").alias("parent"), F.col("group").alias("parent_group"))
    forest_links = (
        links.join(on_cycle.select("node"), "node", "left_anti")
        .join(group_of, "parent", "inner")
        .select(F.col("node").alias("group"), F.col("parent_group").alias("ptr"))
    )
    sums = [F.sum(w).alias(w) for w in weights]
    state = cut_lineage(group.groupBy("group").agg(*sums).join(forest_links, "group", "left"), "subtree")
    settled, open_groups = state.filter("ptr IS NULL"), state.filter("ptr IS NOT NULL")
    for _ in range(max_rounds):
        if open_groups.isEmpty():
            break
        gained = open_groups.select(F.col("ptr").alias("group"), F.lit(None).cast("bigint").alias("ptr"), *weights)
        ahead = open_groups.select(F.col("group").alias("ptr"), F.col("ptr").alias("_ptr"))
        moved = open_groups.join(ahead, "ptr", "left").select("group", F.col("_ptr").alias("ptr"), *weights)
        state = moved.unionByName(gained).groupBy("group").agg(F.max("ptr").alias("ptr"), *sums)
        state = cut_lineage(state, "subtree")
        settled, open_groups = settled.unionByName(state.filter("ptr IS NULL")), state.filter("ptr IS NOT NULL")
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    totals = settled.groupBy("group").agg(*[F.sum(w).alias(f"{w}_below") for w in weights])
    return group.select("node", "group").join(totals, "group")
