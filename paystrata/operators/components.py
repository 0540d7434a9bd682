"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage


def _pull(pairs: DataFrame) -> DataFrame:
    """Join every (node, neighbour) pair with the smallest id among the node and its neighbours.

    The minimum is aggregated before the shuffle, and a hub's pairs may be split
    by the skew join, so no task holds all neighbours of a hub.
    """
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``: long).

    Each round hangs larger neighbours, then smaller ones, on the smallest node
    that a node sees; the depth of the trees falls at least as fast as by
    doubling. A round's links are written to the shared folder, so a lost
    executor repeats one round. Self links and repeated links do no harm, nulls
    are ignored and an empty graph has no rows. Nodes without a link to another
    one are not listed.
    """
    links = links.select("a", "b").where("a <> b")
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        seen = _pull(large)
        small = seen.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            seen.select("a", F.col("least").alias("b"))
        )
        links = cut_lineage(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
