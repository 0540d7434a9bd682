"""The tree of common beginnings against a plain walk over all beginnings; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from paystrata.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key string"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves: dict = {}
    saved: dict = {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    digest = {node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() for node in members}
    return [
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node], digest[node])
        for node, m in members.items()
    ]


@pytest.mark.parametrize("shard_turns", [3, 1_000_000])
def test_nodes_equal_a_walk_over_all_beginnings(spark, shard_turns):
    said = [("user", "hello"), ("assistant", "good day, é"), ("user", ""), ("", "hello"), ("user", "bye")]
    talks = {k: [said[0]] + [said[(k >> b) % 5] for b in range(k % 5)] for k in range(60)}
    talks |= {k: said[:3] for k in range(100, 300)}  # a large group of copies
    talks |= {k: [said[j % 5] for j in range(40)] + [said[k % 5]] * (k - 299) for k in range(300, 304)}
    talks |= {400: [], 401: []}
    rows = [(k, t if t else None, role or None, text or None, "d", "k") for k, own in talks.items() for t, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "d", "k")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(k,) for k in (*talks, 400)] + [(None,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_nodes(turns, ids, shard_turns=shard_turns).collect()]
    assert sorted(got, key=str) == sorted(walked(talks), key=str)


def test_repeated_rows_are_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a" * 100_000, "", "")] * 2 + [(2, 0, "user", "a" * 100_000, "", "")], SCHEMA)
    got = sorted((r["depth"], r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in prefix_tree.prefix_nodes(turns).collect())
    assert got == [(0, 1, 2, 100_000), (1, 1, 2, 100_000), (2, 1, 1, 0)]


def test_empty_table(spark):
    assert prefix_tree.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
