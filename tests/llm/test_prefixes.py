"""The tree of shared beginnings against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gridshare.llm import prefixes
from gridshare.llm.prefixes import RangeMinimum, prefix_tree, threads

TURN = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[str]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, texts in conversations.items():
        for d in range(len(texts) + 1):
            members[tuple(texts[:d])].append(conv)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = [c for c in sorted(members[node]) if len(conversations[c]) == len(node)]
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                  len(members[node]), len(children[node]), leaves[node], saved[node],
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def rows_of(spark, conversations):
    """Made-up chat turns, in random order."""
    rows = [(c, i, "user", t, "mine") for c, texts in conversations.items()
            for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURN)


def test_extents_equal_a_walk_to_both_sides():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 17, 64, 100):
        shared = rng.integers(0, 4, n)
        shared[0] = -1
        row, depth = rng.integers(0, n, 50), rng.integers(0, 5, 50)
        left, right = RangeMinimum(shared).extents(row, depth)
        for r, d, first, last in zip(row, depth, left, right):
            lo = hi = r
            while lo > 0 and shared[lo] >= d:
                lo -= 1
            while hi + 1 < n and shared[hi + 1] >= d:
                hi += 1
            assert (lo, hi) == (first, last)


@pytest.mark.parametrize("block", [2, 5, 8192])
def test_nodes_equal_a_plain_tree_whatever_the_block(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    monkeypatch.setattr(prefixes, "ID_BITS", 3)  # equal conversations in several id groups
    rng = random.Random(6)
    made_up = {c: [rng.choice(["hi", "ça va", "x" * 30]) for _ in range(rng.randint(1, 5))]
               for c in range(60)}
    made_up |= {c: ["hi", "same", "hi"] for c in range(100, 140)}
    made_up[200] = [f"turn {i}" for i in range(3000)]
    found = prefix_tree(threads(rows_of(spark, made_up))).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_tree(made_up)


def test_odd_turns_and_conversations(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, None, None, ""), (1, 0, None, None, ""),
            (2, 5, "user", "first", ""), (2, 7, "", "", ""), (None, 0, "user", "lost", ""),
            (3, 0, "use", "rfirst", "")]
    turns = threads(spark.createDataFrame(rows, TURN))
    assert {r.conv_id: len(r.turns) for r in turns.collect()} == {1: 3, 2: 2, 3: 1}
    nodes = {(r.conv_id, r.depth): r for r in prefix_tree(turns).collect()}
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (1, 3), (3, 1)}
    assert nodes[1, 2].n_convs == 2 and nodes[1, 2].parent_conv_id == 1
    # Only a role and text together name a turn.
    assert nodes[3, 1].n_convs == 1 and nodes[1, 0].n_children == 2


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(7, []), (4, [])],
                                  "conv_id long, turns array<struct<key: string, size: long>>")
    assert [tuple(r)[:7] for r in prefix_tree(turns).collect()] == [(4, 0, None, 2, 0, 1, 0)]
    assert prefix_tree(turns).first().ends_sha256 == hashlib.sha256(b"4,7").hexdigest()
    assert prefix_tree(turns.limit(0)).count() == 0
