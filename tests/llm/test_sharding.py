"""Shards against a brute-force minimax partition and the laws of slots."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from gridshare.llm.sharding import (shard_cuts, shard_rows, text_bytes, text_group)


def shards(table, n=5):
    text = F.col("text")
    return shard_rows(table, text_bytes(text), text_group(text), shards=n)


def smallest_largest_load(sizes, n):
    """Dynamic programming over all contiguous partitions into at most ``n`` parts."""
    best = [0] + [sum(sizes[:i]) for i in range(1, len(sizes) + 1)]
    for _ in range(n - 1):
        best = [min([best[i]] + [max(best[j], sum(sizes[j:i])) for j in range(i)])
                for i in range(len(sizes) + 1)]
    return best[-1]


def test_cuts_are_minimax(spark):
    rnd = random.Random(1)
    for n in (1, 2, 4, 7):
        sizes = [rnd.choice([1, 5, 30, 200]) for _ in range(25)]
        table = spark.createDataFrame(list(enumerate(sizes)), "unit int, size bigint")
        cuts = [0, *shard_cuts(table, n), len(sizes)]
        assert len(cuts) <= n + 1
        loads = [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert max(loads) == smallest_largest_load(sizes, n)


def test_equal_texts_stay_together_and_slots_are_gapless(documents):
    texts = ["copy of one text"] * 40 + [f"text {i} " * (i % 9) for i in range(120)] \
        + [None, None, "", "x" * 3000]
    table = documents(list(enumerate(texts))).withColumn("slot", F.lit("mine")) \
        .withColumn("unit", F.lit(1))
    rows = shards(table).collect()
    assert len(rows) == len(texts)
    assert rows[0].unit == 1
    slots, homes, loads = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
        loads[r.shard] += len(r.text or "") + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert set(slots) <= set(range(5))
    again = {(r.doc_id, r.shard, r.slot) for r in shards(table.repartition(7)).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_the_rest_is_spread_beside_large_groups(documents):
    texts = ["one text in many copies"] * 2000 + ["y" * 20_000] + [f"text {i:04}" for i in range(4000)]
    loads = defaultdict(int)
    for r in shards(documents(list(enumerate(texts))), 12).collect():
        loads[r.shard] += len(r.text) + 8
    assert sorted(loads) == list(range(12))
    others = sorted(loads.values())[:-2]
    assert max(others) < 1.05 * min(others)


def test_cuts_leave_no_shard_short(spark):
    sizes = [60 if i % 10 == 5 else 4 for i in range(100)]
    table = spark.createDataFrame(list(enumerate(sizes)), "unit int, size bigint")
    cuts = [0, *shard_cuts(table, 8), len(sizes)]
    loads = [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
    assert len(loads) == 8 and max(loads) == smallest_largest_load(sizes, 8)
    assert min(loads) > sum(sizes) / 8 / 2


def test_small_and_empty_tables(documents):
    assert shards(documents([])).count() == 0
    assert [(r.shard, r.slot) for r in shards(documents([(None, None)])).collect()] == [(0, 0)]
