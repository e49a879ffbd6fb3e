"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from gridshare.llm import simhash
from gridshare.llm.common import stored
from gridshare.llm.components import components
from gridshare.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs

MASK = 2 ** 64 - 1


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64)
               if hashes and sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def plain_groups(fingerprints):
    """Union-find over every pair: {key: smallest key of its group}."""
    root = {k: k for k in fingerprints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(fingerprints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def texts(seed=3):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeé", k=4)) for _ in range(300)]
    out = []
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.choice([1, 2, 3, 400, 3000]))
        out.append(" ".join(words))
        for _ in range(4):
            edited = list(words)
            edited[rnd.randrange(len(edited))] = rnd.choice(vocabulary)
            out.append("\n".join(edited).upper() if rnd.random() < .3 else " ".join(edited))
    return out + ["", None, " \t ", "É a", "é a", "x" * 50_000, "the same", "The  Same"]


def test_groups_equal_brute_force(documents):
    rows = list(enumerate(texts()))
    expected = {i: plain_fingerprint(t) for i, t in rows}
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    assert {i: r.fp & MASK for i, r in got.items()} == expected
    groups = plain_groups(expected)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(groups) - 20  # the copies are linked


def neighbours(rnd, base, n):
    return {base} | {base ^ (1 << rnd.randrange(63)) ^ (1 << rnd.randrange(63)) for _ in range(n)}


def same_half(rnd, shift, n):
    """Fingerprints that share one half; many also have others within two bits."""
    half = rnd.getrandbits(31) << (32 - shift)
    free = {rnd.getrandbits(31) for _ in range(n)}
    free |= {v ^ (1 << rnd.randrange(31)) ^ (1 << rnd.randrange(31)) for v in free}
    return {half | v << shift for v in free}


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_every_pair_within_two_bits_is_connected(spark, crowded):
    rnd = random.Random(5)
    values = (neighbours(rnd, rnd.getrandbits(63), 150) | {rnd.getrandbits(63) for _ in range(50)}
              | same_half(rnd, 0, 60) | same_half(rnd, 32, 60) | {0, 1, 6, -1, -2 ** 63})
    fingerprints = {v: v & MASK for v in values}
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")
    pairs = near_pairs(table, crowded)
    assert all(0 < ((r.fp ^ r.near) & MASK).bit_count() <= 2 for r in pairs.collect())
    linked = {r.node: r.component for r in components(pairs).collect()}
    assert {v: linked.get(v, v) for v in values} == plain_groups(fingerprints)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 200)]
    star = [(7, i) for i in range(1000, 1200)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "x bigint, y bigint")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 100 for i in range(101, 201)}, **{i: 7 for i in range(1000, 1200)}}
    assert components(links.limit(0)).count() == 0


def test_size_estimates_do_not_grow_with_the_passes(spark):
    found = components(spark.range(100).selectExpr("id AS x", "id + 1 AS y"))
    assert found.count() == 100
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 40


def test_lookups_are_not_sent_whole_to_every_task(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().sparkPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(simhash, "stored", noted)
    fingerprints = stored(spark.range(300).select(F.xxhash64("id").alias("fp")), "some")
    near_pairs(fingerprints).count()
    assert "SortMergeJoin" in plans["near-fingerprints"]


def test_one_document_of_each_group_stays(documents):
    rows = [(4, "a b c d"), (2, "a b c d"), (2, "a b c d"), (None, "a b c d"),
            (None, "alone without any number"), (None, "alone without any number"),
            (9, "quite another text of some words")]
    table = documents(rows).withColumn("text_key", F.lit("mine")).withColumn("fp", F.lit(1.5))
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or -1, r.text, r.text_key) for r in kept.collect()) == [
        (-1, "alone without any number", "mine"), (2, "a b c d", "mine"),
        (9, "quite another text of some words", "mine")]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert drop_near_duplicates(documents([])).count() == 0
