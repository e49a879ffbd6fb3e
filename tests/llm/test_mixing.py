"""Targets against repeated resharing, and the laws of the mix."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridshare.llm.mixing import fit_budget, mix_documents, source_targets, word_count


def reshared(sizes):
    """Share the budget by weight, stop what overflows, and share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    return target


def test_targets_equal_repeated_resharing(spark):
    rnd = random.Random(2)
    for _ in range(4):
        sizes = {s: rnd.choice([0, 3, 50, 1000, 9000]) for s in ["a", "B", "é", "z", "ab", None]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        found = {r.source: r.target for r in source_targets(table).collect()}
        expected = reshared(sizes)
        assert found == {s: pytest.approx(expected[s]) for s in sizes}


def test_budget_is_met_exactly_where_it_can_be():
    rnd = np.random.default_rng(3)
    lengths = np.unique(rnd.integers(1, 3000, 200))
    counts = rnd.integers(1, 6, len(lengths))
    for budget in (0, 1, 700, 50_000, int((lengths * counts).sum()) - 1, 10 ** 9):
        chosen = fit_budget(lengths, counts, budget)
        assert ((0 <= chosen) & (chosen <= counts)).all()
        total = int((lengths * chosen).sum())
        assert abs(total - min(budget, int((lengths * counts).sum()))) < lengths.min()


def test_mix_meets_targets_and_reruns_agree(documents):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.choice([1, 2, 7, 40])), None, rnd.choice(["a", "a", "b", None]))
            for i in range(300)]
    rows += [(1000 + i, "same text", None, "hot") for i in range(200)]
    rows += [(2000, None, None, "a"), (2001, "", None, "empty"), (2002, "w " * 20_000, None, "b")]
    table = documents(rows).withColumn("size", word_count(F.col("text"))) \
        .withColumn("cell", F.lit("mine"))
    mixed = mix_documents(table).select("document.*", "copies", "target", "source_size").collect()
    assert len(mixed) == len(rows)
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.copies <= 2 and r.cell == "mine"
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    # One document holds nearly all words of source b, so its target is met by halves.
    assert abs(taken.pop("b") - target.pop("b")) <= 10_000
    assert taken == {s: pytest.approx(t, abs=1) for s, t in target.items()}
    again = mix_documents(table.repartition(5)).select("document.doc_id", "copies").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.copies) for r in mixed}


def test_empty_table(documents):
    assert mix_documents(documents([]).withColumn("size", F.lit(0))).count() == 0
