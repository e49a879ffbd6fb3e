"""Top matches against all scores."""

from __future__ import annotations

import numpy as np

from gridshare.llm import topk
from gridshare.llm.topk import best_rows, integer_vectors, nearest


def plain_best(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i)
                        for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return out


def test_bounds_keep_every_best_row():
    rng = np.random.default_rng(1)
    for n, width, high in ((5, 3, 9), (400, 16, 40), (700, 8, 3), (50, 2, 10 ** 9)):
        rows, queries = rng.integers(-high, high, (n, width)), rng.integers(-high, high, (9, width))
        for q, (at, score, _) in zip(queries, best_rows(queries, rows, 7)):
            exact = rows @ q
            wanted = np.flatnonzero(exact >= np.sort(exact)[::-1][:7].min())
            assert set(wanted) <= set(at)
            assert (score == exact[at]).all()


def test_reading_stops_when_no_other_row_can_qualify():
    """A few rows lead every list by far; the rest all look alike."""
    rng = np.random.default_rng(3)
    rows = rng.integers(-3, 4, (6400, 8))
    rows[:9] = 100
    (at, score, read), = best_rows(np.ones((1, 8), np.int64), rows, 9)
    assert set(range(9)) <= set(at) and (np.sort(score)[-9:] == 800).all()
    assert read == 100
    # A floor from elsewhere ends the search where no row of these can reach it.
    (at, _, read), = best_rows(np.ones((1, 8), np.int64), rows[9:], 9, np.array([500]))
    assert len(at) == 0 and read < 100


def test_search_over_several_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    monkeypatch.setattr(topk, "ROW_PART", 25)
    monkeypatch.setattr(topk, "QUERY_PART", 2)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, .3, 6).round(2).tolist()) for i in range(300)]
    rows += [(i, [.5] * 6) for i in range(300, 420)]  # many equal vectors tie
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6),
           (None, [1.0] * 6), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    vectors = integer_vectors(table)
    exact = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    found = nearest(vectors.filter("vec_id % 20 = 0"), vectors).collect()
    assert sorted(map(tuple, found)) == plain_best(exact, range(0, 420, 20), 20)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    vectors = integer_vectors(table)
    assert [tuple(r) for r in nearest(vectors.filter("vec_id = 0"), vectors).collect()] == [
        (0, 1, 1, 64 * 128)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
