"""Principal components found by intervals, and vectors whitened with them."""

from __future__ import annotations

import numpy as np
import pytest

from gridshare.llm import whitening
from gridshare.llm.whitening import largest_components, whiten

EMBEDDING = "label string, vec_id bigint, embedding array<float>, component string"


def covariances():
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(40, 40)))
    spread = rng.normal(size=(500, 40)) * np.geomspace(1, 100, 40)
    few = rng.normal(size=(5, 40))
    return {
        "one dimension": np.array([[4.0]]),
        "spread": np.cov(spread.T, bias=True),
        "close together": np.cov(rng.normal(size=(9000, 40)).T, bias=True),
        "all equal": np.eye(40) * 3,
        "equal groups": turn @ np.diag([5.0] * 10 + [1.0] * 30) @ turn.T,
        "fewer vectors than components": np.cov(few.T, bias=True),
        "one far above the rest": np.diag([1e6] + [1.0] * 39)}


@pytest.mark.parametrize("name", covariances())
def test_components_equal_a_full_decomposition(name):
    matrix = covariances()[name]
    matrix = (matrix + matrix.T) / 2
    values, vectors = largest_components(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1][:8]
    exact = exact[exact > 1e-12 * exact[0]]
    assert values == pytest.approx(exact, rel=1e-9)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-9 * exact[0]


def test_a_missed_eigenvalue_is_an_error():
    with pytest.raises(ArithmeticError):
        whitening.eigenpairs(np.diag([1.0, 2.0, 3.0]), 1.5, 3.5, 3)


def test_whitened_values_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    good = [(i, (rng.normal(size=12) * np.arange(1, 13) / 9).astype(np.float32).tolist())
            for i in range(400)]
    good += good[:3]  # repeated rows count each time
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    rows = spark.createDataFrame([("x", i, v, "y") for i, v in good + odd], EMBEDDING)
    found = whiten(rows, 5).collect()
    x = np.floor(1024 * np.array([v for _, v in good], float)).astype(int) + 100000
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    exact = (x - total / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert len(found) == 5 * n and {r.n for r in found} == {n}
    deviation = sorted(zip([i for i, _ in good], ((n * x - total) ** 2).sum(axis=1).tolist()))
    for c in range(5):
        mine = sorted((r for r in found if r.component == c + 1), key=lambda r: r.vec_id)
        assert [(r.vec_id, r.deviation) for r in mine] == deviation
        order = np.argsort([i for i, _ in good], kind="stable")
        ours, theirs = np.array([r.whitened for r in mine]), exact[order, c]
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-8
        assert mine[0].explained == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
    assert 0 <= found[0].identity_error < 1e-9


@pytest.mark.parametrize("n,reach", [(3, 50), (10 ** 10, 900), (10 ** 6, 2 ** 40)])
def test_deviations_are_exact_whatever_the_number_of_vectors(n, reach):
    rng = np.random.default_rng(5)
    x = rng.integers(-reach, reach, (20, 6)) + 100_000
    total = rng.integers(99_000 * n, 101_000 * n, 6)
    plain = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, total)) for v in x]
    assert whitening.deviations(x, n, total) == plain


def test_vectors_without_variance_have_no_components(spark):
    def rows(*vectors):
        return spark.createDataFrame([("x", i, v, "y") for i, v in enumerate(vectors)], EMBEDDING)
    assert whiten(rows()).count() == 0
    assert whiten(rows([1.0, 2.0])).count() == 0
    assert whiten(rows([1.0], [1.0], None)).count() == 0
    assert whiten(rows([], [])).count() == 0
    # A shorter vector counts as ending in zeros.
    short = whiten(rows([1.0, 2.0], [1.0], [1.0, 0.0])).collect()
    assert [r.component for r in short] == [1] * 3
    by_id = {r.vec_id: r.whitened for r in short}
    assert by_id[1] == by_id[2] != by_id[0]
