"""Whitened embeddings: principal components of equal variance.

The covariance of all vectors is summed up in the tasks; only that one matrix, as
wide as a vector is long, reaches the driver.  Its largest eigenvalues are found
interval by interval: an integral around an interval in the complex plane, taken
as a sum of solved shifted systems, projects random vectors onto the interval's
eigenvectors, and Rayleigh-Ritz extracts them.  Sign counts of the factorised
shifted matrix (its inertia) tell how many eigenvalues an interval holds, so none
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import stored
from gridshare.sources.tables import read_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
POINTS = 8           # on the upper half of each contour; the lower half mirrors it
MOST = 12            # eigenvalues in one interval, unless they lie too close together
FLAT = 1e-12         # eigenvalues below this share of the largest count as zero
SWEEPS = 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), 1e-300)
    above, pivot = 0, np.inf
    for d, s in zip(diagonal, np.concatenate(([0.0], side))):
        pivot = d - shift - s * s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside), from the top, until ``wanted`` are covered.

    Intervals are halved until they hold MOST or fewer; edges keep clear of
    eigenvalues.  Eigenvalues that lie too close to be parted stay together."""
    diagonal, side = tridiagonal(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max())
    above = {edge: count_above(diagonal, side, edge) for edge in (-reach / 2, 1.01 * reach)}
    pending, found = [(-reach / 2, 1.01 * reach)], []
    while pending and sum(n for *_, n in found) < wanted:
        low, high = pending.pop()
        inside = above[low] - above[high]
        if not inside:
            continue
        clear = 1e-3 * (high - low)
        edge = None
        if inside > MOST and high - low > 1e-10 * reach:
            for part in (.5, .47, .53, .43, .57, .39, .61):
                tried = low + part * (high - low)
                counts = [count_above(diagonal, side, tried + d) for d in (-clear, 0, clear)]
                if counts[0] == counts[2]:
                    edge, above[tried] = tried, counts[1]
                    break
        if edge is None:
            found.append((low, high, inside))
        else:
            pending += [(low, edge), (edge, high)]
    return found


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int,
               seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, with unit vectors."""
    size, norm = len(matrix), np.abs(matrix).max()
    basis = np.random.default_rng(seed).normal(size=(size, min(size, 2 * count + 8)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(.5j * np.pi * (nodes + 1))
    for _ in range(SWEEPS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)
            projected += weight / 2 * (radius * turn * solved).real
        # Directions that the integral wiped out are noise; they stay harmless in the basis.
        basis, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside])
        if len(inside) == count and error.max(initial=0) <= 1e-13 * size * norm:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, "
                          f"{len(inside)} were extracted")


def largest_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, with their unit vectors as columns.

    Eigenvalues of zero are left out, so there may be fewer."""
    if not len(covariance) or not np.abs(covariance).max():
        return np.empty(0), np.empty((len(covariance), 0))
    pairs = [eigenpairs(covariance, *part) for part in intervals(covariance, wanted)]
    values = np.concatenate([v for v, _ in pairs])[:wanted]
    vectors = np.concatenate([v for _, v in pairs], axis=1)[:, :wanted]
    kept = values > FLAT * values[0]
    return values[kept], vectors[:, kept]


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): floor(SCALE * c) + SHIFT of each component c.

    Vectors that are NULL or hold a NULL or non-finite component are left out;
    repeated rows stay.  Shorter vectors count as ending in zeros."""
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = stored(embeddings.filter(F.col("embedding").isNotNull() & finite)
                  .select("vec_id", F.transform(wide, lambda c: F.floor(c * SCALE) + SHIFT)
                          .alias("vector")), "whitening-vectors")
    lengths = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] == lengths[1]:
        return rows
    missing = F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(lengths[1]) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", missing))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(1, len(vectors)))


def moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum of each dimension, and the covariance (divisor n).

    Vectors are centred at the whole number next to the mean before multiplying,
    so the products are whole numbers and their sums exact up to 2 ** 53."""
    sums = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("s")).orderBy("at").collect())
    n = vectors.count()
    total = np.array([r["s"] for r in sums], np.int64)
    middle = np.array([round(r["s"] / n) for r in sums], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = np.zeros((len(middle), len(middle)))
        for batch in batches:
            rows = (_matrix(batch["vector"]) - middle).astype(float)
            summed += rows.T @ rows
        yield pa.record_batch({"at": np.arange(summed.size), "product": summed.ravel()})

    rows = (vectors.select("vector").mapInArrow(products, "at long, product double")
            .groupBy("at").agg(F.sum("product").alias("p")).orderBy("at").collect())
    shift = np.array([(int(s) - n * int(m)) / n for s, m in zip(total, middle)])
    summed = np.array([r["p"] for r in rows]).reshape(len(middle), len(middle))
    return n, total, summed / max(n, 1) - np.outer(shift, shift)


def deviations(vectors: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """Sum of (n * x - total) ** 2 over the dimensions of each vector x, exact at any ``n``.

    With x and the mean taken from a whole number in between, the large factor ``n``
    comes in only once per vector, in Python's integers."""
    middle = np.array([round(int(s) / n) for s in total], np.int64)
    apart, rest = vectors - middle, total - n * middle
    widest = float(np.abs(apart).max(initial=0))
    if widest * max(widest, float(np.abs(rest).max(initial=0))) * max(1, len(total)) > 2 ** 62:
        apart, rest = apart.astype(object), rest.astype(object)
    squares, products = (apart * apart).sum(axis=1), apart @ rest
    own = sum(int(r) ** 2 for r in rest)
    return [n * n * int(s) - 2 * n * int(p) + own for s, p in zip(squares, products)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error).

    One row per vector and component, numbered from 1 by falling variance.
    ``deviation`` is the exact sum of (n * x - S) ** 2 over the dimensions, S being
    their sums, a decimal as it outgrows 64 bits with many vectors; ``explained`` the component's share of the whole variance;
    ``identity_error`` how far the whitened values' covariance is from the identity.
    Directions without variance have no component, so equal vectors, a single one
    or none give no rows."""
    vectors = integer_vectors(embeddings)
    n, total, covariance = moments(vectors)
    values, directions = largest_components(covariance, components)
    scaled, mean = directions / np.sqrt(values), total / max(n, 1)
    explained = values / (np.trace(covariance) or 1)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def projected(rows: pa.Array) -> pa.Array:
        x = _matrix(rows)
        deviation = pa.array(deviations(x, n, total), pa.decimal128(38, 0))
        white = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([deviation, white], ["deviation", "whitened"])

    white = stored(vectors.select("vec_id", projected("vector").alias("p"))
                   .select("vec_id", "p.deviation", "p.whitened"), "whitened")
    error = 0.0
    if len(values):
        pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
        held = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j])
                           for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(held, pairs))
    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def run_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings projected on their eight strongest components, whitened.

    A ``deviation`` that does not fit into 64 bits is NULL."""
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))
