"""Exact nearest vectors by inner product, reading sorted lists from the top.

Queries meet all rows block by block.  In a block every dimension has its rows
in sorted order, read from the end that favours the query in steps that grow.
What was read bounds each row's score from below and above: an unread component
lies between the list's last value and the one read last.  Rows whose upper bound
is under the k-th best score known for certain cannot qualify, be it from this
part of the block or an earlier one; reading stops when few are left, and only
those get their final score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.llm.common import stored
from gridshare.sources.tables import read_table

SCALE = 64
K = 20
QUERY_STEP = 20        # vectors with an id divisible by this are the queries
# Rows are copied once per block of queries, and queries once per block of rows.
QUERY_BLOCK = ROW_BLOCK = 16_384
QUERY_PART, ROW_PART = 1024, 8192   # what is compared at a time within a block
FIRST_READ, GROWTH = 1 / 64, 4      # share of a list read first, and each step's factor
NONE = -2 ** 62                     # below every score


def _exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type that holds every score exactly."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    bound = 2 * largest * max(1, rows.shape[1])
    return np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64


def best_rows(queries: np.ndarray, rows: np.ndarray, k: int, floor: np.ndarray | None = None
              ) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each query the rows that may be among its ``k`` best, their scores, and how
    far its lists were read.

    Ties with the k-th best are all included.  ``floor`` holds scores that a row must
    reach to matter."""
    number = _exact_type(queries, rows)
    queries, rows = queries.astype(number), rows.astype(number)
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(rows, axis=0)
    last, n = len(rows) - 1, len(rows)
    bar = np.full(len(queries), NONE if floor is None else floor).astype(number)
    found: list = [None] * len(queries)
    live, read = np.arange(len(queries)), max(1, int(n * FIRST_READ))
    while len(live):
        high, low = lists[n - read], lists[read - 1]  # read last, from either end
        p, m = plus[live], minus[live]
        upper = p @ np.where(rows >= high, rows, high).T + m @ np.where(rows <= low, rows, low).T
        lower = upper if read == n else (
            p @ np.where(rows >= high, rows, lists[0]).T
            + m @ np.where(rows <= low, rows, lists[last]).T)
        certain = bar[live]
        if n > k:
            certain = np.maximum(certain, np.partition(lower, n - k, axis=1)[:, n - k])
        may = upper >= certain[:, None]
        done = (may.sum(axis=1) <= 8 * k) | (read == n)
        for i in np.flatnonzero(done):
            at = np.flatnonzero(may[i])
            found[live[i]] = at, (rows[at] @ queries[live[i]]).astype(np.int64), read
        live, read = live[~done], min(n, read * GROWTH)
    return found


def best_in_parts(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray,
                  row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row ids, scores) of each query's ``k`` best other rows; places left over score NONE.

    The scores found in one part of the rows are the floor in the next."""
    ids, scores = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), NONE)
    for first in range(0, len(rows), ROW_PART):
        part, part_ids = rows[first:first + ROW_PART], row_ids[first:first + ROW_PART]
        # The query's own vector may take one of the places.
        for i, (at, score, _) in enumerate(best_rows(queries, part, k + 1, scores[:, -1])):
            other = part_ids[at] != query_ids[i]
            near = np.concatenate((ids[i], part_ids[at][other]))
            value = np.concatenate((scores[i], score[other]))
            top = np.lexsort((near, -value))[:k]
            ids[i], scores[i] = near[top], value[top]
    return ids, scores


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        values = v.values.to_numpy()
        out[i, :len(values)] = values
    return out


def _block_best(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids, row_ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        out: list = [[np.empty(0, np.int64)] for _ in range(3)]
        if len(query_ids) and len(row_ids):
            width = max(len(v) for t in (queries, rows) for v in t["vector"])
            asked, known = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
            for first in range(0, len(asked), QUERY_PART):
                part = query_ids[first:first + QUERY_PART]
                ids, score = best_in_parts(asked[first:first + QUERY_PART], part, known, row_ids, k)
                real = score > NONE
                for column, values in zip(out, (np.repeat(part, real.sum(axis=1)), ids[real],
                                                score[real])):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])
    return search


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): floor(SCALE * x) of each component, one row per vec_id.

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    Of rows with one vec_id the smallest vector counts."""
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform(wide, lambda x: F.floor(x * SCALE)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query.

    Both inputs have columns vec_id and vector, an array of integers; of arrays
    of different lengths the shorter counts as ending in zeros.  Ties go to the
    smaller vec_id.  A query that meets fewer than ``k`` others gets them all."""
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    row_blocks = max(1, -(-vectors.count() // ROW_BLOCK))
    own, key = F.xxhash64("vec_id"), ["query_block", "row_block"]

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))

    left = queries.select("vec_id", "vector", F.pmod(own, F.lit(query_blocks)).alias(key[0]),
                          every(row_blocks).alias(key[1]))
    right = vectors.select("vec_id", "vector", F.pmod(own, F.lit(row_blocks)).alias(key[1]),
                           every(query_blocks).alias(key[0]))
    found = (left.groupBy(*key).cogroup(right.groupBy(*key))
             .applyInArrow(_block_best(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector id among all vectors."""
    vectors = stored(integer_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    return nearest(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
