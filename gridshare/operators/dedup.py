"""One row per logical key.

NULL key parts compare equal here (unlike the key anti-join), so rows with
NULL parts form their own groups.  The survivor is chosen by an explicit total
order, so the result never depends on partitioning or arrival in tasks.

Plan: ``row_number`` over the key, filtered to 1, after one shuffle by key.  Rows of
common keys take a step before that: they are dealt out by the columns that differ most,
and each share keeps one row per key, so that a key repeated millions of times is spread
over all tasks and leaves only a few rows per task to gather.  Each step sorts the rows
of a task, so there are as many tasks as it takes for none to get more than about
``TASK_ROWS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshare.schemas import KEY_COLUMNS

TASK_ROWS = 500_000
SHARES = 64  # per task, so that tasks get nearly equal numbers of rows
# Keys are counted in so many groups, which a task can hold whatever its input.  Groups
# with more than this part of a task's rows are spread.
KEY_GROUPS = 65_536
COMMON_PART = 1 / 16


def _first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    rank = "__dedup_rank"
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, number).filter(F.col(rank) == 1).drop(rank)


def _key_group(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))


def _count_rows(df: DataFrame, keys: Sequence[str]) -> tuple[int, list[int]]:
    """How many rows there are, and the groups of keys that have too many for one task."""
    groups = df.groupBy(_key_group(keys).alias("of_keys")).agg(F.count("*").alias("n"))
    common = F.collect_list(F.when(F.col("n") > COMMON_PART * TASK_ROWS, F.col("of_keys")))
    rows, common = groups.agg(F.sum("n"), common).first()
    return rows or 0, common


def keep_first(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
               order: Sequence[Column] | None = None,
               spread: Sequence[str] = ("id",),
               gather: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row of each key under ``order`` (default: lowest id).

    ``spread`` names columns in which most rows differ, those of one key too.  Rows equal
    in ``gather``, some of the keys (default: all), end up in one task, so that a window
    over these columns needs no further shuffle.  The rows are counted at once."""
    order = list(order) if order else [F.col("id").asc()]
    gather = list(gather or keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, common = _count_rows(df, gather)
    needed = -(-rows // TASK_ROWS)
    tasks = max(needed, df.sparkSession.sparkContext.defaultParallelism)
    # Spark merges tasks by their compressed bytes, which say little about their rows.
    # Only rows that fit in one task are left to it.
    fixed = [tasks] if needed > 1 else []
    if common:
        share = "__dedup_share"
        shares = F.pmod(F.xxhash64(*spread), F.lit(SHARES * max(tasks, usual)))
        dealt = df.withColumn(share, F.when(_key_group(gather).isin(common), shares))
        df = _first(dealt.repartition(*fixed, *gather, share), [*gather, share,
                    *[k for k in keys if k not in gather]], order).drop(share)
    return _first(df.repartition(*fixed, *gather), keys, order)


def dedup_first(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """The earliest-arrived raw row (lowest id) of each logical key."""
    return keep_first(raw, keys)


def dedup_preferred_zone(raw: DataFrame, zone: str = "Central",
                         keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Prefer rows whose ``timezone`` equals ``zone``, then the lowest id."""
    preferred = F.when(F.col("timezone") == F.lit(zone), 0).otherwise(1)
    return keep_first(raw, keys, [preferred.asc(), F.col("id").asc()])
