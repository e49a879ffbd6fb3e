"""Mixing sources to target weights by fitting whole documents to word budgets.

Every source gets a word budget.  Its documents are counted by exact length;
most of the budget is spread evenly over the lengths, and bounded-knapsack
dynamic programming fills what remains.  Only then are documents chosen, by a
seeded order among those of one length, so the mix follows the source's own
distribution and any rerun chooses the same documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.llm.common import read_documents, stored

WEIGHTS = (3, 1, 2)
BUDGET = 1.5          # words of the mix, as a multiple of all words
MOST_COPIES = 2       # a source's target and a document's copies stop here
SEED = 42
SPREAD = 64
RESERVE = 4096        # words of a budget that are left to the knapsack
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Weights repeat over the sources in code-point order, NULL last.  Budgets
    in proportion to them stop at MOST_COPIES times the source's size, and the
    excess is shared again by weight: that is the level at which the capped
    budgets use up the total.  The windows hold one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighted = (sources
                .withColumn("w", F.get(weights, (F.row_number().over(order) - 1) % len(WEIGHTS)))
                .withColumn("cap", F.col("source_size") * float(MOST_COPIES)))
    everything = Window.partitionBy(F.lit(0))
    fullest = everything.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = (BUDGET * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
    weight_left = (F.sum("w").over(everything)
                   - F.coalesce(F.sum("w").over(earlier), F.lit(0.0)))
    level = F.col("left") / F.col("weight_left")
    return (weighted.withColumn("left", left).withColumn("weight_left", weight_left)
            .withColumn("level", F.max(F.when(level <= F.col("cap") / F.col("w"), level))
                        .over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("w")).alias("target")))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: how many of each length give the largest sum up to ``budget``.

    Short lengths come first and the search ends once the budget is met."""
    chosen = np.zeros(len(lengths), np.int64)
    last = np.full(budget + 1, -1)  # the length that first reached each sum
    last[0] = len(lengths)
    for i in np.argsort(lengths, kind="stable"):
        length = int(lengths[i])
        if not 0 < length <= budget:
            continue
        reached = np.flatnonzero(last >= 0)
        for _ in range(min(int(counts[i]), budget // length)):
            reached = reached[reached + length <= budget] + length
            reached = reached[last[reached] < 0]
            if not len(reached):
                break
            last[reached] = i
        if last[budget] >= 0:
            break
    total = int(np.flatnonzero(last >= 0)[-1])
    while total:
        i = last[total]
        chosen[i] += 1
        total -= int(lengths[i])
    return chosen


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``,
    or as near as whole documents allow."""
    words = int((lengths * counts).sum())
    if budget > words - budget:  # choose what to leave out, which is less
        return counts - fit_budget(lengths, counts, max(0, words - budget))
    if not budget:
        return np.zeros_like(counts)
    chosen = np.zeros(len(lengths), np.int64)
    share = max(0, budget - RESERVE) / words
    chosen[lengths == 0] = (counts[lengths == 0] * (budget / words)).astype(np.int64)
    owed = 0.0  # words that whole documents of the lengths so far fell short of
    for i in np.argsort(-lengths, kind="stable"):
        if lengths[i] > 0:
            owed += share * counts[i] * lengths[i]
            chosen[i] = min(counts[i], int(owed // lengths[i]))
            owed -= float(chosen[i] * lengths[i])
    rest = budget - int((lengths * chosen).sum())
    return chosen + fill(lengths, np.where(lengths > 0, counts - chosen, 0), rest)


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    """One source: copies that all its documents get, and how many get one more."""
    group = group.sort_values("size")
    lengths, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    words, target = int((lengths * counts).sum()), round(float(group["target"].iloc[0]))
    copies = target // words if words else 0
    return group[["no_source", "source_key", "size", "target"]].assign(
        source_size=words, copies=copies,
        more=fit_budget(lengths, counts, target - copies * words) if words else 0)


FITTED = ("no_source boolean, source_key string, size bigint, target double, "
          "source_size bigint, copies bigint, more bigint")


def mix_documents(documents: DataFrame, size: str = "size", seed: int = SEED) -> DataFrame:
    """Columns document (the whole row), size, source_size, target and copies.

    ``copies`` says how often the mix takes the document, 0 to MOST_COPIES.
    The input needs doc_id, source and its words in the column ``size`` names.  A NULL source is a
    source of its own.  Documents without words use no budget; the mix takes
    them in its source's proportion.  Repeated rows are separate documents."""
    keys = ["no_source", "source_key", "size", "cell"]
    packed = documents.select(
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_key"), F.col(size).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SPREAD)).cast("int").alias("cell"),
        F.xxhash64(F.lit(seed + 1), "doc_id").alias("draw"),
        F.struct(*documents.columns).alias("document"))
    cells = stored(packed.groupBy(*keys).agg(F.count("*").alias("n")), "length-counts")
    lengths = cells.groupBy(*keys[:3]).agg(F.sum("n").alias("n"))
    named = F.when(~F.col("no_source"), F.col("source_key")).alias("source")
    sources = cells.groupBy(named).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources).select(
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_key"), "target")
    fitted = (lengths.join(targets, keys[:2]).groupBy(*keys[:2])
              .applyInPandas(_fit_source, FITTED))
    # Documents of one length are taken cell by cell, so that a length shared
    # by very many copies is still ranked in small groups.
    earlier = (Window.partitionBy(*keys[:3]).orderBy("cell")
               .rowsBetween(Window.unboundedPreceding, -1))
    taken = F.col("more") - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    quotas = stored(cells.join(fitted, keys[:3]).withColumn("quota", taken)
                    .select(*keys, "source_size", "target", "copies", "quota"), "mix-quotas")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))
    return (packed.withColumn("place", place).join(quotas, keys)
            .select("document", "size", "source_size", "target",
                    (F.col("copies") + (F.col("place") <= F.col("quota")).cast("int"))
                    .alias("copies")))


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    sized = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_documents(sized).select("document.doc_id", "size", "source_size", "target",
                                       (F.col("size") * F.col("copies")).alias("taken"))
