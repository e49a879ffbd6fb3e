"""Document quality learned from preferences between pairs of documents.

Pairs of a good and a poor document teach a score for which the good one wins
(the Bradley-Terry model: the log-odds of winning are the difference of the
scores).  The share of poor documents among the labelled ones then fixes where
the line lies, as a quantile of the scores of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import fold, labelled_sample, read_documents, stored
from gridshare.sources.tables import read_table

PER_LABEL = 3000     # at most so many documents with either label train the model
PAIRS = 40_000
BINS = 12            # steps of the score in each measured trait
ROUNDS, STEP, DECAY = 300, 0.1, 1e-4
GOOD = 0.3           # scores from here on mean good quality
ACCURACY = 10_000
FOLDS, HELD_OUT = 5, 0

LOWER, UPPER, DIGIT, SPACE, MARK = range(5)


def _classes() -> np.ndarray:
    """Byte classes; bytes of non-ASCII letters count as lower case."""
    table = np.full(256, MARK)
    table[0x61:0x7B], table[0x80:], table[0x41:0x5B], table[0x30:0x3A] = LOWER, LOWER, UPPER, DIGIT
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    return table


CLASSES = _classes()


def traits(text: str) -> list[float]:
    """What the text looks like: size, character mix and repetition."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * 9
    share = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=5) / len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [np.log(len(words)), (len(data) - len(words) + 1) / len(words), share[UPPER],
            share[DIGIT], share[MARK], len(set(words)) / len(words),
            pairs / max(1, len(words) - 1), len(set(lines)) / len(lines),
            sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / len(words)]


def measured(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([traits(t.as_py() or "") for t in texts], pa.list_(pa.float64()))
    return measure(text)


@dataclass
class PairwiseModel:
    """A step function of every trait; the score is their sum."""

    edges: np.ndarray     # (traits, BINS - 1)
    weights: np.ndarray   # (traits, BINS)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right")
                         for e, x in zip(self.edges, rows.T)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[np.arange(len(self.edges)), self.bins(rows)].sum(axis=1)


def train(rows: np.ndarray, good: np.ndarray, seed: int = 42) -> PairwiseModel:
    """Logistic loss on the score difference of sampled (good, poor) pairs."""
    width = rows.shape[1]
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    # Both classes have a say in where the steps lie.
    edges = np.stack([np.quantile(np.concatenate([np.quantile(rows[good == side, j], cuts)
                                                  for side in (0, 1)]), cuts)
                      for j in range(width)])
    model = PairwiseModel(edges, np.zeros((width, BINS)))
    places = model.bins(rows) + np.arange(width) * BINS
    rng = np.random.default_rng(seed)
    better = places[rng.choice(np.flatnonzero(good == 1), PAIRS)]
    worse = places[rng.choice(np.flatnonzero(good == 0), PAIRS)]
    values, squares = np.zeros(width * BINS), np.full(width * BINS, 1e-8)
    for _ in range(ROUNDS):
        lead = values[better].sum(axis=1) - values[worse].sum(axis=1)
        lost = np.repeat(1 / (1 + np.exp(lead)), width)
        gradient = (np.bincount(worse.ravel(), lost, len(values))
                    - np.bincount(better.ravel(), lost, len(values))) / PAIRS + DECAY * values
        squares += gradient ** 2
        values -= STEP * gradient / np.sqrt(squares)
    return PairwiseModel(edges, values.reshape(width, BINS))


def fit_quality(documents: DataFrame, labels: DataFrame,
                per_label: int = PER_LABEL) -> tuple[PairwiseModel | None, float]:
    """The model and the share of poor documents among the labelled ones.

    A bounded sample of ``per_label`` good and as many poor documents trains
    the model; the share counts every label.  The held-out fold and missing
    labels are not used.  Without both kinds there is nothing to prefer and
    no model."""
    known = labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    poor = known.agg(F.avg(1 - F.col("quality"))).first()[0]
    rows = (labelled_sample(documents, known, "quality", per_label)
            .select("doc_id", "quality", measured(F.col("text")).alias("traits"))
            .orderBy("doc_id", "traits").collect())
    good = np.array([r.quality for r in rows])
    if len(set(good.tolist())) < 2:
        return None, float(poor or 0)
    return train(np.array([r.traits for r in rows]), good), float(poor)


def score_quality(documents: DataFrame, model: PairwiseModel | None, poor: float) -> DataFrame:
    """Per row of ``documents``: doc_id and score (0 to 1, higher is better).

    The ``poor`` share of all documents with the lowest scores ends up below
    GOOD.  NULL and empty texts are measured as texts without words.  Without a
    model every document scores 1 - ``poor``."""
    if model is None:
        return documents.select("doc_id", F.lit(1.0 - poor).alias("score"))

    @F.arrow_udf("double")
    def raw_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(np.array([traits(t.as_py() or "") for t in texts])
                                     .reshape(len(texts), -1)))

    raw = stored(documents.select("doc_id", raw_score("text").alias("raw")), "quality-scores")
    line = raw.agg(F.percentile_approx("raw", poor, ACCURACY)).first()[0] or 0.0
    odds = F.col("raw") - F.lit(float(line)) + float(np.log(GOOD / (1 - GOOD)))
    return raw.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents = read_documents(spark, data_dir)
    model, poor = fit_quality(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model, poor).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
