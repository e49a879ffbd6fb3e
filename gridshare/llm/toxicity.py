"""Toxic documents and the sentences that make them so, from document labels.

Labels say only that something in a document is toxic.  Each sentence gets a
probability from the words in it, and a document is toxic if any sentence is
(noisy-or).  Training on the document's probability pushes the blame to the
sentences that toxic documents share and clean ones lack.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import fold, labelled_sample, read_documents, stored
from gridshare.sources.tables import read_table

PER_LABEL = 3000       # at most so many documents with either label train the model
FEATURES = 500         # words and word beginnings that tell toxic documents apart best
PREFIXES = (3, 4, 5, 6)
LEAST_DOCUMENTS = 3
LEAST_EVIDENCE = 5.0   # standard errors between a feature's shares in the two classes
ROUNDS, STEP, DECAY = 300, 0.1, 1e-4
START = -2.0           # log-odds of a sentence before its features count
TOXIC = 0.3
FOLDS, HELD_OUT = 4, 2

SENTENCE_END = re.compile(r"[.!?\n]+\s*")
WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[str, ...]] = {}

    def telling(self, sentence: str) -> set[str]:
        """The features of a sentence that have a weight, each once."""
        found: set[str] = set()
        for word in WORD.findall(sentence.lower()):
            known = self.known.get(word)
            if known is None:
                if len(self.known) > 1_000_000:  # bounds the memory of a long task
                    self.known.clear()
                known = self.known[word] = tuple(f for f in features(word) if f in self.weights)
            if known:
                found.update(known)
        return found

    def sentence_scores(self, text: str) -> tuple[list[str], np.ndarray]:
        """The sentences of a text and the probability that each is toxic.

        A sentence without a telling feature has none, so that a long text does
        not become toxic by its length."""
        sentences = [s for s in SENTENCE_END.split(text) if s]
        scores = np.zeros(len(sentences))
        for i, sentence in enumerate(sentences):
            if found := self.telling(sentence):
                scores[i] = 1 / (1 + np.exp(-self.bias - sum(self.weights[f]
                                                             for f in sorted(found))))
        return sentences, scores

    def document_score(self, scores: np.ndarray) -> float:
        return float(1 - np.exp(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def telling_features(sample: DataFrame) -> list[str]:
    """The features whose share of toxic documents exceeds that of clean ones most clearly."""
    @F.arrow_udf("array<string>")
    def document_features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({f for w in set(WORD.findall(t.as_py().lower()))
                                 for f in features(w)}) for t in texts], pa.list_(pa.string()))

    toxic, clean = F.col("toxic") == 1, F.col("toxic") == 0
    n1, n0 = sample.agg(F.count_if(toxic), F.count_if(clean)).first()
    if not (n1 and n0):
        return []
    counted = (sample.select("toxic", F.explode(document_features("text")).alias("feature"))
               .groupBy("feature").agg(F.count_if(toxic).alias("a"), F.count_if(clean).alias("b")))
    share = (F.col("a") + F.col("b") + 1) / (n1 + n0 + 2)
    error = F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    found = (counted.filter(F.col("a") >= LEAST_DOCUMENTS)
             .withColumn("evidence", (F.col("a") / n1 - F.col("b") / n0) / error)
             .filter(F.col("evidence") >= LEAST_EVIDENCE)
             .orderBy(F.desc("evidence"), "feature").limit(FEATURES))
    return [r.feature for r in found.collect()]


def examples(sample: DataFrame, names: list[str]) -> list:
    """Rows (toxic, hits) of the sample: the telling features of every sentence
    that has any, which is all that training needs."""
    index = {name: i for i, name in enumerate(names)}
    finder = SentenceModel(dict.fromkeys(names, 0.0), 0.0)

    @F.arrow_udf("array<array<int>>")
    def hits(texts: pa.Array) -> pa.Array:
        found = [[finder.telling(s) for s in SENTENCE_END.split(t.as_py())] for t in texts]
        return pa.array([[sorted(index[f] for f in bag) for bag in bags if bag]
                         for bags in found], pa.list_(pa.list_(pa.int32())))

    return (sample.select("doc_id", "toxic", hits("text").alias("hits"))
            .orderBy("doc_id", "hits").collect())


def train(rows: list, names: list[str], share: float) -> SentenceModel:
    """Fit sentence weights to the noisy-or likelihood of the document labels.

    ``share`` of the corpus is toxic; clean documents weigh what makes up for
    a sample with another share."""
    truth = np.array([r.toxic for r in rows], np.int64)
    n_toxic = max(1, int(truth.sum()))
    clean_weight = (1 - share) / max(share, 1e-6) * n_toxic / max(1, len(truth) - n_toxic)
    bags = [(document, bag) for document, r in enumerate(rows) for bag in r.hits]
    at = np.array([document for document, _ in bags], np.int64)
    row = np.repeat(np.arange(len(bags)), [len(bag) for _, bag in bags])
    column = np.array([i for _, bag in bags for i in bag], np.int64)
    values = np.zeros(len(names) + 1)
    values[-1] = START
    squares = np.full_like(values, 1e-8)
    for _ in range(ROUNDS if names else 0):
        p = 1 / (1 + np.exp(-values[-1] - np.bincount(row, values[column], len(at))))
        clean = np.bincount(at, np.log1p(-np.minimum(p, 1 - 1e-12)), len(rows))
        any_toxic = np.maximum(-np.expm1(clean), 1e-12)
        # The slope of the loss in a sentence's logit is its probability times this.
        blame = np.where(truth == 1, -np.exp(clean) / any_toxic, clean_weight)
        slope = blame[at] * p
        gradient = np.append(np.bincount(column, slope[row], len(names)), slope.sum()) / len(rows)
        gradient[:-1] += DECAY * values[:-1]
        squares += gradient ** 2
        values -= STEP * gradient / np.sqrt(squares)
    return SentenceModel(dict(zip(names, values[:-1].tolist())), float(values[-1]))


def scored(model: SentenceModel, text: Column) -> Column:
    """A struct (score, sentences): the document's probability and the offending
    sentences.  A text that is NULL or has no sentence scores 0."""
    @F.arrow_udf("score double, sentences array<string>")
    def score(texts: pa.Array) -> pa.Array:
        totals, offending = [], []
        for value in texts:
            sentences, scores = model.sentence_scores(value.as_py() or "")
            totals.append(model.document_score(scores))
            offending.append([s for s, p in zip(sentences, scores) if p >= TOXIC])
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.float64()), pa.array(offending, pa.list_(pa.string()))],
            ["score", "sentences"])
    return score(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 per_label: int = PER_LABEL) -> SentenceModel:
    """Train on a bounded sample of ``per_label`` toxic and as many clean documents.

    Rows of the held-out fold and rows without a label are not used.  Without
    any toxic row no word counts as toxic."""
    known = labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    sample = stored(labelled_sample(documents, known, "toxic", per_label)
                    .filter("text is not null"), "toxicity-sample")
    names = telling_features(sample)
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    return train(examples(sample, names), names, share)


def score_toxicity(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Per row of ``documents``: doc_id, score (0 to 1) and the offending sentences."""
    return (documents.select("doc_id", scored(model, F.col("text")).alias("s"))
            .select("doc_id", "s.score", "s.sentences"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and the sentences to blame."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")
