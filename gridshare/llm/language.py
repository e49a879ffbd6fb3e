"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each keeps its
strongest response, and a softmax layer turns the responses into languages.
The network is trained with numpy on windows of labelled documents and then
applied to every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import fold, labelled_sample, read_documents

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8            # of each width
PER_LANGUAGE = 1500    # about so many documents a language train the network,
PIECES = 4             # each with so many pieces of one window's length
EPOCHS, STEP, BATCH = 12, 0.02, 128
FOLDS, HELD_OUT = 5, 0
NONE = "und"
LEAST_SCORE = 0.4      # average probability from which a text counts as written in a language


@dataclass
class ByteNetwork:
    """``filters[w]`` has one weight per place in the filter, byte value and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray,
                  locate: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window and, if asked, where it is."""
        best, places = [], []
        for table in self.filters:
            steps = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :steps], axis=0)
            for j in range(1, len(table)):
                total += table[j].take(windows[:, j:j + steps], axis=0)
            best.append(total.max(axis=1))
            if locate:
                places.append(total.argmax(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.responses(windows)[0] @ self.weights + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: str) -> np.ndarray:
    """All windows of the text, lower-cased in A-Z; zeros fill up the last one."""
    data = text.encode("utf-8", "surrogatepass").lower()
    count = max(1, -(-len(data) // WINDOW_BYTES))
    return np.frombuffer(data.ljust(count * WINDOW_BYTES, b"\0"), np.uint8).reshape(count, -1)


def train(texts: list[list[str]], labels: list[str], seed: int = 42) -> ByteNetwork:
    """Cross-entropy by Adam steps over one random window of each text an epoch.

    Each text is given as some pieces of it."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    windows = [np.concatenate([cut_windows(piece) for piece in pieces]) for pieces in texts]
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages,
                      [rng.normal(0, .1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, .1, (size, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    values = [*net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(EPOCHS):
        drawn = np.stack([w[rng.integers(len(w))] for w in windows])
        for rows in np.array_split(rng.permutation(len(drawn)), -(-len(drawn) // BATCH)):
            x, n = drawn[rows], len(rows)
            hidden, places = net.responses(x, locate=True)
            error = softmax(hidden @ net.weights + net.bias)
            error[np.arange(n), truth[rows]] -= 1
            error /= n
            back = (error @ net.weights.T) * (hidden > 0)
            gradients = []
            for k, table in enumerate(net.filters):
                g, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(table)):  # only the strongest place of a filter learns
                    seen = np.take_along_axis(x, places[k] + j, axis=1)
                    np.add.at(g[j], (seen, np.arange(FILTERS)[None, :]), own)
                gradients.append(g)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for v, g, (mean, square) in zip(values, gradients, moments):
                mean += .1 * (g - mean)
                square += .001 * (g * g - square)
                v -= STEP * (mean / (1 - .9 ** step)
                             / (np.sqrt(square / (1 - .999 ** step)) + 1e-8))
    return net


def predicted(net: ByteNetwork, text: Column) -> Column:
    """A struct (lang_pred, score) for each text: the language whose probability,
    averaged over all windows, is highest."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for value in texts:
            t = value.as_py() or ""
            if not any(map(str.isalpha, t)) or not net.languages:
                names.append(NONE)
                scores.append(0.0)
                continue
            windows = cut_windows(t)
            total = sum(net.probabilities(windows[i:i + 64]).sum(axis=0)
                        for i in range(0, len(windows), 64))
            best = int(total.argmax())
            names.append(net.languages[best])
            scores.append(min(1.0, float(total[best]) / len(windows)))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])
    return predict(text)


def fit_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork:
    """Train on documents with a known ``lang`` outside the held-out fold.

    A bounded sample trains the network: ``per_language`` documents of each
    language, drawn by a hash of doc_id, and a few pieces from anywhere in each,
    so the driver gets little however long the texts are.  Without any sample,
    nothing is recognised."""
    room = F.greatest(F.length("text") - WINDOW_BYTES + 1, F.lit(1))
    pieces = F.array(*[F.substring(F.col("text"), F.pmod(F.xxhash64("doc_id", F.lit(i)), room)
                                   .cast("int") + 1, F.lit(WINDOW_BYTES)) for i in range(PIECES)])
    known = documents.select("doc_id", "lang").filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    rows = (labelled_sample(documents, known, "lang", per_language)
            .filter("text is not null").select("doc_id", "lang", pieces.alias("pieces"))
            .orderBy("doc_id", "pieces").collect())
    return train([r.pieces for r in rows], [r.lang for r in rows]) if rows else \
        ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0))


def identify_languages(documents: DataFrame, net: ByteNetwork) -> DataFrame:
    """Per row of ``documents``: doc_id, lang_pred and score (0 to 1).

    A text that is NULL or has no letter gets ``und`` and score 0."""
    return (documents.select("doc_id", predicted(net, F.col("text")).alias("p"))
            .select("doc_id", "p.lang_pred", "p.score"))


def drop_unidentified(documents: DataFrame, net: ByteNetwork) -> DataFrame:
    """Keep the documents written in some language; columns stay as they are.

    Texts without a letter go, and so do those in which no language reaches
    LEAST_SCORE: a mixture, or none that the network knows.  A network that knows no
    language cannot tell, so every text with a letter stays."""
    if not net.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    packed = documents.select(F.struct(*documents.columns).alias("document"),
                              predicted(net, F.col("text")).alias("p"))
    certain = (F.col("p.lang_pred") != NONE) & (F.col("p.score") >= LEAST_SCORE)
    return packed.filter(certain).select("document.*")


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_documents(spark, data_dir)
    found = identify_languages(documents, fit_languages(documents))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                        "lang_pred", "score")
