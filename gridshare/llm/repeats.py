"""Removing long passages that an earlier document already has.

A passage counts from fifty words on.  Hashing every window of fifty words
would multiply the corpus, so shorter anchors are hashed first, and only where
a position modulo 31 lies in a difference cover.  Any two positions have an
offset below 31 that takes both into the cover, so two equal windows always
share an anchor of twenty words at the same offset in both.  Whole windows are
hashed only around anchors that several documents have, which extends each
match to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import read_documents, stored, text_key

WINDOW_WORDS = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of these
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

# Fixed odd multipliers of the rolling hash (64-bit mixing constants).
LEFT, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: str) -> list[bytes]:
    """Words between the six ASCII space characters, which is how bytes split."""
    return text.encode("utf-8", "surrogatepass").split()


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = (left * LEFT + right) * MIX
    return both ^ (both >> np.uint64(31))


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, built from runs of 1, 2, 4, ..."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    run = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashed, done, size = None, 0, 1
    while True:
        if length & size:
            part = run[done:done + count]
            hashed = part if hashed is None else _joined(hashed, part)
            done += size
        if done == length:
            return hashed
        run = _joined(run[:-size], run[size:])
        size *= 2


def covered_positions(count: int) -> np.ndarray:
    """The first ``count`` positions that lie in the cover."""
    rounds = np.arange(0, count, PERIOD)[:, None] + np.array(COVER)
    return rounds[rounds < count]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc_id, at) for the anchors of every document."""
    for batch in batches:
        ids, anchors, places = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            hashes = window_hashes(split_words(text.as_py()), ANCHOR_WORDS)
            at = covered_positions(len(hashes))
            anchors.append(hashes[at].view(np.int64))
            places.append(at)
            ids.append(np.full(len(at), doc_id, np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(ids)),
                 pa.array(np.concatenate(places).astype(np.int64))], ["anchor", "doc_id", "at"])


def _near(marked: np.ndarray, count: int) -> np.ndarray:
    """Window starts, of ``count``, whose window holds a marked anchor.

    Marks past the end belong to another text with the same doc_id."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.clip(marked - (PERIOD - 1), 0, count), 1)
    np.add.at(edges, np.minimum(marked + 1, count), -1)
    return np.cumsum(edges[:-1]) > 0


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around shared anchors, and whether an earlier or a later
    document shares one of their anchors."""
    names = ["window", "doc_id", "text_key", "start", "has_earlier", "has_later"]
    for batch in batches:
        for row in range(batch.num_rows):
            hashes = window_hashes(split_words(batch["text"][row].as_py()), WINDOW_WORDS)
            marks = batch["marks"][row].values.to_numpy()
            at = marks >> 2
            earlier = _near(at[marks & 2 > 0], len(hashes))
            later = _near(at[marks & 1 > 0], len(hashes))
            start = np.flatnonzero(earlier | later)
            if len(start):
                same = np.ones(len(start), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[start].view(np.int64)),
                     pa.array(same * batch["doc_id"][row].as_py()),
                     pa.array(same * batch["text_key"][row].as_py()), pa.array(start),
                     pa.array(earlier[start]), pa.array(later[start])], names)


WINDOWS = ("window long, doc_id long, text_key long, start long, "
           "has_earlier boolean, has_later boolean")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, starts): the windows of each document that a document
    with a smaller doc_id has too."""
    texts = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    anchors = texts.mapInArrow(_anchors, "anchor long, doc_id long, at long")
    shared = stored(anchors.groupBy("anchor")
                    .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .filter("first < last"), "shared-anchors")
    mark = (F.col("at") * 4 + F.when(F.col("first") < F.col("doc_id"), 2).otherwise(0)
            + F.when(F.col("last") > F.col("doc_id"), 1).otherwise(0))
    marks = (anchors.join(shared, "anchor").groupBy("doc_id")
             .agg(F.collect_list(mark).alias("marks")))
    windows = stored(texts.join(marks, "doc_id")
                     .select("doc_id", "text", text_key(F.col("text")).alias("text_key"), "marks")
                     .mapInArrow(_windows, WINDOWS), "candidate-windows")
    first = stored(windows.filter("has_later").groupBy("window")
                   .agg(F.min("doc_id").alias("first")), "first-windows")
    return (windows.filter("has_earlier").join(first, "window").filter("first < doc_id")
            .groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, starts in zip(batch["text"], batch["starts"]):
            words = split_words(text.as_py() or "")
            n_words.append(len(words))
            if starts.is_valid:
                at = starts.values.to_numpy()
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW_WORDS, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64())], ["doc_id", "kept_text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, kept_text, n_words and n_removed.

    A word goes if a window of fifty words covers it that also starts in a
    document with a smaller doc_id, whatever is removed there.  Kept words are
    joined by one space.  NULL texts have no words.  Rows without a doc_id lose
    nothing and take nothing away; rows that share one take nothing from each
    other.  Repeated rows stay.  Other columns are not read."""
    cuts = stored(repeated_windows(documents), "repeated-windows").withColumnsRenamed(
        {"doc_id": "cut_id", "text_key": "cut_key"})
    keyed = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    joined = keyed.join(cuts, (F.col("doc_id") == F.col("cut_id"))
                        & (F.col("text_key") == F.col("cut_key")), "left")
    return joined.select("doc_id", "text", "starts").mapInArrow(
        _cut, "doc_id long, kept_text string, n_words long, n_removed long")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, with a digest of the words it keeps."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
