"""Removed passages against a look-up of every window of fifty words."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gridshare.llm.repeats import COVER, PERIOD, remove_repeats


def plain_result(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - 49 if i is not None else 0):
            window = tuple(w[k:k + 50])
            first[window] = min(i, first.get(window, i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=repr)


def test_the_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removed_words_equal_brute_force(documents):
    rnd = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(500)]
    passages = [rnd.choices(vocabulary, k=n) for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(60):
        body = rnd.choices(vocabulary, k=rnd.randrange(90))
        for p in rnd.sample(passages, 2):
            at = rnd.randrange(len(body) + 1)
            body[at:at] = p
        rows.append((i, rnd.choice([" ", "\n", " \t"]).join(body)))
    rows += [(100, None), (101, ""), (102, "same " * 5000), (103, "same " * 60), (None, rows[0][1]),
             (104, rows[3][1]), (104, rows[3][1])]
    rnd.shuffle(rows)
    table = documents(rows).withColumn("start", F.lit("mine"))
    found = sorted(map(tuple, remove_repeats(table).select(
        "doc_id", "n_words", "n_removed", "kept_text").collect()), key=repr)
    assert found == plain_result(rows)
    assert sum(r[2] > 0 for r in found) > 30


def test_different_texts_with_one_doc_id(documents):
    rnd = random.Random(3)
    long, short = (" ".join(f"w{rnd.randrange(10**6)}" for _ in range(n)) for n in (900, 70))
    rows = [(1, long), (2, short), (7, f"new {long}"), (7, f"other {short}"), (7, "few words"),
            (8, f"{short} {long}")]
    found = sorted(map(tuple, remove_repeats(documents(rows)).select(
        "doc_id", "n_words", "n_removed", "kept_text").collect()), key=repr)
    assert found == plain_result(rows)


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
