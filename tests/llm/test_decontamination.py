"""Benchmark passages against a scan of every word window."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gridshare.llm.decontamination import contamination, drop_contaminated, occurrences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        wanted = plain_words(passage)
        for k in range(max(1, len(wanted) - 9) if wanted else 0):
            window = wanted[k:k + 10]
            for s in range(len(words) - len(window) + 1):
                if words[s:s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    found.add(item)
    return len(words), len(hit), found


@pytest.fixture(scope="module")
def tables(spark, documents):
    rnd = random.Random(6)
    vocabulary = ["the", "the", "of", "É1", "naïve", *[f"w{i}" for i in range(60)]]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.choice([1, 3, 9, 10, 25]))))
             for i in range(12)]
    items += [(3, items[3][1]), (20, None), (21, " ..! "), (22, "the the the the the the the")]
    texts = [None, "", "...", "the " * 3000, items[4][1]]
    for _ in range(40):
        passage = rnd.choice(items)[1] or ""
        cut = passage.split()[rnd.randrange(3):]
        texts.append(", ".join([*rnd.choices(vocabulary, k=20), *cut, *rnd.choices(vocabulary, k=5)])
                     .upper().replace("É", "É"))
    rows = [*enumerate(texts), (7, texts[7])]
    table = documents(rows).withColumn("w", F.lit("mine")).withColumn("text_key", F.lit(0))
    return table, spark.createDataFrame(items, "item_id bigint, text string"), rows, items


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_hits_equal_brute_force(tables, broadcast_rows):
    table, benchmark, rows, items = tables
    found = contamination(table, benchmark, broadcast_rows).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert (r.n_words, r.n_hit, set(r["items"])) == plain_hits(texts[r.doc_id], items)
    assert sum(r.n_hit > 0 for r in found) > 10


def test_word_positions_travel_without_their_text(spark, tables):
    table, benchmark, _, _ = tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = occurrences(table, benchmark, 0)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [columns.split(", ") for columns in
             re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    names = [{c.split("#")[0] for c in columns} for columns in moved]
    assert any({"at", "shingle"} <= n for n in names)
    assert not any("w" in n and "at" in n for n in names)


def test_clean_documents_stay_as_they_are(tables):
    table, benchmark, rows, items = tables
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    clean = sorted(i for i, t in rows if not plain_hits(t, items)[1])
    assert sorted(r.doc_id for r in kept.collect()) == clean


def test_empty_tables(tables, documents):
    table, benchmark, rows, _ = tables
    assert contamination(documents([]), benchmark).count() == 0
    assert drop_contaminated(table, benchmark.limit(0)).count() == len(rows)
