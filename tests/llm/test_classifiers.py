"""Language, toxicity and quality models on held-out documents.

All texts are made up for these tests; the toxic words are invented ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridshare.llm import language, quality, toxicity
from gridshare.llm.common import bounded_sample, fold

SYLLABLES = {"en": ["the", "tion", "ing", "ough", "sh"], "fr": ["eau", "é", "qu", "ç", "ment"],
             "de": ["sch", "ü", "ung", "keit", "ei"]}
ODD = [(9000, None), (9001, ""), (9002, "12 34 !!"), (9003, "the ough " * 20_000)]


def sentence(rnd, lang, n=8):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, documents):
    """Every fifth document has a toxic sentence, every third is junk."""
    rnd = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        lang = rnd.choice(list(SYLLABLES))
        parts = [sentence(rnd, lang) for _ in range(rnd.randrange(2, 12))]
        if i % 5 == 0:
            parts.insert(rnd.randrange(len(parts)), f"you {rnd.choice(['vorgle', 'snibbit'])} there")
        text = ". ".join(parts)
        if i % 3 == 0:
            text = text.upper().replace(" ", "$$ ")
        rows.append((i, text, lang))
        labels.append((i, int(i % 3 > 0), int(i % 5 == 0)))
    labels += [(9000, 1, 0), (9001, None, None)]
    table = documents([*rows, *ODD]).withColumn("score", F.lit("mine"))
    return table, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), labels


def held_out_accuracy(found, truth, folds, held):
    right = [r for r in found.withColumn("fold", fold(F.col("doc_id"), folds))
             .filter(F.col("fold") == held).collect() if r.doc_id < 9000]
    return sum(r.predicted == truth[r.doc_id] for r in right) / len(right)


def test_languages(corpus):
    table, _, _ = corpus
    net = language.fit_languages(table, per_language=300)
    found = language.identify_languages(table, net).withColumn("predicted", F.col("lang_pred"))
    truth = {r.doc_id: r.lang for r in table.collect()}
    assert held_out_accuracy(found, truth, 5, 0) > .97
    odd = {r.doc_id: r for r in found.filter("doc_id >= 9000").collect()}
    assert [odd[i].lang_pred for i in (9000, 9001, 9002, 9003)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in odd.values())
    kept = language.drop_unidentified(table, net)
    assert kept.columns == table.columns and kept.count() == table.count() - 3


def test_a_text_in_no_one_language_is_dropped(corpus, documents):
    rnd, net = random.Random(4), language.fit_languages(corpus[0], per_language=300)
    mixture = " ".join(sentence(rnd, lang, 300) for lang in SYLLABLES)
    half = f"{sentence(rnd, 'en', 900)} {sentence(rnd, 'de', 300)}"
    kept = language.drop_unidentified(documents([(1, mixture), (2, half)]), net)
    assert [r.doc_id for r in kept.collect()] == [2]


def test_toxicity_finds_the_sentences(corpus):
    table, labels, rows = corpus
    found = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).withColumn(
        "predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))
    assert held_out_accuracy(found, {i: t for i, _, t in rows}, 4, 2) > .97
    blamed = [s.lower() for r in found.collect() for s in r.sentences]
    assert len(blamed) > 150
    assert sum("vorgle" in s or "snibbit" in s for s in blamed) > .95 * len(blamed)
    assert all(r.score < .3 for r in found.filter("doc_id >= 9000").collect())


def test_length_does_not_make_a_text_toxic():
    model = toxicity.SentenceModel({"vorgle": 6.0}, -3.0)
    _, scores = model.sentence_scores("the ough sh. " * 20_000)
    assert model.document_score(scores) == 0
    _, scores = model.sentence_scores("the ough sh. " * 20_000 + "you vorgle.")
    assert model.document_score(scores) > .9


def test_quality(corpus):
    table, labels, rows = corpus
    model, poor = quality.fit_quality(table, labels)
    found = quality.score_quality(table, model, poor).withColumn(
        "predicted", (F.col("score") >= quality.GOOD).cast("int"))
    assert held_out_accuracy(found, {i: q for i, q, _ in rows}, 5, 0) > .97
    assert found.count() == table.count()
    assert found.filter("score between 0 and 1").count() == table.count()


def test_nothing_to_learn_from(corpus, documents):
    table, labels, _ = corpus
    none = labels.limit(0)
    assert toxicity.score_toxicity(table, toxicity.fit_toxicity(table, none)).count() == 904
    assert quality.score_quality(table, *quality.fit_quality(table, none)).count() == 904
    empty = documents([])
    assert language.identify_languages(table, language.fit_languages(empty)).filter(
        "lang_pred = 'und'").count() == 904
    unlabelled = documents([(1, "Some words."), (2, "Слова"), (3, None), (4, ""), (5, "12 - 34")])
    kept = language.drop_unidentified(unlabelled, language.fit_languages(unlabelled))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert quality.score_quality(empty, *quality.fit_quality(table, labels)).count() == 0


def test_sample_is_bounded_and_repeatable(corpus):
    _, labels, _ = corpus
    drawn = sorted(r.doc_id for r in bounded_sample(labels, "toxic", 50).collect())
    assert 60 < len(drawn) <= 200
    assert drawn == sorted(r.doc_id for r in bounded_sample(labels.repartition(3), "toxic", 50)
                           .collect())
