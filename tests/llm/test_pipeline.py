"""The stages one after the other, on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from gridshare.llm.common import read_documents


def test_every_stage_acts_and_keeps_the_columns(spark, small_dir):
    docs = read_documents(spark, small_dir).withColumn("size", F.lit("mine"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > .8 * counts[0]
    assert docs.filter("size != 'mine'").count() == 0


def test_run_returns_shards(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert {"shard", "slot"} <= set(result.columns)
    assert result.select("shard", "slot").distinct().count() == result.count()
