"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last one also says which shard and slot each document has.  ``run`` writes
every stage's documents as Parquet, which the next one reads, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm import decontamination, language, mixing, sharding, simhash
from gridshare.llm.common import read_documents, stored, unused_name
from gridshare.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return language.drop_unidentified(docs, language.fit_languages(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its weight."""
    size = unused_name(docs, "size")
    sized = docs.withColumn(size, mixing.word_count(F.col("text")))
    mixed = mixing.mix_documents(sized, size=size).filter("copies > 0")
    return (mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col("document")[c].alias(c) for c in docs.columns]))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    text = F.col("text")
    return sharding.shard_rows(docs, sharding.text_bytes(text), sharding.text_group(text))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
