"""Positions within a bucket (day or month) of a share mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_positions(mart: DataFrame, bucket: str) -> DataFrame:
    """1-based place of each label in its bucket: share descending with NULL
    first, then label ascending with NULL last.  A NULL bucket is ranked as a
    bucket of its own.  Each window partition holds one bucket's labels."""
    w = Window.partitionBy(bucket).orderBy(F.col("share_pct").desc_nulls_first(),
                                           F.col("type_name").asc_nulls_last())
    return mart.select(bucket, "type_name", "share_pct",
                       F.row_number().over(w).cast("int").alias("position"))


def top_share(mart: DataFrame, bucket: str) -> DataFrame:
    """The label with the largest non-NULL share per bucket; ties go to the
    smallest label, NULL label last."""
    w = Window.partitionBy(bucket).orderBy(F.col("share_pct").desc(),
                                           F.col("type_name").asc_nulls_last())
    rank = "__share_rank"
    return (mart.filter(F.col("share_pct").isNotNull())
                .withColumn(rank, F.row_number().over(w))
                .filter(F.col(rank) == 1)
                .select(bucket, "type_name", "share_pct"))


def mart_order(bucket: str) -> list[Column]:
    """Serving order of a share mart: bucket ascending with NULL last, then
    share descending with NULL first, then label for a total order."""
    return [F.col(bucket).asc_nulls_last(), F.col("share_pct").desc_nulls_first(),
            F.col("type_name").asc_nulls_last()]
