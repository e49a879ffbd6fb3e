"""Writing tables as Parquet folders.

Every derived table is replaced wholesale by default.  Tables stored by
calendar month can instead have only the months present in the written rows
replaced (dynamic partition overwrite), which incremental refreshes use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gridshare.session import fresh_folder


def sized_for_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the table's partition columns before a write.

    The rebalance hint lets adaptive execution split a large partition value
    into advisory-sized tasks and merge small ones, so each partition folder
    gets a few right-sized files instead of one file per upstream task."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str,
                  partition_by: Sequence[str] = ()) -> str:
    """Replace everything stored at ``path`` with ``df``."""
    writer = sized_for_partitions(df, partition_by).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str,
                         partition_by: Sequence[str]) -> str:
    """Replace only the partitions present in ``df``; others stay as stored."""
    (sized_for_partitions(df, partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return path


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append ``df`` to the table at ``path``, creating it if absent."""
    writer = sized_for_partitions(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_and_read(spark: SparkSession, name: str, df: DataFrame,
                   order: Sequence[Column] = (), path: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` (a fresh folder unless ``path`` is given)
    and return the stored rows, in ``order`` when one is given."""
    path = path or f"{fresh_folder(spark, name)}/{name}"
    replace_table(df, path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order) if order else stored
