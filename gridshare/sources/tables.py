"""Named Parquet tables in one folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Readers only declare the scan; Catalyst
prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.schemas import RAW_COLUMNS

TABLES = ("raw_generation", "feed_pages", "load_runs", "facet_codes",
          "dashboard_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw generation table with exactly the raw columns."""
    return read_table(spark, data_dir, "raw_generation").select(*RAW_COLUMNS)


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def read_facet_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facet_codes")


def read_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")


def split_at(df: DataFrame, column: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` and rows at or after it (NULLs in neither)."""
    c = F.col(column)
    bound = F.lit(cutoff).cast(df.schema[column].dataType)
    return df.filter(c < bound), df.filter(c >= bound)
