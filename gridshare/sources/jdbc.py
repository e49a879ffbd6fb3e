"""Reading a table from a relational database over JDBC in parallel.

The read is split into ranges of a partition column, each fetched by its own
task.  Timestamps come back without a time zone and dates stay dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower, upper, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range scans of
    ``partition_column`` between ``lower`` and ``upper`` (values outside the
    bounds still land in the first or last range)."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(max(1, partitions)))
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
