"""Serving the daily share mart from a relational database.

The mart is written to a database table in insert batches and read back in
parallel ranges of its day column, the way a dashboard that queries a
database is fed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.schemas import DAILY_COLUMNS
from gridshare.sinks.jdbc import write_jdbc
from gridshare.sources.jdbc import read_jdbc


def daily_share_round_trip(daily: DataFrame, url: str, table: str,
                           properties: dict[str, str] | None = None,
                           read_partitions: int = 8) -> DataFrame:
    """Write the daily mart to ``table`` and return it read back, split over
    ``day``.  The day bounds come from one small aggregate of the mart."""
    write_jdbc(daily.select(*DAILY_COLUMNS), url, table, properties)
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    lo = bounds["lo"] or "1970-01-01"
    hi = bounds["hi"] or lo
    back = read_jdbc(daily.sparkSession, url, table, "day", lo, hi, read_partitions,
                     properties)
    return back.select(F.col("day").cast("date"), "type_name",
                       F.col("fueltype_daily_value").cast("bigint"),
                       F.col("daily_total").cast("bigint"),
                       F.col("share_pct").cast("double"))
