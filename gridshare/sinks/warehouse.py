"""The staging table and the marts, each under a fixed name in one folder.

Build jobs replace a table there and charts read it, so every table has one
copy that any later job can find.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import month_start
from gridshare.operators.ranking import mart_order
from gridshare.schemas import DAILY_COLUMNS, MONTHLY_COLUMNS, REPORT_COLUMNS, STAGING_COLUMNS
from gridshare.session import fresh_folder
from gridshare.sinks.tables import replace_table

PART = "part_month"
TABLES = ("stg_energy_data", "energy_report", "daily_share", "monthly_share")
COLUMNS = {"stg_energy_data": STAGING_COLUMNS, "energy_report": REPORT_COLUMNS,
           "daily_share": DAILY_COLUMNS, "monthly_share": MONTHLY_COLUMNS}
# Columns that are not text; a table without rows has no file to tell their types.
TYPES = {"date_time": "timestamp_ntz", "inserted_at_local": "timestamp_ntz", "amt_energy": "int",
         "day": "date", "fueltype_daily_value": "bigint", "daily_total": "bigint",
         "fueltype_monthly_value": "bigint", "monthly_total": "bigint", "share_pct": "double",
         PART: "date"}


def schema_of(name: str) -> str:
    month = {"month": "int" if name == "energy_report" else "date"}
    return ", ".join(f"{c} {(TYPES | month).get(c, 'string')}" for c in [*COLUMNS[name], PART])


class Warehouse:
    """The stored staging table and marts under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """A stored table with its own columns, optionally only some months
        (pruned by partition)."""
        df = self.spark.read.schema(schema_of(name)).parquet(self.table_path(name))
        if months is not None:
            months = list(months)
            cond = F.col(PART).isin([m for m in months if m is not None])
            if None in months:
                cond = cond | F.col(PART).isNull()
            df = df.filter(cond)
        return df.select(*COLUMNS[name])

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace a table wholesale; returns its rows, which the files' footers count."""
        replace_table(with_part(df, name), self.table_path(name), [PART])
        return self.read(name).count()

    def served(self, name: str) -> DataFrame:
        """A stored table in its serving order (marts by bucket and share)."""
        df = self.read(name)
        if name == "daily_share":
            return df.orderBy(*mart_order("day"))
        if name == "monthly_share":
            return df.orderBy(*mart_order("month"))
        return df


def with_part(df: DataFrame, name: str) -> DataFrame:
    """Add the month a row is stored under."""
    bucket = {"stg_energy_data": month_start(F.col("date_time")),
              "energy_report": month_start(F.col("date_time")),
              "daily_share": F.trunc(F.col("day"), "month"),
              "monthly_share": F.col("month")}[name]
    return df.withColumn(PART, bucket)


def build(spark: SparkSession, name: str, df: DataFrame, warehouse: str | None) -> DataFrame:
    """Replace table ``name`` in the folder ``warehouse`` (a new one if None) and
    return its stored rows in serving order."""
    tables = Warehouse(spark, warehouse or fresh_folder(spark, name))
    tables.replace(name, df)
    return tables.served(name)
