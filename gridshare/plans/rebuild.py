"""Rebuilding and refreshing the stored staging table and marts.

The four tables live in one warehouse folder, each stored as Parquet
partitioned by ``part_month`` (the reporting month of its rows; NULL
reporting days form their own partition).  A full rebuild replaces every
table wholesale: staging first, then the row report and both marts computed
from the stored staging table, which is read once instead of recomputing the
deduplication three times.  A refresh recomputes only the months a batch of
raw rows touches and overwrites just those partitions; other months stay as
stored.  Every table is a function of its own months' raw rows, so a refresh
gives the same tables as a rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import month_start
from gridshare.plans.marts import daily_share, monthly_share
from gridshare.plans.staging import energy_report, stg_energy_data
from gridshare.schemas import RAW_PARTITION
from gridshare.session import fresh_folder
from gridshare.sinks.raw_table import month_ranges
from gridshare.sinks.tables import overwrite_partitions
from gridshare.sinks.warehouse import PART, TABLES, Warehouse, with_part
from gridshare.sources.tables import read_raw

def _marts(staged: DataFrame) -> dict[str, DataFrame]:
    return {"energy_report": energy_report(staged),
            "daily_share": daily_share(staged),
            "monthly_share": monthly_share(staged)}


def full_rebuild(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Replace all four tables from ``raw``; returns rows stored per table.

    Fails, like the strict daily mart, when a day's total is exactly zero."""
    counts = {}
    counts["stg_energy_data"] = warehouse.replace("stg_energy_data", stg_energy_data(raw))
    staged = warehouse.read("stg_energy_data")
    for name, mart in _marts(staged).items():
        counts[name] = warehouse.replace(name, mart)
    return warehouse.spark.createDataFrame([(name, counts[name]) for name in TABLES],
                                           "table_name string, row_count bigint")


def refresh_months(warehouse: Warehouse, raw: DataFrame,
                   months: Iterable[dt.date | None]) -> None:
    """Recompute the given reporting months of all four tables from ``raw``
    and overwrite just those partitions.  When ``raw`` carries the raw
    table's month partition column, the months also prune its partitions."""
    months = list(months)
    if not months:
        return
    touched = raw.filter(month_ranges("period", months))
    if RAW_PARTITION in raw.columns:
        part = F.col(RAW_PARTITION).isin([m for m in months if m is not None])
        if None in months:
            part = part | F.col(RAW_PARTITION).isNull()
        touched = raw.filter(part).filter(month_ranges("period", months))
    staging = with_part(stg_energy_data(touched), "stg_energy_data")
    overwrite_partitions(staging, warehouse.table_path("stg_energy_data"), [PART])
    staged = warehouse.read("stg_energy_data", months)
    for name, mart in _marts(staged).items():
        overwrite_partitions(with_part(mart, name), warehouse.table_path(name), [PART])


def touched_months(batch: DataFrame) -> list[dt.date | None]:
    """Reporting months of a batch, NULL period as its own month."""
    return [r[0] for r in batch.select(month_start(F.col("period"))).distinct().collect()]


def refresh_after_batch(warehouse: Warehouse, raw: DataFrame, batch: DataFrame) -> None:
    """Bring the tables up to date after ``batch`` reached the raw table.

    The months come from the incoming batch itself, not from the rows that
    survived the load, so replaying a batch after a crash repairs them."""
    refresh_months(warehouse, raw, touched_months(batch))


def run_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    return full_rebuild(warehouse, read_raw(spark, data_dir))
