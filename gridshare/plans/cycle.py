"""The scheduled cycle: load what has landed, then rebuild the stored tables.

The rebuild starts only after the load has succeeded, so a failed load leaves
the tables that charts read as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.loads import (incremental_load, latest_fetch, months_of, quarantine_pages,
                                   records_of, replay_table)
from gridshare.plans.rebuild import full_rebuild
from gridshare.session import fresh_folder
from gridshare.sinks.raw_table import RawTable
from gridshare.sinks.warehouse import Warehouse
from gridshare.sources.tables import read_feed_pages, read_load_runs


def refresh_cycle(table: RawTable, warehouse: Warehouse, pages: DataFrame,
                  load_runs: DataFrame) -> int:
    """Load the incremental runs' pages that no earlier cycle has loaded, then
    replace staging and the marts in ``warehouse``.  Returns the rows loaded."""
    table.ensure()
    quarantine_pages(table, pages, load_runs, "incremental")
    records = records_of(pages, load_runs, "incremental").checkpoint(eager=True)
    new = records.join(table.loaded_records(months_of(records)), ["page_id", "position",
                                                                  "fetched_at"], "left_anti")
    written = incremental_load(table, new, latest_fetch(pages, load_runs, "incremental"))
    full_rebuild(warehouse, table.read())
    return written


def served_shares(warehouse: Warehouse) -> DataFrame:
    """The stored share marts in one table, as charts read them."""
    marts = [warehouse.read(name).select(
        F.lit(name).alias("table_name"), F.col(bucket).alias("bucket"), "type_name",
        F.col(value).alias("value"), F.col(total).alias("total"), "share_pct")
        for name, bucket, value, total in (
            ("daily_share", "day", "fueltype_daily_value", "daily_total"),
            ("monthly_share", "month", "fueltype_monthly_value", "monthly_total"))]
    return reduce(DataFrame.unionByName, marts)


def run_scheduled_refresh(spark: SparkSession, data_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """One cycle over the landed pages, on top of the raw rows of ``data_dir``."""
    stored = Warehouse(spark, warehouse or fresh_folder(spark, "scheduled_refresh"))
    refresh_cycle(replay_table(spark, data_dir, "scheduled_refresh"), stored,
                  read_feed_pages(spark, data_dir), read_load_runs(spark, data_dir))
    return served_shares(stored)
