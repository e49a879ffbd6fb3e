"""Raw-table selections a load or a reader asks for: requested facets, a
reporting-day range and a newest-first page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators.filters import period_between, requested_facets
from gridshare.operators.paging import newest_first
from gridshare.sources.tables import read_facet_codes, read_raw


def run_facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return requested_facets(read_raw(spark, data_dir), read_facet_codes(spark, data_dir))


def run_period_filter(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                      end: str = "2024-03-31") -> DataFrame:
    return period_between(read_raw(spark, data_dir), start, end)


def run_newest_page(spark: SparkSession, data_dir: str, offset: int = 0,
                    length: int = 5000) -> DataFrame:
    return newest_first(read_raw(spark, data_dir), offset, length)
