"""Serving the stored marts to charts: default date range, fuel choices,
per-request daily share series, and the monthly bar-chart series.

Series filters never renormalise shares: totals and shares come from the
mart unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import month_spine, month_start
from gridshare.operators.sequence import number_rows
from gridshare.operators.ranking import mart_order
from gridshare.plans.marts import run_daily_share, run_monthly_share
from gridshare.sinks.warehouse import Warehouse
from gridshare.sources.tables import read_dashboard_requests

SERIES_COLUMNS = ["request_id", "day", "type_name", "fueltype_daily_value", "daily_total",
                  "share_pct"]


def date_bounds(daily: DataFrame) -> DataFrame:
    """Earliest and latest non-NULL day of the unfiltered daily mart."""
    return daily.agg(F.min("day").alias("min_day"), F.max("day").alias("max_day"))


def fuel_options(daily: DataFrame) -> DataFrame:
    """Distinct non-NULL labels with their 1-based place in code-point order."""
    labels = daily.filter(F.col("type_name").isNotNull()).select("type_name").distinct()
    return number_rows(labels, [F.col("type_name").asc()], "position") \
        .select("type_name", F.col("position").cast("int").alias("position"))


def request_ranges(requests: DataFrame, min_day, max_day) -> DataFrame:
    """Each request's effective inclusive range: a missing bound defaults to
    the mart's first or last day."""
    return requests.select(
        "request_id", "labels",
        F.coalesce(F.col("start_day"), F.lit(min_day).cast("date")).alias("effective_start"),
        F.coalesce(F.col("end_day"), F.lit(max_day).cast("date")).alias("effective_end"))


def share_series(requests: DataFrame, daily: DataFrame, min_day, max_day) -> DataFrame:
    """The mart rows each chart request selects.

    A request's range is cut to the mart's days and split into calendar
    months; requests and mart rows then meet in an equi-join on the month
    (and on the label when labels are chosen), followed by the exact day
    filter.  This avoids a nested-loop range join as requests and days grow.
    """
    ranges = request_ranges(requests, min_day, max_day)
    lo = F.greatest(F.col("effective_start"), F.lit(min_day).cast("date"))
    hi = F.least(F.col("effective_end"), F.lit(max_day).cast("date"))
    months = ranges.select("request_id", "labels", "effective_start", "effective_end",
                           F.explode(month_spine(lo, hi)).alias("month"))
    chosen = F.coalesce(F.size("labels"), F.lit(0)) > 0
    mart = daily.filter(F.col("day").isNotNull()) \
                .withColumn("month", month_start(F.col("day")))
    in_range = F.col("day").between(F.col("effective_start"), F.col("effective_end"))

    by_label = (months.filter(chosen)
                      .select("request_id", "month", "effective_start", "effective_end",
                              F.explode(F.array_distinct("labels")).alias("type_name"))
                      .join(mart, ["month", "type_name"])
                      .filter(in_range))
    all_labels = (months.filter(~chosen).drop("labels")
                        .join(mart, ["month"])
                        .filter(in_range))
    return by_label.select(*SERIES_COLUMNS).unionByName(all_labels.select(*SERIES_COLUMNS))


def request_summary(requests: DataFrame, daily: DataFrame, min_day, max_day) -> DataFrame:
    """Per request: effective range, labels matched (a NULL label is none) and
    mart rows selected.

    Rows are counted per month and label first.  Only in months that a range
    covers in part are single days looked at, so no request is expanded into
    its rows."""
    ranges = request_ranges(requests, min_day, max_day)
    lo = F.greatest(F.col("effective_start"), F.lit(min_day).cast("date"))
    hi = F.least(F.col("effective_end"), F.lit(max_day).cast("date"))
    months = (ranges.select("request_id", "labels", lo.alias("lo"), hi.alias("hi"),
                            F.explode(month_spine(lo, hi)).alias("month"))
              .withColumn("whole", (F.col("lo") <= F.col("month"))
                          & (F.col("hi") >= F.last_day("month"))))
    days = (daily.filter(F.col("day").isNotNull())
            .select(month_start(F.col("day")).alias("month"), "day", "type_name"))
    counted = days.groupBy("month", "type_name").agg(F.count("*").alias("n"))
    chosen = ((F.coalesce(F.size("labels"), F.lit(0)) <= 0)
              | F.array_contains("labels", F.col("type_name")))
    whole = months.filter("whole").join(counted, "month").filter(chosen)
    ends = (months.filter("not whole").join(days, "month").filter(chosen)
            .filter(F.col("day").between(F.col("lo"), F.col("hi"))).withColumn("n", F.lit(1)))
    counts = (whole.select("request_id", "type_name", "n")
              .unionByName(ends.select("request_id", "type_name", "n")).groupBy("request_id")
              .agg(F.count_distinct("type_name").cast("int").alias("labels_matched"),
                   F.sum("n").alias("rows")))
    return (ranges.drop("labels").join(counts, "request_id", "left")
            .select("request_id", "effective_start", "effective_end",
                    F.coalesce("labels_matched", F.lit(0)).alias("labels_matched"),
                    F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")))


def monthly_energy_series(monthly: DataFrame) -> DataFrame:
    return monthly.select("month", "type_name", "fueltype_monthly_value")


def label_monthly_share(monthly: DataFrame, label: str) -> DataFrame:
    return monthly.filter(F.col("type_name") == F.lit(label)).select("month", "share_pct")


def share_year_over_year(monthly: DataFrame) -> DataFrame:
    """Each label's monthly share next to its share in the same calendar
    month one year earlier, and the change in percentage points.

    The earlier month is matched by date, so a gap in a label's series gives
    NULL rather than comparing with the wrong month.  Both sides are the
    monthly mart (one row per month and label), so the join is small."""
    before = monthly.select(F.add_months(F.col("month"), 12).alias("b_month"),
                            F.col("type_name").alias("b_label"),
                            F.col("share_pct").alias("share_pct_year_before"))
    joined = monthly.filter(F.col("month").isNotNull()).join(
        before, (F.col("month") == F.col("b_month"))
        & F.col("type_name").eqNullSafe(F.col("b_label")), "left")
    return joined.select(
        "month", "type_name", "share_pct", "share_pct_year_before",
        (F.col("share_pct") - F.col("share_pct_year_before")).alias("change_points"))


def _daily(spark: SparkSession, data_dir: str, warehouse: str | None) -> DataFrame:
    """The stored daily mart; without a warehouse it is built first."""
    if warehouse:
        return Warehouse(spark, warehouse).read("daily_share")
    return run_daily_share(spark, data_dir)


def _monthly(spark: SparkSession, data_dir: str, warehouse: str | None) -> DataFrame:
    if warehouse:
        return Warehouse(spark, warehouse).read("monthly_share")
    return run_monthly_share(spark, data_dir)


def _bounds(daily: DataFrame):
    row = date_bounds(daily).first()
    return row["min_day"], row["max_day"]


def run_date_bounds(spark: SparkSession, data_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    return date_bounds(_daily(spark, data_dir, warehouse))


def run_fuel_options(spark: SparkSession, data_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    return fuel_options(_daily(spark, data_dir, warehouse))


def run_daily_share_series(spark: SparkSession, data_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    daily = _daily(spark, data_dir, warehouse)
    lo, hi = _bounds(daily)
    series = share_series(read_dashboard_requests(spark, data_dir), daily, lo, hi)
    return series.orderBy("request_id", F.col("day").asc(),
                          F.col("share_pct").desc_nulls_first(),
                          F.col("type_name").asc_nulls_last())


def run_request_summary(spark: SparkSession, data_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    daily = _daily(spark, data_dir, warehouse)
    return request_summary(read_dashboard_requests(spark, data_dir), daily, *_bounds(daily))


def run_monthly_energy_series(spark: SparkSession, data_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    monthly = _monthly(spark, data_dir, warehouse)
    return monthly_energy_series(monthly.orderBy(*mart_order("month")))


def run_share_year_over_year(spark: SparkSession, data_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    compared = share_year_over_year(_monthly(spark, data_dir, warehouse))
    return compared.orderBy(F.col("month"), F.col("type_name").asc_nulls_last())


def run_fuel_monthly_share(spark: SparkSession, data_dir: str, label: str = "Solar",
                           warehouse: str | None = None) -> DataFrame:
    monthly = _monthly(spark, data_dir, warehouse)
    return label_monthly_share(monthly, label).orderBy(F.col("month").asc_nulls_last())
