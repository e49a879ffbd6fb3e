"""Consistency checks of the share marts: zero totals that would fail the
strict mart, shares that must add up to 100, monthly values that must equal
summed daily values, and the rankings the marts are served in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import month_start
from gridshare.operators.ranking import share_positions, top_share
from gridshare.plans.marts import daily_share, daily_totals, monthly_share
from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw


def zero_total_days(totals: DataFrame) -> DataFrame:
    """Days whose non-NULL label values exist and add up to exactly zero."""
    return (totals.groupBy("day")
                  .agg(F.sum("value").alias("total"), F.count("value").alias("known"),
                       F.count(F.lit(1)).cast("int").alias("labels"))
                  .filter((F.col("known") > 0) & (F.col("total") == 0))
                  .select("day", "labels"))


def share_sums(guarded_daily: DataFrame) -> DataFrame:
    """Per day: labels, NULL shares and the sum of the non-NULL shares."""
    return guarded_daily.groupBy("day").agg(
        F.count(F.lit(1)).cast("int").alias("labels"),
        F.count_if(F.col("share_pct").isNull()).cast("int").alias("null_shares"),
        F.sum("share_pct").alias("share_sum"))


def monthly_daily_reconciliation(monthly: DataFrame, guarded_daily: DataFrame) -> DataFrame:
    """Each monthly value next to the sum of its month's daily values.

    Both sides are small marts; the full outer join matches NULL months and
    labels as values."""
    daily = (guarded_daily.groupBy(month_start(F.col("day")).alias("d_month"),
                                   F.col("type_name").alias("d_label"))
                          .agg(F.sum("fueltype_daily_value").alias("daily_sum")))
    m = monthly.select(F.col("month").alias("m_month"), F.col("type_name").alias("m_label"),
                       F.col("fueltype_monthly_value").alias("monthly_value"),
                       F.lit(True).alias("in_monthly"))
    joined = m.join(daily, (F.col("m_month").eqNullSafe(F.col("d_month")))
                    & (F.col("m_label").eqNullSafe(F.col("d_label"))), "full_outer")
    present = F.col("in_monthly").isNotNull()
    return joined.select(
        F.when(present, F.col("m_month")).otherwise(F.col("d_month")).alias("month"),
        F.when(present, F.col("m_label")).otherwise(F.col("d_label")).alias("type_name"),
        "monthly_value", "daily_sum",
        F.col("monthly_value").eqNullSafe(F.col("daily_sum")).alias("equal"))


def _staging(spark, data_dir):
    return stg_energy_data(read_raw(spark, data_dir))


def run_zero_total_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_total_days(daily_totals(_staging(spark, data_dir)))


def run_share_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_sums(daily_share(_staging(spark, data_dir), on_zero="null"))


def run_monthly_daily_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir)
    return monthly_daily_reconciliation(monthly_share(staging),
                                        daily_share(staging, on_zero="null"))


def run_top_fuel_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_share(daily_share(_staging(spark, data_dir), on_zero="null"), "day")


def run_daily_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_positions(daily_share(_staging(spark, data_dir)), "day")


def run_monthly_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_positions(monthly_share(_staging(spark, data_dir)), "month")
