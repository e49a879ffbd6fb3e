"""The share marts: each fuel label's energy and percentage share per day or
per month, pooled over all operators, plus variants at other grains.

Shares are a ratio of sums.  A daily total of exactly zero fails the strict
daily mart; the monthly mart and the guarded variants give NULL instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import day_of, month_start
from gridshare.operators.aggregates import grouped_sum, share_of_total
from gridshare.operators.dedup import dedup_first, dedup_preferred_zone, keep_first
from gridshare.schemas import DAILY_COLUMNS, KEY_COLUMNS, MONTHLY_COLUMNS
from gridshare.plans.staging import shape_staging, stg_energy_data
from gridshare.sinks.warehouse import build
from gridshare.sources.tables import read_raw

def with_day(staging: DataFrame) -> DataFrame:
    return staging.withColumn("day", day_of(F.col("date_time")))


def with_month(staging: DataFrame) -> DataFrame:
    return staging.withColumn("month", month_start(F.col("date_time")))


def daily_totals(staging: DataFrame) -> DataFrame:
    """Energy per (day, type_name), summed over operators."""
    return grouped_sum(with_day(staging), ["day", "type_name"], "amt_energy")


def monthly_totals(staging: DataFrame) -> DataFrame:
    """Energy per (month, type_name), summed over operators and days."""
    return grouped_sum(with_month(staging), ["month", "type_name"], "amt_energy")


def daily_share(staging: DataFrame, on_zero: str = "error") -> DataFrame:
    """Each label's daily energy, the day's total and its share in percent."""
    return share_of_total(
        with_day(staging), ["day", "type_name"], ["day"], "amt_energy", on_zero,
        what="daily total", value_alias="fueltype_daily_value",
        total_alias="daily_total").select(*DAILY_COLUMNS)


def monthly_share(staging: DataFrame, on_zero: str = "null") -> DataFrame:
    """Each label's monthly energy, the month's total and its share in percent."""
    return share_of_total(
        with_month(staging), ["month", "type_name"], ["month"], "amt_energy",
        on_zero, what="monthly total", value_alias="fueltype_monthly_value",
        total_alias="monthly_total").select(*MONTHLY_COLUMNS)


def respondent_daily_share(staging: DataFrame) -> DataFrame:
    """Share of each label within each operator's day."""
    return share_of_total(
        with_day(staging), ["day", "respondent", "type_name"], ["day", "respondent"],
        "amt_energy", "null").select("day", "respondent", "type_name", "value",
                                     "total", "share_pct")


def operator_monthly_share(staging: DataFrame) -> DataFrame:
    """Each operator's monthly energy over all fuels and its share of the
    month's total pooled over operators: which grid operators drive the
    monthly mart."""
    return share_of_total(
        with_month(staging), ["month", "respondent"], ["month"], "amt_energy",
        "null", value_alias="operator_value", total_alias="monthly_total"
    ).select("month", "respondent", "operator_value", "monthly_total", "share_pct")


def revision_impact(raw: DataFrame) -> DataFrame:
    """Per day and fuel label: energy under the first-arrival rule (the
    staging survivor), energy if the latest arrival of each key won instead,
    and the difference -- what ignoring revised values costs the daily mart.

    Each rule is its own top-1 dedup, so both keep the partial per-task
    limit before their shuffle and a key repeated very often never gathers
    all its rows in one task."""
    def daily(order, alias):
        kept = keep_first(raw, KEY_COLUMNS, order)
        return grouped_sum(kept.withColumn("day", day_of(F.col("period"))),
                           ["day", "type_name"], "value", alias)
    first = daily([F.col("id").asc()], "first_value")
    latest = daily([F.col("id").desc()], "latest_value") \
        .withColumnRenamed("day", "l_day").withColumnRenamed("type_name", "l_label")
    joined = first.join(latest, F.col("day").eqNullSafe(F.col("l_day"))
                        & F.col("type_name").eqNullSafe(F.col("l_label")), "full_outer")
    # Matched rows have equal (null-safe) keys and a missing side is all
    # NULL, so coalescing the two sides gives each row's key.
    return joined.select(
        F.coalesce("day", "l_day").alias("day"),
        F.coalesce("type_name", "l_label").alias("type_name"),
        "first_value", "latest_value",
        (F.col("latest_value") - F.col("first_value")).alias("difference"))


def preferred_zone_daily_share(raw: DataFrame, zone: str = "Central") -> DataFrame:
    """The daily share mart as it is, beside the mart that results if rows of a
    preferred time zone survive the dedup, and how far each share moves.

    The surviving rows may carry other labels, so either mart can lack a row."""
    def side(prefix: str, deduped: DataFrame) -> DataFrame:
        mart = daily_share(shape_staging(deduped))
        return mart.select(F.col("day").alias(f"{prefix}_day"),
                           F.col("type_name").alias(f"{prefix}_label"),
                           F.col("fueltype_daily_value").alias(f"{prefix}_value"),
                           F.col("daily_total").alias(f"{prefix}_total"),
                           F.col("share_pct").alias(f"{prefix}_share_pct"))
    first, zoned = side("first", dedup_first(raw)), side("zone", dedup_preferred_zone(raw, zone))
    same = (F.col("first_day").eqNullSafe(F.col("zone_day"))
            & F.col("first_label").eqNullSafe(F.col("zone_label")))
    values = [f"{p}_{c}" for p in ("first", "zone") for c in ("value", "total", "share_pct")]
    return first.join(zoned, same, "full_outer").select(
        F.coalesce("first_day", "zone_day").alias("day"),
        F.coalesce("first_label", "zone_label").alias("type_name"), *values,
        F.round(F.col("zone_share_pct") - F.col("first_share_pct"), 6).alias("share_change"))


def code_monthly_share(staging: DataFrame) -> DataFrame:
    """Monthly share per fuel code, so codes sharing a label stay apart."""
    return share_of_total(
        with_month(staging), ["month", "fueltype"], ["month"], "amt_energy",
        "null").select("month", "fueltype", "value", "total", "share_pct")


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_energy_data(read_raw(spark, data_dir))


def run_daily_share(spark: SparkSession, data_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    """Build and store the daily share mart; fails on a zero daily total."""
    return build(spark, "daily_share", daily_share(_staging(spark, data_dir)), warehouse)


def run_monthly_share(spark: SparkSession, data_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    return build(spark, "monthly_share", monthly_share(_staging(spark, data_dir)), warehouse)


def run_daily_share_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_share(_staging(spark, data_dir), on_zero="null")


def run_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(_staging(spark, data_dir))


def run_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(_staging(spark, data_dir))


def run_respondent_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return respondent_daily_share(_staging(spark, data_dir))


def run_operator_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_monthly_share(_staging(spark, data_dir))


def run_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_impact(read_raw(spark, data_dir))


def run_code_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_monthly_share(_staging(spark, data_dir))


def run_preferred_zone_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return preferred_zone_daily_share(read_raw(spark, data_dir))
