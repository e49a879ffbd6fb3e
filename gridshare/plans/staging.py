"""Staging: deduplicated, keyed and renamed generation facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import utc_to_local
from gridshare.functions.keys import surrogate_key
from gridshare.operators.dedup import dedup_first, dedup_preferred_zone
from gridshare.schemas import STAGING_COLUMNS
from gridshare.sinks.warehouse import build
from gridshare.sources.tables import read_raw


def shape_staging(deduped: DataFrame) -> DataFrame:
    """Rename and key deduplicated raw rows into the staging columns."""
    c = F.col
    return deduped.select(
        surrogate_key(c("period"), c("respondent"), c("fueltype"),
                      c("timezone_description")).alias("id"),
        c("period").alias("date_time"),
        "respondent", "respondent_name", "fueltype", "type_name", "timezone",
        "timezone_description",
        c("value").alias("amt_energy"),
        "value_units",
        utc_to_local(c("period")).alias("inserted_at_local"),
    )


def stg_energy_data(raw: DataFrame) -> DataFrame:
    """One row per (period, respondent, fueltype), the lowest raw id winning."""
    return shape_staging(dedup_first(raw)).select(*STAGING_COLUMNS)


def energy_report(staging: DataFrame) -> DataFrame:
    """Row-level report: staging rows with the calendar month number."""
    return staging.select(
        "id", "date_time", F.month("date_time").alias("month"), "respondent",
        "type_name", "timezone", "amt_energy", "value_units")


def surrogate_keys(raw: DataFrame) -> DataFrame:
    """The text identifier of every raw row."""
    c = F.col
    return raw.select(
        c("id").alias("raw_id"),
        surrogate_key(c("period"), c("respondent"), c("fueltype"),
                      c("timezone_description")).alias("key_text"))


def local_times(raw: DataFrame) -> DataFrame:
    """Every raw row's period read as UTC, shown as Chicago wall time."""
    return raw.select(F.col("id").alias("raw_id"),
                      utc_to_local(F.col("period")).alias("local"))


def run_stg_energy_data(spark: SparkSession, data_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    return build(spark, "stg_energy_data", stg_energy_data(read_raw(spark, data_dir)), warehouse)


def run_energy_report(spark: SparkSession, data_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    staging = stg_energy_data(read_raw(spark, data_dir))
    return build(spark, "energy_report", energy_report(staging), warehouse)


def run_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_first(read_raw(spark, data_dir))


def run_dedup_preferred_zone(spark: SparkSession, data_dir: str,
                             zone: str = "Central") -> DataFrame:
    return dedup_preferred_zone(read_raw(spark, data_dir), zone)


def run_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_keys(read_raw(spark, data_dir))


def run_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_times(read_raw(spark, data_dir))
