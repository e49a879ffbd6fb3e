"""Data quality reports over the raw table, answering why the staging table
and marts look the way they do: conflicting zones, revised values, late rows,
repeated keys, code/label drift, NULLs, gaps and stalled feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridshare.operators import profiling
from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw


def run_zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zone_conflicts(read_raw(spark, data_dir))


def run_zone_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zone_duplicate_share(read_raw(spark, data_dir))


def run_value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_revisions(read_raw(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrivals(read_raw(spark, data_dir))


def run_duplicate_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_key_stats(read_raw(spark, data_dir))


def run_label_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_code_conflicts(read_raw(spark, data_dir))


def run_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_variants(read_raw(spark, data_dir))


def run_raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_raw(spark, data_dir))


def run_data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.data_freshness(read_raw(spark, data_dir))


def run_approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_keys(read_raw(spark, data_dir))


def run_approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_value_quantiles(stg_energy_data(read_raw(spark, data_dir)))


def run_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    # A day counts as reported whichever of its rows survives the dedup.
    days = read_raw(spark, data_dir).withColumnRenamed("period", "date_time")
    return profiling.missing_day_runs(days)
