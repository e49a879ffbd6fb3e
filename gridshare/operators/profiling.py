"""Profiles of the raw table: repeated keys, revisions, zones, lateness,
NULL counts and freshness.

Per-key questions are answered in two aggregation steps -- first per key and
attribute value, then per key -- so that repeated rows collapse in map-side
partial aggregation before any shuffle, and a key repeated a huge number of
times never concentrates its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshare.functions.calendar import month_start, one_month_after
from gridshare.schemas import KEY_COLUMNS

# Raw columns whose NULLs the quality report counts.
PROFILED_COLUMNS = ["period", "respondent", "respondent_name", "fueltype", "type_name",
                    "timezone", "timezone_description", "value", "value_units",
                    "inserted_at"]


def zone_conflicts(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys reported under two or more distinct non-NULL zone descriptions."""
    per_zone = raw.groupBy(*keys, "timezone_description").agg(F.count(F.lit(1)).alias("n"))
    return (per_zone.groupBy(*keys)
                    .agg(F.count("timezone_description").cast("int").alias("zones"),
                         F.sum("n").alias("rows"))
                    .filter(F.col("zones") >= 2))


def zone_duplicate_share(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Per reporting month and operator: logical keys, keys reported under
    two or more distinct non-NULL zone descriptions, and their percentage.

    Three aggregation steps -- per key and zone, per key, per month and
    operator -- each combining map-side, so repeated rows never meet in one
    task."""
    per_zone = raw.groupBy(*keys, "timezone_description").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_zone.groupBy(*keys).agg(F.count("timezone_description").alias("zones"))
    counted = (per_key.groupBy(month_start(F.col("period")).alias("month"), "respondent")
                      .agg(F.count(F.lit(1)).alias("keys"),
                           F.count_if(F.col("zones") >= 2).alias("multi_zone_keys")))
    return counted.withColumn(
        "share_pct", F.col("multi_zone_keys").cast("double") / F.col("keys").cast("double")
        * F.lit(100.0))


def value_revisions(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys whose rows carry two or more distinct non-NULL values."""
    per_value = raw.groupBy(*keys, "value").agg(F.min("id").alias("first_id"))
    return (per_value.groupBy(*keys)
                     .agg(F.min_by("value", "first_id").alias("first_value"),
                          F.min("value").alias("min_value"),
                          F.max("value").alias("max_value"),
                          F.count("value").cast("int").alias("versions"))
                     .filter(F.col("versions") >= 2))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per reporting month: rows, and rows loaded after the day one month on."""
    day = F.col("period").cast("date")
    late = F.col("inserted_at").cast("date") > one_month_after(day)
    return (raw.filter(F.col("period").isNotNull())
               .groupBy(month_start(F.col("period")).alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")))


def duplicate_key_stats(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Per reporting month: raw rows, distinct keys, largest copies of a key."""
    per_key = (raw.groupBy(month_start(F.col("period")).alias("month"), *keys)
                  .agg(F.count(F.lit(1)).alias("copies")))
    return per_key.groupBy("month").agg(F.sum("copies").alias("raw_rows"),
                                        F.count(F.lit(1)).alias("distinct_keys"),
                                        F.max("copies").alias("max_copies"))


def label_code_conflicts(raw: DataFrame) -> DataFrame:
    """Every (fuel code, label) pairing with the labels per code and codes per
    label.  The windows run over distinct pairs, a small set."""
    pairs = raw.groupBy("fueltype", "type_name").agg(F.count(F.lit(1)).alias("rows"))
    labels_per_code = F.count("type_name").over(Window.partitionBy("fueltype"))
    codes_per_label = F.count("fueltype").over(Window.partitionBy("type_name"))
    return pairs.select(
        "fueltype", "type_name", "rows",
        F.when(F.col("fueltype").isNull(), 0).otherwise(labels_per_code).cast("int")
         .alias("code_labels"),
        F.when(F.col("type_name").isNull(), 0).otherwise(codes_per_label).cast("int")
         .alias("label_codes"))


def label_variants(raw: DataFrame, column: str = "type_name") -> DataFrame:
    """Spellings of a label that differ only in case or surrounding spaces.

    Such spellings form separate groups in the share marts, splitting one
    fuel's energy over several rows.  One row per spelling whose normalised
    form (spaces trimmed, lower case) has two or more spellings, with its row
    count.  The window runs over distinct spellings, a small set."""
    spellings = (raw.filter(F.col(column).isNotNull())
                    .groupBy(F.lower(F.btrim(F.col(column), F.lit(" "))).alias("normalized"),
                             F.col(column).alias("spelling"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized")).cast("int")
    return (spellings.withColumn("variants", variants)
                     .filter(F.col("variants") >= 2)
                     .select("normalized", "spelling", "rows", "variants"))


def null_counts(raw: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Per reporting month and column: the month's rows and NULLs in the column."""
    counted = raw.groupBy(month_start(F.col("period")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counted.unpivot(["month", "rows"], list(columns), "column_name", "nulls") \
                  .select("month", "column_name", "rows", "nulls")


def data_freshness(raw: DataFrame) -> DataFrame:
    """Per operator: latest reporting day, latest load time and row count."""
    return raw.groupBy("respondent").agg(
        F.max("period").alias("latest_period"),
        F.max("inserted_at").alias("latest_insert"),
        F.count(F.lit(1)).alias("rows"))


def approx_distinct_keys(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per reporting month (NULL parts
    count as values).  ``rsd`` 0.01 keeps the error well inside 5%."""
    return (raw.groupBy(month_start(F.col("period")).alias("month"))
               .agg(F.approx_count_distinct(F.struct(*keys), rsd).cast("double")
                     .alias("approx_keys")))


def approx_value_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: exact count and approximate median and 95th percentile of the
    daily energy.  Each estimate is an actual value within 1/accuracy of rank."""
    q = F.percentile_approx("amt_energy", [0.5, 0.95], accuracy)
    return (staging.filter(F.col("amt_energy").isNotNull())
                   .groupBy("type_name")
                   .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                   .select("type_name", "n", F.col("q")[0].cast("int").alias("p50"),
                           F.col("q")[1].cast("int").alias("p95")))


def missing_day_runs(staging: DataFrame) -> DataFrame:
    """Runs of consecutive days absent from each (operator, fuel code) series
    between its first and last reported day.  Days are made distinct first, so
    a window partition holds at most one row per calendar day."""
    days = (staging.filter(F.col("date_time").isNotNull() & F.col("respondent").isNotNull()
                           & F.col("fueltype").isNotNull())
                   .select("respondent", "fueltype", F.col("date_time").cast("date").alias("day"))
                   .distinct())
    nxt = F.lead("day").over(Window.partitionBy("respondent", "fueltype").orderBy("day"))
    return (days.withColumn("next_day", nxt)
                .filter(F.datediff("next_day", "day") > 1)
                .select("respondent", "fueltype",
                        F.date_add("day", 1).alias("gap_start"),
                        F.date_sub("next_day", 1).alias("gap_end"),
                        (F.datediff("next_day", "day") - 1).cast("int").alias("days")))
