"""What load runs request: the trailing month of an incremental run, the
month slices of a backfill, the slices a stopped backfill left empty, and what
no run ever received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.functions.calendar import (iso_day_text, month_label, month_spine,
                                          month_start, one_month_before, slice_end)
from gridshare.sources.pages import page_completeness
from gridshare.sources.tables import read_feed_pages, read_load_runs, read_raw


def trailing_months(load_runs: DataFrame) -> DataFrame:
    """Day range of each incremental run: one calendar month back to as_of."""
    start = one_month_before(F.col("as_of"))
    return (load_runs.filter(F.col("kind") == "incremental")
                     .select("run_id", start.alias("range_start"),
                             F.col("as_of").alias("range_end"),
                             iso_day_text(start).alias("start_text"),
                             iso_day_text(F.col("as_of")).alias("end_text")))


def month_slices(load_runs: DataFrame) -> DataFrame:
    """One slice per calendar month of each backfill, from the month of
    backfill_start through as_of; the last slice ends at as_of."""
    months = (load_runs.filter(F.col("kind") == "backfill")
                       .select("run_id", "as_of",
                               F.explode(month_spine(F.col("backfill_start"), F.col("as_of")))
                                .alias("slice_start")))
    return months.select("run_id", "slice_start",
                         slice_end(F.col("slice_start"), F.col("as_of")).alias("slice_end"),
                         month_label(F.col("slice_start")).alias("label"))


def backfill_gaps(load_runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Backfill slices with no raw row for the run's operators and fuels.

    Raw rows are reduced to the first reported day per (month, operator,
    fuel); a slice starts on its month's first day, so it holds data for a
    pair exactly when that first day is on or before the slice's end.
    """
    slices = month_slices(load_runs).drop("label")
    facets = load_runs.select("run_id",
                              F.array_distinct("respondents").alias("respondents"),
                              F.array_distinct("fueltypes").alias("fueltypes"))
    wanted = (slices.join(facets, "run_id")
                    .select("run_id", "slice_start", "slice_end",
                            F.explode("respondents").alias("respondent"), "fueltypes")
                    .select("run_id", "slice_start", "slice_end", "respondent",
                            F.explode("fueltypes").alias("fueltype")))
    first_days = (raw.filter(F.col("period").isNotNull())
                     .groupBy(month_start(F.col("period")).alias("slice_start"),
                              "respondent", "fueltype")
                     .agg(F.min(F.col("period").cast("date")).alias("first_day")))
    covered = (wanted.join(first_days, ["slice_start", "respondent", "fueltype"])
                     .filter(F.col("first_day") <= F.col("slice_end"))
                     .select("run_id", "slice_start").distinct())
    return slices.join(covered, ["run_id", "slice_start"], "left_anti") \
                 .select("run_id", "slice_start", "slice_end")


# Days a requested series may trail its load's as-of date before it counts
# as stalled: daily figures are usually published a day or two late.
MAX_LAG_DAYS = 2


def stalled_series(load_runs: DataFrame, raw: DataFrame,
                   max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """For the newest successful load run (latest as-of date), every requested (operator, fuel)
    pair with its latest stored reporting day, the days it trails the run's
    as-of date, and whether that is more than ``max_lag_days`` (a pair with
    no stored day at all is stalled too).

    The newest run is a top-1 pick; the latest days are one partial hash
    aggregation over the raw table."""
    newest = (load_runs.filter(F.col("status") == "success")
                       .orderBy(F.col("as_of").desc(), F.col("started_at").desc(),
                                F.col("run_id").desc())
                       .limit(1))
    pairs = (newest.select("run_id", "as_of",
                           F.explode(F.array_distinct("respondents")).alias("respondent"),
                           "fueltypes")
                   .select("run_id", "as_of", "respondent",
                           F.explode(F.array_distinct("fueltypes")).alias("fueltype")))
    latest = (raw.filter(F.col("period").isNotNull())
                 .groupBy("respondent", "fueltype")
                 .agg(F.max(F.col("period").cast("date")).alias("latest_day")))
    lag = F.datediff(F.col("as_of"), F.col("latest_day"))
    return (pairs.join(latest, ["respondent", "fueltype"], "left")
                 .select("run_id", "respondent", "fueltype", "as_of", "latest_day",
                         lag.alias("lag_days"),
                         (F.col("latest_day").isNull() | (lag > max_lag_days)).alias("stalled")))


def refetch_plan(load_runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Day ranges that were requested for an operator and fuel code but never
    arrived in a complete slice, to request again in one repair run.

    Requests and complete slices open and close on certain days.  Summed per
    pair and day, those changes give how many of each cover a day, so
    overlapping requests are never expanded into days."""
    incremental = trailing_months(load_runs).select("run_id", F.col("range_start").alias("start"),
                                                    F.col("range_end").alias("end"))
    backfill = month_slices(load_runs).select("run_id", F.col("slice_start").alias("start"),
                                              F.col("slice_end").alias("end"))
    day = "yyyy-MM-dd"
    complete = page_completeness(pages).filter("complete").select(
        "run_id", F.try_to_date("slice_start", day).alias("start"),
        F.try_to_date("slice_end", day).alias("end"))
    one, none = F.lit(1), F.lit(0)
    spans = (incremental.unionByName(backfill)
             .select("run_id", "start", "end", one.alias("asked"), none.alias("got"))
             .unionByName(complete.select("run_id", "start", "end", none.alias("asked"),
                                          one.alias("got")))
             .filter("start <= end").groupBy("run_id", "start", "end")
             .agg(F.max("asked").alias("asked"), F.max("got").alias("got")))
    pairs = (load_runs.select("run_id", F.explode(F.array_distinct("respondents"))
                              .alias("respondent"), "fueltypes")
             .select("run_id", "respondent", F.explode(F.array_distinct("fueltypes"))
                     .alias("fueltype"))
             .filter("respondent is not null and fueltype is not null"))
    pair = ["respondent", "fueltype"]
    changes = (spans.join(pairs, "run_id")
               .select(*pair, F.explode(F.array(
                   F.struct(F.col("start").alias("day"), "asked", "got"),
                   F.struct(F.date_add("end", 1).alias("day"), (-F.col("asked")).alias("asked"),
                            (-F.col("got")).alias("got")))).alias("c"))
               .groupBy(*pair, "c.day").agg(F.sum("c.asked").alias("asked"),
                                            F.sum("c.got").alias("got")))
    by_day = Window.partitionBy(*pair).orderBy("day")
    missing = (F.sum("asked").over(by_day) > 0) & (F.sum("got").over(by_day) == 0)
    opened = F.col("missing") & ~F.coalesce(F.lag("missing").over(by_day), F.lit(False))
    return (changes.withColumn("next", F.lead("day").over(by_day)).withColumn("missing", missing)
            .withColumn("range", F.sum(opened.cast("int")).over(by_day)).filter("missing")
            .groupBy(*pair, "range").agg(F.min("day").alias("range_start"),
                                         F.date_sub(F.max("next"), 1).alias("range_end"))
            .select(*pair, "range_start", "range_end",
                    (F.datediff("range_end", "range_start") + 1).alias("days")))


def run_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return refetch_plan(read_load_runs(spark, data_dir), read_feed_pages(spark, data_dir))


def run_trailing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_months(read_load_runs(spark, data_dir))


def run_month_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_slices(read_load_runs(spark, data_dir))


def run_stalled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return stalled_series(read_load_runs(spark, data_dir), read_raw(spark, data_dir))


def run_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_gaps(read_load_runs(spark, data_dir), read_raw(spark, data_dir))
