"""Alerts for requested series that have stopped sending.

Every page that brings a record of an operator and fuel code is a sign of life of
that series.  Each micro-batch adds its signs to a small table and renews the
alerts from all of them: an alert stands while the series is silent, ends when it
is heard again, and is taken back if a page landing late shows that there was no
silence.  The order in which pages land, replays and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.session import fresh_folder
from gridshare.sinks.tables import replace_table
from gridshare.sources.pages import signs_of_life
from gridshare.sources.tables import read_facet_codes
from gridshare.streaming.ingest import (DEFAULT_TRIGGER, landed_pages_source, page_stream,
                                        run_until_caught_up)

SERIES = ["respondent", "fueltype"]
LIMIT = dt.timedelta(days=7)
SIGNS = "respondent string, fueltype string, heard_at timestamp_ntz"
ALERTS = ("respondent string, fueltype string, silent_since timestamp_ntz, "
          "alert_at timestamp_ntz, resumed_at timestamp_ntz")


def watched_series(facet_codes: DataFrame) -> DataFrame:
    """Every pair of a requested operator and a requested fuel code."""
    asked = facet_codes.filter("requested")
    codes = asked.groupBy().agg(*[
        F.collect_set(F.when(F.col("facet") == facet, F.col("code"))).alias(facet)
        for facet in SERIES])
    return codes.select(F.explode("respondent").alias("respondent"), "fueltype").select(
        "respondent", F.explode("fueltype").alias("fueltype"))


def silences(signs: DataFrame, watched: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """One row per time that a watched series was not heard for longer than ``limit``.

    ``signs`` without a series are pages of any kind: the first of them starts the
    clock of every series, and the last tells how late it is now."""
    first, now = signs.agg(F.min("heard_at"), F.max("heard_at")).first()
    if first is None:
        return signs.sparkSession.createDataFrame([], ALERTS)
    heard = (signs.join(watched, SERIES, "left_semi").unionByName(
        watched.withColumn("heard_at", F.lit(first).cast("timestamp_ntz"))).distinct())
    following = F.lead("heard_at").over(Window.partitionBy(*SERIES).orderBy("heard_at"))
    alert = F.col("heard_at") + F.lit(limit)
    return (heard.withColumn("resumed_at", following).withColumn("alert_at", alert)
            .filter(F.coalesce("resumed_at", F.lit(now).cast("timestamp_ntz")) > F.col("alert_at"))
            .select(*SERIES, F.col("heard_at").alias("silent_since"), "alert_at", "resumed_at"))


class SilenceWatch:
    """The signs of life and the alerts in ``folder``, renewed by each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, facet_codes: DataFrame,
                 limit: dt.timedelta = LIMIT):
        self.spark, self.limit = spark, limit
        self.signs_path, self.alerts_path = f"{folder}/signs", f"{folder}/alerts"
        self.watched = watched_series(facet_codes)

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        signs_of_life(pages).write.mode("append").parquet(self.signs_path)
        signs = self.spark.read.schema(SIGNS).parquet(self.signs_path)
        replace_table(silences(signs, self.watched, self.limit), self.alerts_path)

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(ALERTS).parquet(self.alerts_path)


def start_watch(spark: SparkSession, landing: str, watch: SilenceWatch, checkpoint: str,
                trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                file_glob: str | None = None):
    """Watch the pages landing in ``landing``; see ``start_ingest`` for the options."""
    writer = (page_stream(spark, landing, file_glob).writeStream.foreachBatch(watch)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=trigger)).start()


def run_silent_series_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the folder's landed pages until caught up; returns all silences."""
    folder = fresh_folder(spark, "silent_series")
    watch = SilenceWatch(spark, folder, read_facet_codes(spark, data_dir))
    landing, glob = landed_pages_source(spark, data_dir)
    run_until_caught_up(start_watch(spark, landing, watch, f"{folder}/checkpoint",
                                    available_now=True, file_glob=glob))
    return watch.alerts()
