"""Landed pages against the raw table: where they disagree, and every value a
figure has had in either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.operators.dedup import keep_first
from gridshare.schemas import KEY_COLUMNS
from gridshare.sources import pages as feed
from gridshare.sources.tables import read_feed_pages, read_raw

FIGURE = [*KEY_COLUMNS, "timezone"]


def source_reconciliation(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per operator the ranges of days on which landed records and stored rows differ.

    A fuel code of a day is missing if it landed but is not stored, extra if it is
    stored but did not land, and differing if both sides have it without a value in
    common (NULL is a value).  Days of which nothing landed are not compared.

    Each side is reduced to its distinct values before anything is shuffled."""
    def side(rows: DataFrame, is_landed: bool) -> DataFrame:
        return rows.dropna(subset=KEY_COLUMNS).select(
            "respondent", F.col("period").cast("date").alias("day"), "fueltype", "value",
            F.lit(is_landed).alias("landed"), F.lit(not is_landed).alias("stored"))

    both = [F.bool_or(c).alias(c) for c in ("landed", "stored")]
    key = ["respondent", "day", "fueltype"]
    keys = (side(landed, True).unionByName(side(stored, False)).groupBy(*key, "value").agg(*both)
            .groupBy(*key).agg(*both, F.bool_or(F.col("landed") & F.col("stored")).alias("agree")))
    days = (keys.groupBy("respondent", "day").agg(
        F.bool_or("landed").alias("compared"),
        F.count_if(~F.col("stored")).alias("missing_keys"),
        F.count_if(~F.col("landed")).alias("extra_keys"),
        F.count_if(F.col("landed") & F.col("stored") & ~F.col("agree")).alias("differing_keys"))
        .filter("compared and missing_keys + extra_keys + differing_keys > 0"))
    # Consecutive days keep the same distance from their row number.
    place = F.row_number().over(Window.partitionBy("respondent").orderBy("day"))
    return (days.withColumn("run", F.date_sub("day", place)).groupBy("respondent", "run")
            .agg(F.min("day").alias("range_start"), F.max("day").alias("range_end"),
                 *[F.sum(c).alias(c) for c in ("missing_keys", "extra_keys", "differing_keys")])
            .drop("run"))


def value_history(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every value of a figure (day, operator, fuel code, time zone) and when it held.

    ``stored`` rows count from their load time, ``landed`` records from their fetch
    time; of reports at one moment the last counts, stored rows before records.  A
    version is a run of equal values, and a value that returns is a new version."""
    def reports(rows: DataFrame, at: str, *order: str) -> DataFrame:
        places = [F.col(c).cast("bigint") for c in order]
        return rows.dropna(subset=[*FIGURE, "value"]).select(
            *FIGURE, "value", F.col(at).alias("at"), F.array(*places).alias("place"))

    every = reports(stored, "inserted_at", "id").withColumn("source", F.lit(0)).unionByName(
        reports(landed, "fetched_at", "page_id", "position").withColumn("source", F.lit(1)))
    # One report per moment leaves a figure as many rows as there were loads.
    last = keep_first(every, [*FIGURE, "at"], [F.col("source").desc(), F.col("place").desc()],
                      ["place"], gather=FIGURE)
    order = Window.partitionBy(*FIGURE).orderBy("at")
    changed = F.lag("value").over(order).isNull() | (F.lag("value").over(order) != F.col("value"))
    return last.withColumn("changed", changed).filter("changed").select(
        *FIGURE, F.row_number().over(order).alias("version"), "value",
        F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"))


def run_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_reconciliation(feed.parse_envelope(read_feed_pages(spark, data_dir)),
                                 read_raw(spark, data_dir))


def run_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_history(read_raw(spark, data_dir),
                         feed.arriving_records(read_feed_pages(spark, data_dir))
                         .checkpoint(eager=True))
