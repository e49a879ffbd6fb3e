"""Reports over the landed response pages: parsed records, value coercion and
rejects, page outcomes, record key drift, completeness per requested slice,
records per backfill slice and requested facets that returned nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.calendar import iso_day_text
from gridshare.plans.requests import month_slices
from gridshare.session import shared_folder
from gridshare.sinks.tables import replace_table, store_and_read
from gridshare.sources import pages as feed
from gridshare.sources.tables import read_feed_pages, read_load_runs

WITHOUT_ROWS = "pages_without_rows"


def slice_record_counts(load_runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages and records landed per backfill slice, zero when none."""
    per_slice = (feed.page_facts(pages)
                 .groupBy(F.col("run_id").alias("p_run"),
                          F.col("slice_start").alias("p_start"))
                 .agg(F.count(F.lit(1)).alias("pages"),
                      F.sum("records").cast("bigint").alias("records")))
    slices = month_slices(load_runs)
    joined = slices.join(per_slice, (F.col("run_id") == F.col("p_run"))
                         & (iso_day_text(F.col("slice_start")) == F.col("p_start")), "left")
    return joined.select("run_id", "slice_start",
                         F.coalesce("pages", F.lit(0).cast("bigint")).alias("pages"),
                         F.coalesce("records", F.lit(0).cast("bigint")).alias("records"))


def facet_coverage(load_runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Requested (operator, fuel) pairs of each run with no landed record."""
    pairs = (load_runs.select("run_id", F.explode(F.array_distinct("respondents"))
                              .alias("respondent"), "fueltypes")
                      .select("run_id", "respondent",
                              F.explode(F.array_distinct("fueltypes")).alias("fueltype")))
    seen = feed.parse_envelope(pages).select("run_id", "respondent", "fueltype").distinct()
    cond = ((pairs["run_id"] == seen["run_id"]) & (pairs["respondent"] == seen["respondent"])
            & (pairs["fueltype"] == seen["fueltype"]))
    return pairs.join(seen, cond, "left_anti")


def pages_without_rows(pages: DataFrame) -> DataFrame:
    """Distinct pages that give no record rows, with their outcome."""
    return feed.page_audit(pages).filter(F.col("records") == 0)


def run_parse_envelope(spark: SparkSession, data_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Typed records of every usable page.

    The pages giving no rows are listed in the table ``pages_without_rows`` of the
    folder ``warehouse``, or else of the session's shared folder."""
    pages = read_feed_pages(spark, data_dir)
    folder = warehouse or f"{shared_folder(spark)}/gridshare"
    replace_table(pages_without_rows(pages), f"{folder.rstrip('/')}/{WITHOUT_ROWS}")
    return feed.parse_envelope(pages)


def run_coerce_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.value_texts(read_feed_pages(spark, data_dir))


def run_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected values to a quarantine table with their page and
    position; returns the stored rows."""
    return store_and_read(spark, "value_rejects", feed.value_rejects(read_feed_pages(spark, data_dir)))


def run_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.page_audit(read_feed_pages(spark, data_dir))


def run_record_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.record_key_drift(read_feed_pages(spark, data_dir))


def run_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.page_completeness(read_feed_pages(spark, data_dir))


def run_slice_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_record_counts(read_load_runs(spark, data_dir), read_feed_pages(spark, data_dir))


def run_facet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_coverage(read_load_runs(spark, data_dir), read_feed_pages(spark, data_dir))
