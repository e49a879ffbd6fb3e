"""Loading landed pages into the raw table.

Two loaders share one record stream (``sources.pages.arriving_records``):

* the incremental load inserts a record only if its full logical key is new,
  so a revised value of a known key is ignored and the first arrival wins;
* the historical backfill stores every record of its slices, repeated keys
  included, several slices at a time.  A slice fetched again replaces its rows.

Arrival order is ``fetched_at``, then ``page_id``, then position in the page.
New ids continue above the table's highest id in that order.  The job
functions replay the landed pages of a data folder against a fresh table
seeded with the folder's raw rows; their load time is the latest
``fetched_at`` of the loaded runs' pages, which makes a replay reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.functions.calendar import month_start
from gridshare.operators.dedup import keep_first
from gridshare.operators.sequence import number_rows
from gridshare.schemas import KEY_COLUMNS, RAW_COLUMNS, RAW_PARTITION
from gridshare.session import fresh_folder
from gridshare.sinks.raw_table import SLICE, RawTable, month_ranges
from gridshare.sources import pages as feed
from gridshare.sources.tables import read_feed_pages, read_load_runs, read_raw



def arrival_order() -> list[Column]:
    """Total arrival order of records: fetch time, page id, place in page."""
    return [F.col("fetched_at").asc_nulls_last(), F.col("page_id").asc(),
            F.col("position").asc()]


# Groups of a backfill's slices that are written at the same time.
SLICES_AT_ONCE = 8
# More pages than this are not sent to every task.
BROADCAST_PAGES = 100_000


def full_key() -> Column:
    """True when no part of the logical key is NULL."""
    return F.col("period").isNotNull() & F.col("respondent").isNotNull() \
        & F.col("fueltype").isNotNull()


def run_ids(load_runs: DataFrame, kind: str | None) -> DataFrame:
    runs = load_runs if kind is None else load_runs.filter(F.col("kind") == kind)
    return runs.select("run_id")


def records_of(pages: DataFrame, load_runs: DataFrame, kind: str | None) -> DataFrame:
    """Records of the pages whose run is a load run of ``kind`` (any if None)."""
    runs = feed.known_runs(run_ids(load_runs, kind))
    return feed.arriving_records(pages.join(runs, "run_id", "left_semi"))


def months_of(records: DataFrame) -> list[dt.date | None]:
    """Distinct reporting months of a batch (a short list, one per month)."""
    return [r[0] for r in records.select(month_start(F.col("period"))).distinct().collect()]


def key_anti_join(batch: DataFrame, stored: DataFrame,
                  keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Batch rows whose key no stored row has.  Equality is plain, so a NULL
    key part never matches and such rows always stay; repeats within the
    batch all stay."""
    # Only fully non-NULL stored keys can match, and each is needed once: the
    # distinct collapses repeated copies of a key map-side, so a key stored
    # millions of times cannot overload one join partition.
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    stored_keys = (stored.filter(complete)
                         .select(*[F.col(k).alias(f"__s_{k}") for k in keys]).distinct())
    cond = [F.col(k) == F.col(f"__s_{k}") for k in keys]
    return batch.join(stored_keys, cond, "left_anti")


def new_records(batch: DataFrame, stored_keys: DataFrame,
                order: Sequence[Column] | None = None) -> DataFrame:
    """The batch rows an insert-if-absent writes: the first arrival of each
    fully non-NULL key that is not stored, and every row with a NULL part."""
    complete = batch.filter(full_key())
    spread = ["id"] if order else ["page_id", "position"]
    first = keep_first(complete, KEY_COLUMNS, order or arrival_order(), spread)
    fresh = key_anti_join(first, stored_keys)
    return fresh.unionByName(batch.filter(~full_key()))


def with_new_ids(table: RawTable, records: DataFrame,
                 order: Sequence[Column] | None = None) -> tuple[DataFrame, int]:
    """The records with the table's next ids in ``order``, and how many there are."""
    base = table.max_id()
    numbered = number_rows(records, order or arrival_order(), "id", start=base + 1)
    count = numbered.count()
    if count:
        table.take_ids(base + count)
    return numbered, count


def as_raw_rows(records: DataFrame, load_time: dt.datetime, *keep: str) -> DataFrame:
    """Raw columns of loaded records, with their lineage and the columns in ``keep``."""
    return records.select(
        *[c for c in RAW_COLUMNS if c != "inserted_at"],
        F.lit(load_time).cast("timestamp_ntz").alias("inserted_at"),
        F.col("page_id").alias("source_page_id"),
        F.col("position").alias("source_position"), "fetched_at", "run_id", *keep)


def incremental_load(table: RawTable, records: DataFrame, load_time: dt.datetime) -> int:
    """Insert records whose full key is neither stored nor arrived earlier.

    Stored keys are read only for the batch's reporting months.  The load
    reads the records three times (months, new keys, ids), so they are first
    materialised in the shared checkpoint folder: page bodies are parsed once,
    and a lost executor cannot make the passes see different rows.  Returns the
    number of rows written."""
    table.ensure()
    records = records.checkpoint(eager=True)
    stored = table.keys_in_months(months_of(records))
    new, count = with_new_ids(table, new_records(records, stored))
    table.append(as_raw_rows(new, load_time))
    return count


def slice_name() -> Column:
    """The requested slice a record came with, as a folder name."""
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("none"))
                              for c in ("run_id", "slice_start", "slice_end")])


def newest_fetch(records: DataFrame) -> DataFrame:
    """Of pages landed from several fetches only the newest one's records."""
    # A window reads its input once; a join with the newest times would parse all bodies twice.
    newest = F.max("fetched_at").over(Window.partitionBy("page_id"))
    return (records.withColumn("newest", newest)
            .filter(F.col("fetched_at").eqNullSafe(F.col("newest"))).drop("newest"))


def records_in(records: DataFrame, pages: DataFrame) -> DataFrame:
    """The records of ``pages`` (slice, page and fetch time, each once), with the other
    columns that these have.

    The pages are sent to every task if they are few enough, so that no record moves."""
    page = [SLICE, "page_id", "fetched_at"]
    wanted = pages.withColumnsRenamed({c: f"of_{c}" for c in page})
    if pages.count() <= BROADCAST_PAGES:
        wanted = F.broadcast(wanted)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in page]
    return records.join(wanted, same).drop(*[f"of_{c}" for c in page])


def historical_backfill(table: RawTable, records: DataFrame, load_time: dt.datetime,
                        slices_at_once: int = SLICES_AT_ONCE) -> int:
    """Store every record, repeated keys included, slice by slice.

    A slice (run, first and last day requested) with a page that is stored from an
    earlier fetch was fetched again: its records replace all that it had.  Otherwise
    new pages join the slice's stored ones.  Slices whose pages are stored completely
    are skipped, so a restarted backfill loads only what is missing.  The pending
    records are numbered once and staged in groups of slices, twice as many as are
    written at the same time; each slice's folders are moved into place on their own.
    Returns the number of records stored."""
    table.ensure()
    spark, page = records.sparkSession, [SLICE, "page_id", "fetched_at"]
    records = records.withColumn(SLICE, slice_name()).checkpoint(eager=True)
    # What to load is decided on one row per page.
    offered = (newest_fetch(records.groupBy(*page).agg(F.count("*").alias("n")))
               .checkpoint(eager=True))
    stored = (table.stored().withColumnRenamed("source_page_id", "page_id")
              .join(offered.select(SLICE).distinct(), SLICE, "left_semi"))
    held = (stored.groupBy(*page, RAW_PARTITION).agg(F.count("*").alias("n"))
            .checkpoint(eager=True))
    complete = held.groupBy(*page).agg(F.sum("n").alias("n"))
    pending = offered.join(complete, [*page, "n"], "left_anti").select(SLICE).distinct()
    groups = 2 * max(1, slices_at_once)
    pending = (number_rows(pending, [F.col(SLICE)], "place")
               .select(SLICE, (F.col("place") % groups).alias("of_group")))
    earlier = held.select(SLICE, "page_id", F.col("fetched_at").alias("before"))
    again = (offered.join(earlier, [SLICE, "page_id"]).filter("before < fetched_at")
             .select(SLICE).distinct())

    def staying(rows: DataFrame) -> DataFrame:
        """Of stored rows or pages those that new pages of their slice join."""
        return (rows.join(pending, SLICE).join(again, SLICE, "left_anti")
                .join(offered.select(SLICE, "page_id"), [SLICE, "page_id"], "left_anti"))

    new, count = with_new_ids(table, records_in(records, offered.drop("n").join(pending, SLICE)))
    rows = as_raw_rows(new, load_time, SLICE, "of_group")
    if not staying(held).isEmpty():
        joined = staying(stored).withColumnRenamed("page_id", "source_page_id")
        rows = rows.unionByName(joined.select(*rows.columns))
    # Only folders that get a row are replaced, so each that a slice had gets one.
    marks = (held.select(SLICE, F.col(RAW_PARTITION).cast("timestamp_ntz").alias("period"))
             .distinct().join(pending, SLICE))
    rows = rows.unionByName(marks, allowMissingColumns=True)
    staged = f"{fresh_folder(spark, 'backfill')}/pending"
    rows.write.partitionBy("of_group").parquet(staged)
    ready = spark.read.schema(rows.schema).parquet(staged)

    def load(group) -> None:
        part = ready.filter(F.col("of_group") == group["of_group"]).drop("of_group")
        if group["slices"] == 1:
            table.replace_slice(part, group["first"])
        else:
            table.replace_slices(part)

    with ThreadPoolExecutor(max(1, slices_at_once)) as pool:
        list(pool.map(load, pending.groupBy("of_group").agg(
            F.count("*").alias("slices"), F.min(SLICE).alias("first")).collect()))
    return count


def load_report(table: RawTable, records: DataFrame) -> DataFrame:
    """Per run of the loaded ``records``: how many it offered and how many are stored."""
    written = (table.stored(months_of(records)).groupBy(F.col("run_id").alias("of_run"))
               .agg(F.count("*").alias("n")))
    offered = records.groupBy("run_id").agg(F.count("*").alias("offered"))
    return (offered.join(written, F.col("run_id").eqNullSafe(F.col("of_run")), "left")
            .select("run_id", "offered", F.coalesce("n", F.lit(0)).alias("written")))


def offered_and_written(load_runs: DataFrame, pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per load run: distinct pages, records offered and records written,
    where a backfill writes every record and an incremental load writes what
    the insert-if-absent keeps over the rows of ``raw``.

    Bodies are parsed once; stored keys are read for the records' months."""
    records = feed.arriving_records(pages).checkpoint(eager=True)
    landed = pages.groupBy("run_id").agg(F.count_distinct("page_id").alias("pages"))
    offered = records.groupBy("run_id").agg(F.count("*").alias("offered"))
    polled = records.join(run_ids(load_runs, "incremental"), "run_id", "left_semi")
    stored = raw.filter(month_ranges("period", months_of(polled))).select(*KEY_COLUMNS)
    written = (new_records(polled, stored).groupBy("run_id")
               .agg(F.count("*").alias("inc_written")))
    zero = F.lit(0).cast("bigint")
    return (load_runs.select("run_id", "kind").join(landed, "run_id", "left")
            .join(offered, "run_id", "left").join(written, "run_id", "left")
            .select("run_id", "kind",
                    F.coalesce("pages", zero).alias("pages"),
                    F.coalesce("offered", zero).alias("offered"),
                    F.when(F.col("kind") == "incremental", F.coalesce("inc_written", zero))
                     .otherwise(F.coalesce("offered", zero)).alias("written")))


def latest_fetch(pages: DataFrame, load_runs: DataFrame, kind: str | None) -> dt.datetime:
    runs = run_ids(load_runs, kind)
    latest = pages.join(runs, "run_id", "left_semi").agg(F.max("fetched_at")).first()[0]
    return latest or dt.datetime(1970, 1, 1)


def replay_table(spark: SparkSession, data_dir: str, name: str) -> RawTable:
    """A fresh raw table seeded with the folder's raw rows."""
    return RawTable(spark, f"{fresh_folder(spark, name)}/raw_generation",
                    seed=read_raw(spark, data_dir)).ensure()


def quarantine_pages(table: RawTable, pages: DataFrame, load_runs: DataFrame,
                     kind: str | None) -> None:
    """Record the pages of the loaded runs that gave no records, by page_id."""
    runs = feed.known_runs(run_ids(load_runs, kind))
    table.quarantine(pages.join(runs, "run_id", "left_semi"))


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, runs = read_feed_pages(spark, data_dir), read_load_runs(spark, data_dir)
    table = replay_table(spark, data_dir, "incremental_load")
    quarantine_pages(table, pages, runs, "incremental")
    incremental_load(table, records_of(pages, runs, "incremental"),
                     latest_fetch(pages, runs, "incremental"))
    return table.read()


def run_historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, runs = read_feed_pages(spark, data_dir), read_load_runs(spark, data_dir)
    table = replay_table(spark, data_dir, "historical_backfill")
    historical_backfill(table, records_of(pages, runs, "backfill"),
                        latest_fetch(pages, runs, "backfill"))
    return table.read()


def run_union_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, runs = read_feed_pages(spark, data_dir), read_load_runs(spark, data_dir)
    table = replay_table(spark, data_dir, "union_loads")
    historical_backfill(table, records_of(pages, runs, "backfill"),
                        latest_fetch(pages, runs, "backfill"))
    incremental_load(table, records_of(pages, runs, "incremental"),
                     latest_fetch(pages, runs, "incremental"))
    return table.read()


def run_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, runs = read_feed_pages(spark, data_dir), read_load_runs(spark, data_dir)
    return offered_and_written(runs, pages, read_raw(spark, data_dir))


def insert_if_absent(table: RawTable, batch: DataFrame,
                     order: Sequence[Column] | None = None) -> int:
    """Append the batch rows whose fully non-NULL key is not stored yet (the
    first of repeated keys under ``order``), plus every row with a NULL key
    part.  Rows keep their own ids.  Stored keys are read only for the
    batch's months.  A retry writes only the NULL-key rows again.  Returns
    the number of rows written."""
    table.ensure()
    stored = table.keys_in_months(months_of(batch))
    written = new_records(batch, stored, order or [F.col("id").asc()]) \
        .select(*RAW_COLUMNS).checkpoint(eager=True)
    count, last = written.agg(F.count("*"), F.max("id")).first()
    if count:
        table.take_ids(last)
    table.append(written)
    return count
