"""Structured Streaming over landed response pages.

Pages arriving in a landing folder are read as a file stream with the page
schema.  Of each key the record that arrived first (by fetch time, page and
position) counts, in whatever order and batches the pages land: a micro-batch
stores a record if its key is new or if it arrived before the one stored, and
the table shows the earliest.  Rows stored before the stream never change.

The raw table is the only state.  A micro-batch replayed after a crash finds
its records already stored and adds only what is missing.  Pages whose run is
not known yet wait beside the table and are loaded once it is.  Progress is
checkpointed by the stream, so a restart neither skips nor repeats a file.
Optionally the same micro-batch brings the staging table and marts up to date
for just the months of its records, those of a replayed one included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridshare.plans.loads import (as_raw_rows, months_of, new_records, replay_table,
                                   with_new_ids)
from gridshare.plans.rebuild import Warehouse, full_rebuild, refresh_months
from gridshare.schemas import FEED_PAGE_SCHEMA, KEY_COLUMNS
from gridshare.session import fresh_folder
from gridshare.sinks.raw_table import ARRIVAL, RawTable, is_directory, path_exists
from gridshare.sources.tables import read_load_runs, table_path
from gridshare.sources import pages as feed

DEFAULT_TRIGGER = "30 minutes"
# More fetched pages than this are not sent to every task.
BROADCAST_PAGES = 1_000_000


def page_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream of rows; schema given, never inferred.

    Files are found at any depth below ``landing``, so a poller may land each
    batch in a subfolder of its own."""
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class WaitingPages:
    """Pages of runs that were not known when they landed."""

    def __init__(self, table: RawTable):
        self.spark = table.spark
        self.path, self.done_path = f"{table.path}_waiting", f"{table.path}_waited"

    def put(self, pages: DataFrame) -> None:
        pages.write.mode("append").parquet(self.path)

    def ready(self, runs: DataFrame) -> DataFrame | None:
        """Waiting pages whose run is known by now, unless already loaded."""
        if not path_exists(self.spark, self.path):
            return None
        pages = self.spark.read.schema(FEED_PAGE_SCHEMA).parquet(self.path)
        if path_exists(self.spark, self.done_path):
            done = self.spark.read.schema("page_id bigint, fetched_at timestamp_ntz") \
                .parquet(self.done_path)
            pages = pages.join(done, done.columns, "left_anti")
        return pages.join(runs, "run_id", "left_semi").select(*FEED_PAGE_SCHEMA.fieldNames())

    def loaded(self, pages: DataFrame) -> None:
        pages.select("page_id", "fetched_at").distinct().write.mode("append").parquet(self.done_path)


def winning_records(table: RawTable, records: DataFrame,
                    months: list[dt.date | None]) -> DataFrame:
    """The records to store: of each new key the first arrival, if it came before
    any that a continuous load has stored, and new records with a NULL key part."""
    arrived = table.arrivals(months)
    fresh = new_records(records, table.keys_in_months(months, settled=True))
    known = table.loaded_records(months)
    fresh = fresh.join(known, known.columns, "left_anti")
    best = arrived.groupBy(*[F.col(k).alias(f"b_{k}") for k in KEY_COLUMNS]).agg(
        F.min(F.struct(*ARRIVAL)).alias("best"))
    own = F.struct("fetched_at", F.col("page_id").alias("source_page_id"),
                   F.col("position").alias("source_position"))
    same = [F.col(k) == F.col(f"b_{k}") for k in KEY_COLUMNS]
    return (fresh.join(best, same, "left").filter(F.col("best").isNull() | (own < F.col("best")))
            .select(*fresh.columns))


def without_records(pages: DataFrame, records: DataFrame) -> DataFrame:
    """The pages that gave none of ``records``, found without parsing a body.

    The fetches that did are sent to every task if they are few enough, so that no
    body moves."""
    gave = records.select("page_id", "fetched_at").distinct()
    if gave.count() <= BROADCAST_PAGES:
        gave = F.broadcast(gave)
    return pages.join(gave, gave.columns, "left_anti").select(*pages.columns)


class IngestBatch:
    """The per-micro-batch load, usable as a ``foreachBatch`` function.

    ``load_runs`` is a table or, to see runs added later, a function that reads
    it; each micro-batch calls it afresh."""

    def __init__(self, table: RawTable, load_runs: DataFrame | Callable[[], DataFrame],
                 warehouse: Warehouse | None = None):
        self.table = table
        self.load_runs = load_runs
        self.warehouse = warehouse

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        table, waiting = self.table.ensure(), WaitingPages(self.table)
        runs = feed.known_runs(self.load_runs() if callable(self.load_runs) else self.load_runs)
        pages = pages.filter(F.col("run_id").isNotNull()).checkpoint(eager=True)
        unknown = pages.join(runs, "run_id", "left_anti").select(*pages.columns)
        incoming = pages.join(runs, "run_id", "left_semi").select(*pages.columns)
        waited = waiting.ready(runs)
        if waited is not None:
            waited = waited.checkpoint(eager=True)
            incoming = incoming.unionByName(waited)
        records = feed.arriving_records(incoming).checkpoint(eager=True)
        months = months_of(records)
        table.quarantine(without_records(incoming, records))
        if months:
            latest = incoming.agg(F.max("fetched_at")).first()[0]
            new, _ = with_new_ids(table, winning_records(table, records, months))
            table.append(as_raw_rows(new, latest).withColumn("continuous", F.lit(True)))
        if self.warehouse is not None:
            refresh_months(self.warehouse, table.read_all(months), months)
        if waited is not None:
            waiting.loaded(waited)
        if not unknown.isEmpty():
            waiting.put(unknown)


def start_ingest(spark: SparkSession, landing: str, table: RawTable,
                 load_runs: DataFrame | Callable[[], DataFrame], checkpoint: str, warehouse: Warehouse | None = None,
                 trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                 file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous load (and refresh, when a warehouse is given).

    ``trigger`` is the polling interval; ``available_now`` processes what has
    landed and stops."""
    stream = page_stream(spark, landing, file_glob, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(IngestBatch(table, load_runs, warehouse))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_pages_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Landing folder and file filter for the ``feed_pages`` table of a data
    folder: its own folder when it is one, else the single file by name."""
    path = table_path(data_dir, "feed_pages")
    if is_directory(spark, path):
        return path, None
    return data_dir, path.rsplit("/", 1)[1]


def _ingest(spark: SparkSession, data_dir: str, name: str, refresh: bool):
    folder = fresh_folder(spark, name)
    table = replay_table(spark, data_dir, name)
    warehouse = None
    if refresh:
        warehouse = Warehouse(spark, f"{folder}/warehouse")
        full_rebuild(warehouse, table.read())
    landing, glob = landed_pages_source(spark, data_dir)
    query = start_ingest(spark, landing, table, lambda: read_load_runs(spark, data_dir),
                         f"{folder}/checkpoint", warehouse, available_now=True,
                         file_glob=glob)
    run_until_caught_up(query)
    return table, warehouse


def run_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's landed pages into a raw table seeded with its raw
    rows, until caught up; returns the final raw table."""
    table, _ = _ingest(spark, data_dir, "stream_ingest", refresh=False)
    return table.read()


def run_stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the stream ingest, also keeping staging and the marts current;
    returns the stored daily share mart after the last micro-batch."""
    _, warehouse = _ingest(spark, data_dir, "stream_mart_refresh", refresh=True)
    return warehouse.served("daily_share")

