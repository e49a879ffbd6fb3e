"""The raw landing table: Parquet files by reporting month, written by Spark.

Within a month, rows lie in one folder per backfill slice and one for everything
else.  Loading a slice again replaces its folders and touches no other, so a retry
takes the place of an earlier try; all other loads append.  A month is read from its
own folder, whatever else the table holds.

Rows loaded from pages keep their page, position and fetch time.  Of rows from a
continuous load also the key's earliest arrival counts: pages may land in any order,
so an earlier one can still come.  Reads show only the earliest of each such key.

A table may also have a read-only seed: rows stored elsewhere before this
table took over loading.  Reads return the seed and the stored rows together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.functions.calendar import month_start
from gridshare.operators.dedup import keep_first
from gridshare.sources.pages import page_audit as feed_audit
from gridshare.sinks.tables import append_rows, overwrite_partitions
from gridshare.schemas import KEY_COLUMNS, RAW_COLUMNS, RAW_PARTITION, RAW_SCHEMA

SLICE = "load_slice"
ADDED = "added"          # the folder of all loads but backfills
LINEAGE = T.StructType([
    T.StructField("source_page_id", T.LongType()),
    T.StructField("source_position", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("continuous", T.BooleanType()),
])
STORED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, *LINEAGE.fields,
                              T.StructField(RAW_PARTITION, T.DateType()),
                              T.StructField(SLICE, T.StringType())])
ARRIVAL = ["fetched_at", "source_page_id", "source_position"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _next_month(m: dt.date) -> dt.date:
    return (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def month_ranges(column: str, months: Iterable[dt.date | None]):
    """A filter on a timestamp column selecting whole calendar months.

    One range from the first month's start to the end of the last month
    reaches the scan (row-group statistics skip the rest); within it, the
    month of each row is looked up in a hash set, so the cost per row does
    not grow with the number of months.  ``None`` selects NULL values."""
    months = list(months)
    wanted = sorted({m for m in months if m is not None})
    c = F.col(column)
    cond = None
    if wanted:
        lo = dt.datetime.combine(wanted[0], dt.time())
        hi = dt.datetime.combine(_next_month(wanted[-1]), dt.time())
        cond = ((c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))
                & month_start(c).isin(wanted))
    if None in months:
        cond = c.isNull() if cond is None else (cond | c.isNull())
    return F.lit(False) if cond is None else cond


class RawTable:
    """Raw rows at ``path`` (plus an optional read-only ``seed``)."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ids_path = f"{self.path}_ids"
        self.seed = seed

    def ensure(self) -> RawTable:
        """Create the empty partitioned table if absent."""
        if not path_exists(self.spark, self.path):
            append_rows(self.spark.createDataFrame([], STORED_SCHEMA), self.path,
                        [RAW_PARTITION, SLICE])
        return self

    # -- reads ------------------------------------------------------------
    def stored(self, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Rows at ``path`` with lineage and partition columns, later arrivals of a
        continuous load included.  Of ``months`` only the folders are listed."""
        reader = self.spark.read.schema(STORED_SCHEMA)
        if months is None:
            rows = reader.parquet(self.path)
        else:
            folders = [f"{self.path}/{RAW_PARTITION}={m or '__HIVE_DEFAULT_PARTITION__'}"
                       for m in months]
            known = [f for f in folders if path_exists(self.spark, f)]
            if not known:
                return self.spark.createDataFrame([], STORED_SCHEMA)
            rows = reader.option("basePath", self.path).parquet(*known)
        # A replaced folder also holds a row without an id, in case it has no other.
        return rows.filter(F.col("id").isNotNull())

    def current(self, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Stored rows as they count now: of continuously loaded keys the earliest."""
        stored = self.stored(months)
        # Plain columns reach the scan, which then skips the files of other loads.
        whole = F.col("continuous")
        for column in KEY_COLUMNS:
            whole = whole & F.col(column).isNotNull()
        # The month is part of the key's day; naming it lets a filter on months
        # reach the scan.
        first = keep_first(stored.filter(whole), [RAW_PARTITION, *KEY_COLUMNS],
                           [F.col(c).asc() for c in ARRIVAL])
        return first.unionByName(stored.filter(~F.coalesce(whole, F.lit(False))))

    def read_all(self, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Seed and stored rows, with their month, optionally of some months only."""
        rows = self.current(months).select(*RAW_COLUMNS, RAW_PARTITION)
        if self.seed is None:
            return rows
        seed = self.seed if months is None else self.seed.filter(month_ranges("period", months))
        return seed.select(*RAW_COLUMNS, month_start(F.col("period")).alias(RAW_PARTITION)) \
                   .unionByName(rows)

    def read(self) -> DataFrame:
        """The table's rows with exactly the raw columns."""
        return self.read_all().select(*RAW_COLUMNS)

    # -- lookups ----------------------------------------------------------
    def keys_in_months(self, months: list[dt.date | None], settled: bool = False) -> DataFrame:
        """Stored logical keys of the given reporting months only; ``settled``
        leaves out keys of a continuous load, which an earlier arrival may take."""
        stored = self.stored(months)
        if settled:
            stored = stored.filter(~F.coalesce("continuous", F.lit(False)))
        keys = stored.select(*KEY_COLUMNS)
        if self.seed is not None:
            keys = self.seed.filter(month_ranges("period", months)) \
                            .select(*KEY_COLUMNS).unionByName(keys)
        return keys

    def loaded_records(self, months: list[dt.date | None]) -> DataFrame:
        """(page_id, position, fetched_at) of the page records already stored.

        A record lies in the month of its reporting day, so a batch's months are
        enough.  The fetch time tells a page fetched again from its first fetch,
        whose records may have had other positions."""
        return (self.stored(months).filter(F.col("source_page_id").isNotNull())
                .select(F.col("source_page_id").alias("page_id"),
                        F.col("source_position").alias("position"), "fetched_at").distinct())

    def arrivals(self, months: list[dt.date | None]) -> DataFrame:
        """Stored rows of continuous loads in the given months."""
        return self.stored(months).filter("continuous")

    def quarantine(self, pages: DataFrame) -> None:
        """Record pages that cannot be loaded (no envelope, malformed or a
        failed request), once per page_id: a replayed load adds nothing."""
        bad = feed_audit(pages).filter(~F.col("outcome").isin("ok", "empty"))
        path = f"{self.path}_quarantine"
        if path_exists(self.spark, path):
            known = self.spark.read.parquet(path).select("page_id")
            bad = bad.join(known, "page_id", "left_anti")
        bad.write.mode("append").parquet(path)

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}_quarantine")

    # -- ids --------------------------------------------------------------
    @cached_property
    def seed_max(self) -> int:
        """The seed's highest id, read once since the seed never changes."""
        return self.seed.agg(F.max("id")).first()[0] or 0

    def max_id(self) -> int:
        """The highest id given out so far, read from one small file per load."""
        if path_exists(self.spark, self.ids_path):
            taken = self.spark.read.schema("id bigint").parquet(self.ids_path)
            return taken.agg(F.max("id")).first()[0] or 0
        return 0 if self.seed is None else self.seed_max

    def take_ids(self, last: int) -> None:
        """Note that ids up to ``last`` are given out, before any row has them."""
        last = max(last, self.max_id())
        self.spark.range(last, last + 1, 1, 1).write.mode("append").parquet(self.ids_path)

    # -- writes -----------------------------------------------------------
    def _stored_rows(self, rows: DataFrame, folder: Column) -> DataFrame:
        own = {RAW_PARTITION: month_start(F.col("period")), SLICE: folder}
        return rows.select(*[
            (own[f.name] if f.name in own else F.col(f.name) if f.name in rows.columns
             else F.lit(None)).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])

    def append(self, rows: DataFrame) -> None:
        """Append rows (raw columns plus any lineage)."""
        append_rows(self._stored_rows(rows, F.lit(ADDED)), self.path, [RAW_PARTITION, SLICE])

    def replace_slice(self, rows: DataFrame, name: str) -> None:
        """Store ``rows`` in place of all that the slice ``name`` had."""
        self.replace_slices(rows.withColumn(SLICE, F.lit(name)))

    def replace_slices(self, rows: DataFrame) -> None:
        """Store ``rows``, which name their slices, in place of all that these had.

        Spark moves the new folders into place one by one when all are written; a
        failure before leaves the old.  Folders without new rows stay: a month that a
        slice no longer reaches needs a row without an id."""
        overwrite_partitions(self._stored_rows(rows, F.col(SLICE)), self.path,
                             [RAW_PARTITION, SLICE])
