"""Loads straight from the service: fetch, land, then load.

A live fetch is not repeatable, so the fetched pages are first written to a
landing folder (one subfolder per run) and the load reads what was landed.
The landed pages are the audit trail, the input of the streaming ingest,
and what a retried load reads again instead of calling the service twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.loads import historical_backfill, incremental_load
from gridshare.schemas import FEED_PAGE_SCHEMA
from gridshare.sinks.raw_table import RawTable
from gridshare.sources import pages as feed
from gridshare.sources.api import fetch_pages


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def trailing_month_range(as_of) -> tuple[dt.date, dt.date]:
    """One calendar month before ``as_of`` (clamped to that month's last
    day) through ``as_of``."""
    end = _as_date(as_of)
    month, year = end.month - 1 or 12, end.year - (end.month == 1)
    first_next = (dt.date(year, month, 28) + dt.timedelta(days=4)).replace(day=1)
    last_day = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month, min(end.day, last_day)), end


def land(spark: SparkSession, pages: DataFrame, landing: str, run_id: int) -> DataFrame:
    """Write fetched pages below ``landing`` and return them read back.

    The pages of a run that is fetched again replace its earlier ones; a fetch
    that fails leaves those as they were."""
    path = f"{landing.rstrip('/')}/run_id={run_id}"
    fetched = pages.checkpoint(eager=True)
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.schema(FEED_PAGE_SCHEMA).parquet(path) \
        .filter(F.col("run_id") == F.lit(run_id))


def incremental_from_service(spark: SparkSession, table: RawTable, url: str, as_of,
                             run_id: int, landing: str, **request) -> int:
    """Fetch the trailing month as of ``as_of``, land it and insert the
    records whose full key is new.  Returns the rows written."""
    start, end = trailing_month_range(as_of)
    pages = fetch_pages(spark, url, start, end, slicing="none", run_id=run_id, **request)
    landed = land(spark, pages, landing, run_id)
    table.ensure().quarantine(landed)
    load_time = landed.agg(F.max("fetched_at")).first()[0] or dt.datetime.combine(end, dt.time())
    return incremental_load(table, feed.arriving_records(landed), load_time)


def backfill_from_service(spark: SparkSession, table: RawTable, url: str, start, as_of,
                          run_id: int, landing: str, **request) -> int:
    """Fetch every calendar month from ``start``'s month through ``as_of``,
    one task per month, land the pages and append every record.  Returns
    the rows appended."""
    pages = fetch_pages(spark, url, _as_date(start), _as_date(as_of), slicing="month",
                        run_id=run_id, **request)
    landed = land(spark, pages, landing, run_id)
    table.ensure().quarantine(landed)
    load_time = landed.agg(F.max("fetched_at")).first()[0] or dt.datetime.combine(
        _as_date(as_of), dt.time())
    return historical_backfill(table, feed.arriving_records(landed), load_time)


def fetch_records(spark: SparkSession, url: str, start, as_of, run_id: int, landing: str,
                  **request) -> DataFrame:
    """Every record the service has from ``start``'s month through ``as_of``, typed.

    Months are fetched in parallel and landed as pages first.  Records that are
    alike are all kept; a page that cannot be read fails the job."""
    pages = fetch_pages(spark, url, _as_date(start), _as_date(as_of), slicing="month",
                        run_id=run_id, **request)
    return feed.parse_envelope(land(spark, pages, landing, run_id)).select(*feed.RECORD_COLUMNS)
