"""Reading generation data straight from the faceted REST service.

A Spark Python data source, ``spark.read.format("generation_api")``, whose
rows are landed response pages with the ``feed_pages`` columns.  The request
range is split into one input partition per calendar month (or one for the
whole range), and each partition's task requests its slice and pages through
it by the number of records received, until the announced total is reached or,
without one, until a page comes back empty.  Records are requested in a total
order, so pages neither overlap nor skip.  A slice is read completely or the job
fails: a request is repeated a few times, and then its error is raised.
Everything after the
request -- JSON parsing, coercion, dedup, loading -- is the same Spark page
pipeline that reads landed pages from files.

Options:
  url           service endpoint (required)
  start, end    inclusive ISO day range (required)
  slicing       "month" (one partition per calendar month) or "none"
  respondents   comma-separated operator codes
  fueltypes     comma-separated fuel codes
  page_length   records per page
  run_id        load run the pages belong to
  retries       how often a failed request is repeated (default 3)
  retry_wait    seconds before the first repetition, doubled each time
  api_secret    the service key; it does not appear in query plans, and
                where options are logged Spark's redaction pattern matches
                names containing "secret"
  api_key_env   name of an environment variable holding the key, read where
                the reader is created when ``api_secret`` is not given
  transport     "module:function" taking (url, params) and returning
                (http_status, body_text); defaults to an HTTP GET

The key is removed from every error message and landed body.

Only the HTTP exchange runs in Python, one call per page.
"""

from __future__ import annotations

import datetime as dt
import importlib
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from gridshare.schemas import FEED_PAGE_SCHEMA

SOURCE_NAME = "generation_api"

# Facets a load requests unless told otherwise: ten fuel codes, three grid
# operators, and at most 5,000 records per page.
DEFAULT_FUELTYPES = ["BAT", "COL", "GEO", "NG", "NUC", "OIL", "SNB", "SUN", "WAT", "WND"]
DEFAULT_RESPONDENTS = ["CISO", "ERCO", "NYIS"]
PAGE_LENGTH = 5000

# Fixed request parameters: daily values of the "value" series, newest day
# first; the other columns make the order total.
FIXED_PARAMS = [
    ("frequency", "daily"),
    ("data[0]", "value"),
    ("sort[0][column]", "period"),
    ("sort[0][direction]", "desc"),
    ("sort[1][column]", "respondent"),
    ("sort[1][direction]", "asc"),
    ("sort[2][column]", "fueltype"),
    ("sort[2][direction]", "asc"),
    ("sort[3][column]", "timezone"),
    ("sort[3][direction]", "asc"),
]

RETRIES = 3
RETRY_WAIT_SECONDS = 2.0

HTTP_TIMEOUT_SECONDS = 60

Transport = Callable[[str, list[tuple[str, str]]], tuple[int, str]]


def http_get(url: str, params: list[tuple[str, str]]) -> tuple[int, str]:
    """GET ``url`` with query ``params``; HTTP errors come back as a status
    and body instead of raising."""
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=HTTP_TIMEOUT_SECONDS) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def load_transport(path: str | None) -> Transport:
    if not path:
        return http_get
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def month_slices(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar-month slices from ``start``'s month through ``end``; the first
    starts on the 1st of the month, the last ends at ``end``; reversed
    bounds give none."""
    slices = []
    first = start.replace(day=1)
    while first <= end:
        nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        slices.append((first, min(nxt - dt.timedelta(days=1), end)))
        first = nxt
    return slices


def page_number(run_id: int, start: dt.date, end: dt.date, number: int) -> int:
    """The page_id of a slice's page: 63 bits of a digest, the same on every fetch."""
    name = f"{run_id} {start} {end} {number}".encode()
    return int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big") >> 1


def redact(text: str, secret: str | None) -> str:
    return text.replace(secret, "***") if secret else text


class SlicePartition(InputPartition):
    def __init__(self, index: int, start: dt.date, end: dt.date):
        super().__init__(index)
        self.index = index
        self.start = start
        self.end = end


class GenerationApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        if "url" not in options or "start" not in options or "end" not in options:
            raise ValueError("options url, start and end are required")
        self.url = options["url"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.slicing = options.get("slicing", "month")
        if self.slicing not in ("month", "none"):
            raise ValueError("slicing must be 'month' or 'none'")
        self.respondents = _codes(options.get("respondents"), DEFAULT_RESPONDENTS)
        self.fueltypes = _codes(options.get("fueltypes"), DEFAULT_FUELTYPES)
        self.page_length = int(options.get("page_length", PAGE_LENGTH))
        if self.page_length <= 0:
            raise ValueError("page_length must be positive")
        self.run_id = int(options.get("run_id", 0))
        self.retries = int(options.get("retries", RETRIES))
        self.retry_wait = float(options.get("retry_wait", RETRY_WAIT_SECONDS))
        env = options.get("api_key_env")
        self.api_key = options.get("api_secret") or (os.environ.get(env) if env else None)
        if env and not self.api_key:
            raise ValueError(f"environment variable {env} is not set")
        self.transport_path = options.get("transport")

    def partitions(self) -> list[SlicePartition]:
        if self.slicing == "none":
            ranges = [(self.start, self.end)] if self.start <= self.end else []
        else:
            ranges = month_slices(self.start, self.end)
        return [SlicePartition(i, s, e) for i, (s, e) in enumerate(ranges)]

    def params(self, start: dt.date, end: dt.date, offset: int) -> list[tuple[str, str]]:
        params = list(FIXED_PARAMS)
        params += [("facets[fueltype][]", c) for c in self.fueltypes]
        params += [("facets[respondent][]", c) for c in self.respondents]
        params += [("start", start.isoformat()), ("end", end.isoformat()),
                   ("offset", str(offset)), ("length", str(self.page_length))]
        if self.api_key:
            params.append(("api_key", self.api_key))
        return params

    def request(self, transport: Transport, partition: SlicePartition, offset: int) -> str:
        """The body of one page.  A request that still fails after its retries, or
        is answered without records or an error, raises."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.retry_wait * 2 ** (attempt - 1))
            try:
                status, body = transport(self.url, self.params(partition.start, partition.end,
                                                               offset))
                body = redact(body, self.api_key)
                if status == 200 and _page_counts(body) is not None:
                    return body
                failure = f"status {status}: {body[:200]}"
            except Exception as err:  # the key must not leak into task errors
                failure = redact(f"{type(err).__name__}: {err}", self.api_key)
        raise RuntimeError(f"{partition.start} to {partition.end}, offset {offset}: {failure}")

    def read(self, partition: SlicePartition | None) -> Iterator[tuple]:
        if partition is None:  # an empty range: Spark still runs one task
            return
        transport = load_transport(self.transport_path)
        offset = number = 0
        while True:
            body = self.request(transport, partition, offset)
            received, total = _page_counts(body)
            if received or not number:
                yield (page_number(self.run_id, partition.start, partition.end, number),
                       self.run_id, partition.start.isoformat(), partition.end.isoformat(),
                       offset, dt.datetime.now(), 200, body)
            offset += received
            number += 1
            if total is not None and offset >= total:
                return
            if not received:
                if total is None:
                    return
                raise RuntimeError(f"{partition.start} to {partition.end}: {offset} of {total} "
                                   "records arrived, then an empty page")


def _codes(text: str | None, default: list[str]) -> list[str]:
    if text is None:
        return list(default)
    return [c.strip() for c in text.split(",") if c.strip()]


def _page_counts(body: str) -> tuple[int, int | None] | None:
    """Records in a page and the announced total, if any; None when the page is
    not a usable envelope."""
    try:
        response = json.loads(body)["response"]
        data = response["data"]
        if not isinstance(data, list):
            return None
    except (ValueError, TypeError, KeyError):
        return None
    try:
        return len(data), int(response.get("total"))
    except (ValueError, TypeError):
        return len(data), None


class GenerationApiSource(DataSource):
    """``spark.read.format("generation_api")``: landed pages fetched live."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> StructType:
        return FEED_PAGE_SCHEMA

    def reader(self, schema: StructType) -> GenerationApiReader:
        return GenerationApiReader(dict(self.options))


def fetch_pages(spark: SparkSession, url: str, start, end, *, slicing: str = "month",
                respondents: list[str] | None = None, fueltypes: list[str] | None = None,
                page_length: int = PAGE_LENGTH, run_id: int = 0,
                api_key_env: str | None = None, transport: str | None = None,
                retries: int = RETRIES, retry_wait: float = RETRY_WAIT_SECONDS) -> DataFrame:
    """Landed pages for one request range, fetched by the executors.  The key
    is read here from ``api_key_env`` and handed over as a redacted option."""
    spark.dataSource.register(GenerationApiSource)
    reader = (spark.read.format(SOURCE_NAME)
              .option("url", url).option("start", str(start)).option("end", str(end))
              .option("slicing", slicing).option("page_length", str(page_length))
              .option("run_id", str(run_id)).option("retries", str(retries))
              .option("retry_wait", str(retry_wait)))
    if respondents is not None:
        reader = reader.option("respondents", ",".join(respondents))
    if fueltypes is not None:
        reader = reader.option("fueltypes", ",".join(fueltypes))
    if api_key_env:
        secret = os.environ.get(api_key_env)
        if not secret:
            raise ValueError(f"environment variable {api_key_env} is not set")
        reader = reader.option("api_secret", secret)
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()
