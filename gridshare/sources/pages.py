"""Landed API response pages: parsing, classification and record extraction.

Each page body is parsed once, strictly and with an explicit schema (never
inferred), inside the generator that makes the rows.  Values keep their received
text.  Pages delivered twice are copies.  Bodies are parsed where they are read and
only what a report needs goes on, so repeats are dropped from small rows and no page
body is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.functions.values import lenient_int, period_timestamp
from gridshare.schemas import PAGE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}

OK, EMPTY, NO_ENVELOPE, MALFORMED, ERROR_STATUS = (
    "ok", "empty", "no_envelope", "malformed", "error_status")

RECORD_COLUMNS = ["period", "respondent", "respondent_name", "fueltype", "type_name",
                  "timezone", "timezone_description", "value", "value_units"]


# A JSON number after a "value" key.  Quoted, it keeps its literal; parsed as a
# number it would come back in another spelling (12.70 as 12.7, 1e3 as 1000.0).
BARE_VALUE = (r'(?<!\\)"value"(\s*:\s*)'
              r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')
# More run ids than this are not sent to every task.
BROADCAST_RUNS = 1_000_000


def known_runs(runs: DataFrame) -> DataFrame:
    """The run ids, sent to every task if they are few enough, so that filtering
    pages by run does not move their bodies."""
    ids = runs.select("run_id").filter(F.col("run_id").isNotNull()).distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_RUNS else ids


def enclosed(body: Column) -> Column:
    """The body as first of two array elements.  The second one is only found if the
    body is one whole JSON value with nothing after it."""
    return F.concat(F.lit("["), F.regexp_replace(body, BARE_VALUE, '"value"$1"$2"'),
                    F.lit(', {"end": true}]'))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every delivered page with its parsed body as ``doc``."""
    # A generator's output is a column of its own, so that no filter or column
    # built on it parses the body again.
    return pages.select("*", F.explode(F.array(
        F.from_json(enclosed(F.col("body")), PAGE_SCHEMA, STRICT_JSON))).alias("doc"))


ENVELOPE, DATA = "doc[0].response", "doc[0].response.data"


def is_whole() -> Column:
    """Whether the body was one JSON object."""
    return F.coalesce((F.size("doc") == 2) & F.expr("doc[1].end"), F.lit(False))


def outcome_of_page() -> Column:
    """error_status (not HTTP 200), malformed (not valid JSON), no_envelope (no
    response.data array), empty (an empty array) or ok."""
    data = F.expr(DATA)
    # Only a body that is no object is looked at again: a number or a list is valid.
    other = F.try_variant_get(F.try_parse_json(enclosed(F.col("body"))), "$[1].end", "boolean")
    return (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200),
                   F.lit(ERROR_STATUS))
            .when(is_whole(), F.when(data.isNull(), F.lit(NO_ENVELOPE))
                               .when(F.size(data) == 0, F.lit(EMPTY)).otherwise(F.lit(OK)))
            .when(other, F.lit(NO_ENVELOPE)).otherwise(F.lit(MALFORMED)))


def page_facts(pages: DataFrame) -> DataFrame:
    """One row per page: its columns without the body, outcome, ``records`` (how
    many), the service's ``announced`` record total (NULL if unparseable) and
    ``deliveries``, the number of copies landed."""
    small = parse_pages(pages).select(
        *[c for c in pages.columns if c != "body"], outcome_of_page().alias("outcome"),
        F.when(is_whole() & (F.col("http_status") == 200), F.size(F.expr(DATA))).alias("size"),
        F.when(is_whole(), F.expr(f"{ENVELOPE}.total").try_cast("bigint")).alias("announced"))
    small = small.withColumn("records", F.greatest("size", F.lit(0))).drop("size")
    return small.groupBy(*small.columns).agg(F.count(F.lit(1)).cast("int").alias("deliveries"))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages that hold records."""
    return parse_pages(pages.filter("http_status = 200")).filter(is_whole())


def record_fields(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per record of each delivered usable page: ``page_id``, ``position``
    and the record's fields as ``rec``, plus the page columns in ``keep``.

    An element that is no object gives a row without fields."""
    records = F.transform(F.expr(DATA), lambda r: F.from_json(r, RECORD_SCHEMA, STRICT_JSON))
    return usable_pages(pages).select("page_id", *keep,
                                      F.posexplode(records).alias("position", "rec"))


def field(key: str) -> Column:
    """A record field by its received key; NULL when absent or null."""
    return F.col("rec")[key]


def typed_records(pages: DataFrame, *keep: str) -> DataFrame:
    """Typed record columns: texts as received, value and period coerced.
    Records of a page delivered again are dropped."""
    cols = []
    for key, name in RECORD_FIELDS.items():
        if name == "value":
            cols.append(lenient_int(field(key)).alias(name))
        elif name == "period":
            cols.append(period_timestamp(field(key)).alias(name))
        else:
            cols.append(field(key).alias(name))
    return record_fields(pages, *keep).select("page_id", *keep, "position", *cols).distinct()


def parse_envelope(pages: DataFrame) -> DataFrame:
    """One typed row per generation record of every usable page."""
    return typed_records(pages, "run_id").select("page_id", "run_id", "position",
                                                 *RECORD_COLUMNS)


def arriving_records(pages: DataFrame) -> DataFrame:
    """Typed records with the page columns that decide arrival order and
    lineage: run_id, fetched_at, slice_start, slice_end."""
    return typed_records(pages, "run_id", "fetched_at", "slice_start", "slice_end")


def signs_of_life(pages: DataFrame) -> DataFrame:
    """(respondent, fueltype, heard_at): when each series came in a page.

    The first and the last page of all count too, as rows without a series."""
    heard = record_fields(pages, "fetched_at").select(
        field("respondent").alias("respondent"), field("fueltype").alias("fueltype"),
        F.col("fetched_at").alias("heard_at")).dropna().distinct()
    ends = pages.agg(F.array(F.min("fetched_at"), F.max("fetched_at")).alias("ends"))
    none = F.lit(None).cast("string")
    return heard.unionByName(ends.select(
        none.alias("respondent"), none.alias("fueltype"), F.explode("ends").alias("heard_at")))


def page_audit(pages: DataFrame) -> DataFrame:
    """Every distinct page with its outcome, record count and deliveries."""
    return page_facts(pages).select("page_id", "run_id", "http_status", "outcome",
                                    "records", "deliveries")


def value_texts(pages: DataFrame) -> DataFrame:
    """Each record's value as received text and as a lenient integer."""
    text = field("value")
    return record_fields(pages).select("page_id", "position", text.alias("value_text"),
                                       lenient_int(text).alias("value")).distinct()


def value_rejects(pages: DataFrame) -> DataFrame:
    """Records whose value is present, non-empty and not a valid integer."""
    return (value_texts(pages)
            .filter(F.col("value_text").isNotNull() & (F.col("value_text") != "")
                    & F.col("value").isNull())
            .select("page_id", "position", "value_text"))


def record_key_drift(pages: DataFrame) -> DataFrame:
    """Per expected or encountered record key: records carrying it and not.

    One aggregation counts keys and records together: every record adds a
    NULL entry (map keys are never NULL) besides its keys, so the NULL group
    counts records.  The result, one row per key name, is checkpointed, and
    the record total is read from it without parsing the pages again."""
    keys = (usable_pages(pages).select("page_id", F.posexplode(F.expr(DATA)))
            .select("page_id", F.col("pos").alias("position"), F.coalesce(
                F.json_object_keys("col"), F.array().cast("array<string>")).alias("keys"))
            .distinct())
    entries = keys.select(F.explode(F.concat("keys",
                                             F.array(F.lit(None).cast("string"))))
                          .alias("key_name"))
    counts = entries.groupBy("key_name").agg(F.count(F.lit(1)).alias("present")) \
                    .checkpoint(eager=True)
    total_row = counts.filter(F.col("key_name").isNull()).first()
    total = total_row["present"] if total_row else 0
    present = counts.filter(F.col("key_name").isNotNull())
    spark = pages.sparkSession
    expected = spark.createDataFrame([(k,) for k in RECORD_FIELDS], "key_name string")
    return (expected.withColumn("expected", F.lit(True))
            .join(present, "key_name", "full_outer")
            .select("key_name",
                    F.coalesce("expected", F.lit(False)).alias("expected"),
                    F.coalesce("present", F.lit(0).cast("bigint")).alias("present"))
            .withColumn("absent", F.lit(total).cast("bigint") - F.col("present")))


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per requested slice: pages, announced total, records received."""
    return (page_facts(pages).groupBy("run_id", "slice_start", "slice_end")
                  .agg(F.count(F.lit(1)).alias("pages"),
                       F.max("announced").alias("announced"),
                       F.sum("records").cast("bigint").alias("received"))
                  .withColumn("complete", F.col("announced") == F.col("received")))
