"""Parsing landed response pages, value coercion and page classification.

Every page body below is made up for the test, including the deliberately
broken ones (cut-off JSON, error objects, odd value spellings).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridshare.functions.values import lenient_int, period_timestamp
from gridshare.schemas import FEED_PAGE_SCHEMA
from gridshare.sources import pages as feed

FETCHED = dt.datetime(2024, 4, 1, 6, 0)


def record(value, **extra):
    rec = {"period": "2024-01-31", "respondent": "CISO", "respondent-name": "Operator CISO",
           "fueltype": "SUN", "type-name": "Solar", "timezone": "Pacific",
           "timezone-description": "Pacific", "value-units": "megawatthours"}
    if value is not ...:
        rec["value"] = value
    rec.update(extra)
    return rec


def body(records, total=None):
    return json.dumps({"response": {"total": total if total is not None else len(records),
                                    "offset": 0, "data": records},
                       "request": {}, "version": "2"})


def pages_df(spark, bodies, status=200):
    rows = []
    for i, (text, code) in enumerate(bodies, start=1):
        rows.append((i, 7, "2024-01-01", "2024-01-31", 0, FETCHED, code, text))
    return spark.createDataFrame(rows, FEED_PAGE_SCHEMA)


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" 12 ", 12), ("0", 0), ("-7", -7), ("", None), (None, None),
    ("12.5", None), ("1e3", None), (" ", None), ("2147483648", None), ("1_000", None),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("abc", None),
])
def test_lenient_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_int(F.col("t"))).first()[0]
    assert got == expected


def test_period_text(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), (None,), ("junk",)], "t string")
    got = [r[0] for r in df.select(period_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 2, 29), None, None, None]


def test_value_spellings_from_json(spark):
    recs = [record("12"), record(12), record(" 12 "), record(""), record(None), record(...),
            record(12.7), record("1_000"), record("2147483648"), record("-7")]
    typed = feed.parse_envelope(pages_df(spark, [(body(recs), 200)])).orderBy("position")
    assert [r["value"] for r in typed.collect()] == [12, 12, 12, None, None, None, None, None,
                                                    None, -7]
    rejects = feed.value_rejects(pages_df(spark, [(body(recs), 200)])).orderBy("position")
    assert [r["value_text"] for r in rejects.collect()] == ["12.7", "1_000", "2147483648"]


def test_missing_and_unknown_keys(spark):
    rec = record("5", surprise="x")
    del rec["respondent-name"]
    row = feed.parse_envelope(pages_df(spark, [(body([rec]), 200)])).first()
    assert row["respondent_name"] is None
    assert row["value"] == 5
    assert row["period"] == dt.datetime(2024, 1, 31)


def test_page_outcomes(spark):
    bodies = [
        (body([record("1"), record("2")]), 200),                  # usable
        (body([]), 200),                                          # empty data array
        ("{}", 200),                                              # no envelope
        (json.dumps({"error": "rate limited"}), 429),            # failed request
        ('{"response": {"total": 3, "data": [{"period": "20', 200),  # cut off
    ]
    audit = {r["page_id"]: (r["outcome"], r["records"])
             for r in feed.page_audit(pages_df(spark, bodies)).collect()}
    assert audit == {1: ("ok", 2), 2: ("empty", 0), 3: ("no_envelope", 0),
                     4: ("error_status", 0), 5: ("malformed", 0)}
    assert feed.parse_envelope(pages_df(spark, bodies)).count() == 2


def test_page_delivered_twice_counts_once(spark):
    page = (body([record("1")]), 200)
    df = pages_df(spark, [page])
    twice = df.unionByName(df)
    audit = feed.page_audit(twice).collect()
    assert [(r["page_id"], r["deliveries"], r["records"]) for r in audit] == [(1, 2, 1)]
    assert feed.parse_envelope(twice).count() == 1


def test_completeness_against_announced_total(spark):
    short = body([record("1")], total=3)
    audit = feed.page_completeness(pages_df(spark, [(short, 200)])).first()
    assert (audit["announced"], audit["received"], audit["complete"]) == (3, 1, False)


def test_record_key_drift(spark):
    rec = record("5", surprise="x")
    del rec["respondent-name"]
    drift = {r["key_name"]: (r["expected"], r["present"], r["absent"])
             for r in feed.record_key_drift(
                 pages_df(spark, [(body([rec, record("1")]), 200)])).collect()}
    assert drift["respondent-name"] == (True, 1, 1)
    assert drift["surprise"] == (False, 1, 1)
    assert drift["value"] == (True, 2, 0)


def test_number_literals_and_line_ends(spark):
    text = ('{"response": {"total": 5, "data": [{"value": 12.70}, {"value" : 1e3}, {"value":-0}, '
            '{"value": "12\\n"}, {"note": "a \\"value\\": 5", "value": null}]}}')
    got = feed.value_texts(pages_df(spark, [(text, 200)])).orderBy("position").collect()
    assert [(r["value_text"], r["value"]) for r in got] == [
        ("12.70", None), ("1e3", None), ("-0", 0), ("12\n", None), (None, None)]


def test_no_page_body_is_shuffled(spark, small_dir):
    import re

    from gridshare.plans.feeds import facet_coverage, slice_record_counts
    from gridshare.plans.loads import records_of
    from gridshare.sources.tables import read_feed_pages, read_load_runs

    pages, runs = read_feed_pages(spark, small_dir), read_load_runs(spark, small_dir)
    for df in (feed.parse_envelope(pages), feed.value_texts(pages), feed.page_audit(pages),
               feed.page_completeness(pages), slice_record_counts(runs, pages),
               facet_coverage(runs, pages), records_of(pages, runs, "incremental")):
        plan = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert moved and not any("body#" in columns or "doc#" in columns for columns in moved)


@pytest.mark.parametrize("literal", ["007", "1.2.3", "5e", "NaN", "+5", ".5", "5,", "0x1F"])
def test_what_is_no_json_number_makes_a_page_malformed(spark, literal):
    text = '{"response": {"data": [{"value": "1"}, {"value": %s}]}}' % literal
    pages = pages_df(spark, [(text, 200)])
    assert feed.page_audit(pages).first()["outcome"] == "malformed"
    assert feed.parse_envelope(pages).count() == 0


def test_only_one_whole_json_value_is_a_valid_body(spark):
    good = body([record("1")])
    wanted = {good: "ok", f" {good}\n": "ok", f"{good} and more": "malformed",
              f"{good} {{}}": "malformed", f"{good}, {{}}": "malformed", f"{good},": "malformed",
              f"{good}] x": "malformed", good.replace('"', "'"): "malformed", "": "malformed",
              "[]": "no_envelope", "5": "no_envelope", "null": "no_envelope",
              '"text"': "no_envelope", '{"response": []}': "no_envelope",
              '{"response": {"data": {}}}': "no_envelope", '{"response": {"data": []}}': "empty"}
    pages = pages_df(spark, [(text, 200) for text in wanted])
    found = sorted(feed.page_audit(pages).collect(), key=lambda r: r["page_id"])
    assert {text: r["outcome"] for text, r in zip(wanted, found)} == wanted
    assert feed.parse_envelope(pages).count() == 2


def test_an_odd_element_leaves_the_others(spark):
    text = '{"response": {"data": [{"value": 1}, 5, null, ["x"], {"value": 2}]}}'
    pages = pages_df(spark, [(text, 200)])
    assert feed.page_audit(pages).first()["records"] == 5
    rows = feed.parse_envelope(pages).orderBy("position").collect()
    assert [r["value"] for r in rows] == [1, None, None, None, 2]
    drift = {r["key_name"]: r["present"] for r in feed.record_key_drift(pages).collect()}
    assert drift["value"] == 2


def test_a_body_is_parsed_once(spark, small_dir):
    from gridshare.sources.tables import read_feed_pages

    pages = read_feed_pages(spark, small_dir)
    for df in (feed.parse_envelope(pages), feed.value_texts(pages), feed.page_audit(pages)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(ArrayType") == 1
