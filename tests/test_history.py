"""Charts as seen against a mart rebuilt from the rows of each moment."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gridshare.plans.history import chart_as_seen
from gridshare.plans.marts import daily_share
from gridshare.plans.serving import date_bounds, share_series
from gridshare.plans.staging import stg_energy_data
from gridshare.schemas import RAW_SCHEMA
from gridshare.sources.tables import read_raw

D = dt.date


def rebuilt(request, raw):
    mart = daily_share(stg_energy_data(raw), on_zero="null").persist()
    bounds = date_bounds(mart).first()
    return {(r["request_id"], r["day"], r["type_name"]): (r["fueltype_daily_value"], r["share_pct"])
            for r in share_series(request, mart, *bounds).collect()}


def test_equals_a_mart_of_each_moment(spark, small_dir):
    raw = read_raw(spark, small_dir)
    loads = [r[0] for r in raw.select("inserted_at").distinct().orderBy("inserted_at").collect()]
    rows = [(1, loads[len(loads) // 3], None, None, None),
            (2, loads[len(loads) // 2], ["Solar", "solar", "Tidal"], D(2020, 5, 1), None),
            (3, loads[-1], [], None, D(2022, 3, 15)),
            (4, loads[0] - dt.timedelta(days=1), None, D(2021, 1, 1), D(2021, 2, 10)),
            (5, loads[-1], ["Wind"], D(2022, 1, 1), D(2021, 1, 1))]
    requests = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp_ntz, "
                                     "labels array<string>, start_day date, end_day date")
    found = {(r[0], r[1], r[2]): tuple(r)[3:] for r in chart_as_seen(requests, raw).collect()}
    expected = {}
    for number, moment, *_ in rows:
        request = requests.filter(F.col("request_id") == number)
        now = rebuilt(request, raw)
        seen = rebuilt(request, raw.filter(F.col("inserted_at") <= F.lit(moment)))
        for key in now.keys() | seen.keys():
            expected[key] = (*seen.get(key, (None, None)), *now.get(key, (None, None)))
    assert found.keys() == expected.keys()
    assert len({k[0] for k in found}) == 4
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, nan_ok=True), key


def test_a_request_does_not_meet_every_load(spark):
    """200 loads of one day and 200 requests between them, made up for this test."""
    day, start = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    raw = spark.createDataFrame(
        [(i, day, f"OP{i}", "Op", "SUN", "Solar", "Central", "Central", 1, "MWh",
          start + dt.timedelta(hours=i)) for i in range(200)], RAW_SCHEMA)
    requests = spark.createDataFrame(
        [(i, start + dt.timedelta(hours=i, minutes=1), None, None, None) for i in range(200)],
        "request_id bigint, requested_at timestamp_ntz, labels array<string>, start_day date, "
        "end_day date")
    charts = chart_as_seen(requests, raw)
    assert {(r[0], r[3], r[5]) for r in charts.collect()} == {(i, i + 1, 200) for i in range(200)}
    # A join that compares times looks at every load for every request.
    joins = [line for line in charts._jdf.queryExecution().sparkPlan().toString().split("\n")
             if "Join" in line]
    assert joins and not [line for line in joins if re.search(r"#\d+L? [<>]=? \w+#", line)]
