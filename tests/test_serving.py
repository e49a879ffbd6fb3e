"""Serving the daily mart: default range, fuel choices and filtered series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridshare.operators.filters import days_between, labels_selected
from gridshare.plans.marts import daily_share, monthly_share
from gridshare.plans.serving import (date_bounds, fuel_options, label_monthly_share,
                                     monthly_energy_series, request_summary, share_series)
from gridshare.plans.staging import stg_energy_data

D = dt.date


def _daily(raw):
    return daily_share(stg_energy_data(raw), on_zero="null")


def test_date_bounds_skip_null_day(raw):
    row = date_bounds(_daily(raw)).first()
    assert (row["min_day"], row["max_day"]) == (D(2024, 1, 31), D(2024, 3, 11))


def test_fuel_options_sorted(raw):
    rows = fuel_options(_daily(raw)).orderBy("position").collect()
    assert [r["type_name"] for r in rows] == [
        "Battery", "Coal", "Natural Gas", "Nuclear", "Petroleum", "Solar", "Wind"]
    assert [r["position"] for r in rows] == list(range(1, 8))


def test_label_and_day_filters_keep_shares(raw):
    rows = days_between(labels_selected(_daily(raw), ["Solar"]), "2024-01-31", "2024-02-29")
    got = sorted((r["day"], round(r["share_pct"], 6)) for r in rows.collect())
    assert got == [(D(2024, 1, 31), 30.0), (D(2024, 2, 29), 100.0)]


def test_empty_selection_keeps_every_label(raw):
    daily = _daily(raw)
    rows = days_between(labels_selected(daily, []), None, None)
    assert rows.count() == 9


def test_share_series_per_request(spark, raw):
    daily = _daily(raw)
    # Made-up chart requests: a label list with a repeat and a wrong-case
    # label, no choice at all, and a reversed range.
    requests = spark.createDataFrame(
        [(1, ["Solar", "Solar", "wind"], D(2024, 1, 31), D(2024, 2, 29)),
         (2, None, None, None),
         (3, [], D(2024, 3, 1), None),
         (4, ["Wind"], D(2024, 3, 11), D(2024, 1, 1))],
        "request_id bigint, labels array<string>, start_day date, end_day date")
    series = share_series(requests, daily, D(2024, 1, 31), D(2024, 3, 11))
    counts = {r["request_id"]: r["count"]
              for r in series.groupBy("request_id").count().collect()}
    assert counts == {1: 2, 2: 9, 3: 3}
    summary = {r["request_id"]: (r["effective_start"], r["effective_end"], r["rows"])
               for r in request_summary(requests, daily, D(2024, 1, 31),
                                        D(2024, 3, 11)).collect()}
    assert summary[2] == (D(2024, 1, 31), D(2024, 3, 11), 9)
    assert summary[3] == (D(2024, 3, 1), D(2024, 3, 11), 3)
    assert summary[4][2] == 0


def test_monthly_bar_series(raw):
    monthly = monthly_share(stg_energy_data(raw))
    assert monthly_energy_series(monthly).columns == ["month", "type_name",
                                                      "fueltype_monthly_value"]
    solar = label_monthly_share(monthly, "Solar").orderBy(F.col("month")).collect()
    assert [(r["month"], round(r["share_pct"], 6)) for r in solar] == [
        (D(2024, 1, 1), 30.0), (D(2024, 2, 1), 60.0)]


def test_share_year_over_year(spark):
    from gridshare.plans.serving import share_year_over_year
    from tests.golden import golden_raw

    # made-up rows: Solar and Wind in Jan 2023 and Jan 2024, Wind alone in Feb 2024
    rows = [(1, "2023-01-05", "CISO", "SUN", "Solar", "Pacific", 25),
            (2, "2023-01-05", "CISO", "WND", "Wind", "Pacific", 75),
            (3, "2024-01-05", "CISO", "SUN", "Solar", "Pacific", 50),
            (4, "2024-01-05", "CISO", "WND", "Wind", "Pacific", 50),
            (5, "2024-02-05", "CISO", "WND", "Wind", "Pacific", 10)]
    monthly = monthly_share(stg_energy_data(golden_raw(spark, rows)))
    got = {(r["month"], r["type_name"]): (r["share_pct"], r["share_pct_year_before"],
                                         r["change_points"])
           for r in share_year_over_year(monthly).collect()}
    assert got[(D(2024, 1, 1), "Solar")] == (50.0, 25.0, 25.0)
    assert got[(D(2024, 1, 1), "Wind")] == (50.0, 75.0, -25.0)
    assert got[(D(2024, 2, 1), "Wind")] == (100.0, None, None)
    assert got[(D(2023, 1, 1), "Solar")] == (25.0, None, None)
