"""Share forecasts and lasting shifts against plain versions."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridshare.plans import outlook
from gridshare.plans.marts import monthly_share
from gridshare.plans.outlook import best_starts, share_change_points, share_forecast
from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw


def test_forecasts_beat_repeating_the_last_share(spark, medium_dir):
    mart = monthly_share(stg_energy_data(read_raw(spark, medium_dir))).checkpoint()
    rows = share_forecast(mart).collect()
    shares = {}
    for r in mart.dropna().orderBy("month").collect():
        shares.setdefault(r["type_name"], []).append((r["month"], r["share_pct"]))
    newest = mart.agg(F.max("month")).first()[0]
    assert {r["month"] for r in rows} >= {newest} and len({r["month"] for r in rows}) == 13
    errors = []
    for r in rows:
        earlier = [s for m, s in shares[r["type_name"]] if m < r["month"]]
        assert earlier and r["forecast_pct"] is not None
        if r["actual_pct"] is not None:
            errors.append((abs(r["forecast_pct"] - r["actual_pct"]),
                           abs(earlier[-1] - r["actual_pct"])))
    mine, repeated = np.mean(errors, axis=0)
    assert mine <= 0.9 * repeated


def test_later_months_leave_a_forecast_alone(spark):
    def mart(last):
        rows = [(dt.date(2022 + i // 12, i % 12 + 1, 1), "Wind", 10.0 + i % 12) for i in range(29)]
        return spark.createDataFrame([*rows, (dt.date(2024, 6, 1), "Wind", last)],
                                     "month date, type_name string, share_pct double")
    found = [{r["month"]: r["forecast_pct"] for r in share_forecast(mart(x)).collect()}
             for x in (5.0, 90.0)]
    assert found[0][dt.date(2024, 6, 1)] == found[1][dt.date(2024, 6, 1)]
    assert found[0][dt.date(2024, 7, 1)] != found[1][dt.date(2024, 7, 1)]


def plain_starts(values, days, penalty, apart):
    """The best of all ways to cut."""
    ways = []
    for count in range(4):
        for cuts in combinations(range(1, len(values)), count):
            starts = [0, *cuts]
            if all(days[b] - days[a] >= apart for a, b in zip(starts, cuts)) and all(
                    days[-1] - days[c] >= apart for c in cuts):
                parts = np.split(values, cuts)
                total = sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)
                ways.append((round(total, 9), len(starts), starts))
    return min(ways)[2]


def test_segments_are_the_best_of_all(monkeypatch):
    monkeypatch.setattr(outlook, "LEAST_DAYS", 5)
    rng = np.random.default_rng(7)
    for trial in range(40):
        n = int(rng.integers(1, 19))
        days = np.cumsum(rng.integers(1, 4, n))
        values = rng.normal(size=n) + 4 * (np.arange(n) > n / 2) * (trial % 2)
        if trial % 5 == 0:
            values[:] = 1.0  # all cuts tie
        penalty = float(rng.uniform(0, 3))
        assert best_starts(values, days, penalty) == plain_starts(values, days, penalty, 5)


def test_a_lasting_shift_is_found_apart_from_the_seasons(spark):
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(1461):
        day = start + dt.timedelta(days=i)
        share = 20 + 5 * (day.month in (6, 7, 8)) + (8 if i >= 731 else 0) + (i % 3) * .1
        rows.append((day, "Wind", float(share)))
    rows += [(start, "Coal", 5.0), (None, "Coal", 5.0), (start, None, 5.0), (start, "Gas", None)]
    mart = spark.createDataFrame(rows, "day date, type_name string, share_pct double")
    found = share_change_points(mart).orderBy("type_name", "segment_start").collect()
    assert [(r["type_name"], r["days"]) for r in found] == [("Coal", 1), ("Wind", 731), ("Wind", 730)]
    assert found[0]["change"] is None and found[1]["change"] is None
    assert found[2]["segment_start"] == start + dt.timedelta(days=731)
    assert found[2]["change"] == pytest.approx(8, abs=.5)
