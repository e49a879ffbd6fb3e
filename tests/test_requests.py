"""Request ranges: trailing month of incremental runs and backfill slices."""

from __future__ import annotations

import datetime as dt

from gridshare.plans.requests import month_slices, trailing_months

D = dt.date
RUNS = ("run_id bigint, kind string, started_at timestamp_ntz, as_of date, "
        "backfill_start date, respondents array<string>, fueltypes array<string>, "
        "page_length int, status string")


def runs(spark, rows):
    t = dt.datetime(2024, 4, 1)
    return spark.createDataFrame(
        [(rid, kind, t, as_of, start, ["CISO"], ["SUN"], 5000, "success")
         for rid, kind, as_of, start in rows], RUNS)


def test_trailing_month_clamps_to_month_end(spark):
    df = runs(spark, [(1, "incremental", D(2024, 3, 31), None),
                      (2, "incremental", D(2024, 1, 15), None),
                      (3, "backfill", D(2024, 1, 15), D(2023, 1, 1))])
    got = {r["run_id"]: (r["range_start"], r["range_end"], r["start_text"])
           for r in trailing_months(df).collect()}
    assert got == {1: (D(2024, 2, 29), D(2024, 3, 31), "2024-02-29"),
                   2: (D(2023, 12, 15), D(2024, 1, 15), "2023-12-15")}


def test_month_slices(spark):
    df = runs(spark, [(1, "backfill", D(2024, 3, 10), D(2024, 1, 15)),
                      (2, "backfill", D(2024, 1, 10), D(2024, 3, 1)),
                      (3, "incremental", D(2024, 3, 10), None)])
    got = [(r["run_id"], r["slice_start"], r["slice_end"], r["label"])
           for r in month_slices(df).orderBy("run_id", "slice_start").collect()]
    assert got == [(1, D(2024, 1, 1), D(2024, 1, 31), "2024-01"),
                   (1, D(2024, 2, 1), D(2024, 2, 29), "2024-02"),
                   (1, D(2024, 3, 1), D(2024, 3, 10), "2024-03")]


def test_stalled_series(spark):
    from gridshare.plans.requests import stalled_series
    from tests.golden import golden_raw

    t = dt.datetime(2024, 4, 1)
    # made-up runs: the newest successful run asks for CISO and NYIS, SUN and NUC;
    # a later failed run is ignored
    df = spark.createDataFrame(
        [(1, "incremental", t, D(2024, 2, 1), None, ["ERCO"], ["WND"], 5000, "success"),
         (2, "incremental", t, D(2024, 3, 12), None, ["CISO", "NYIS", "CISO"], ["SUN", "NUC"],
          5000, "success"),
         (3, "incremental", t, D(2024, 3, 20), None, ["ERCO"], ["SUN"], 5000, "failed")], RUNS)
    got = {(r["respondent"], r["fueltype"]): (r["run_id"], r["latest_day"], r["lag_days"],
                                             r["stalled"])
           for r in stalled_series(df, golden_raw(spark)).collect()}
    assert got == {("CISO", "SUN"): (2, D(2024, 2, 29), 12, True),
                   ("CISO", "NUC"): (2, None, None, True),
                   ("NYIS", "SUN"): (2, None, None, True),
                   ("NYIS", "NUC"): (2, D(2024, 3, 11), 1, False)}
