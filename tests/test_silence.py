"""Alerts for series that stop sending, as pages land in any order."""

from __future__ import annotations

import datetime as dt
import json

from gridshare.schemas import FEED_PAGE_SCHEMA
from gridshare.streaming.silence import SilenceWatch, run_until_caught_up, start_watch


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def page(spark, n, fuels, status=200):
    """A made-up page fetched on day ``n`` with one record per fuel."""
    body = json.dumps({"response": {"data": [{"respondent": "CISO", "fueltype": f}
                                             for f in fuels]}})
    return spark.createDataFrame([(n, 1, "", "", 0, day(n), status, body)], FEED_PAGE_SCHEMA)


def codes(spark):
    return spark.createDataFrame(
        [("respondent", "CISO", True), ("respondent", "ERCO", False), ("fueltype", "SUN", True),
         ("fueltype", "WND", True), ("fueltype", "OTH", False)],
        "facet string, code string, requested boolean")


def found(watch):
    return sorted((r["fueltype"], (r["silent_since"] - day(0)).days,
                   r["resumed_at"] and (r["resumed_at"] - day(0)).days)
                  for r in watch.alerts().collect())


def test_alerts_stand_while_silent_and_are_corrected(spark, workdir):
    watch = SilenceWatch(spark, workdir, codes(spark))
    watch(page(spark, 0, []), 0)
    assert found(watch) == []
    watch(page(spark, 7, ["SUN"]), 1)
    assert found(watch) == []  # exactly the limit is not too long
    watch(page(spark, 8, [], status=500), 2)
    assert found(watch) == [("WND", 0, None)]
    watch(page(spark, 20, ["SUN", "OTH"]), 3)
    assert found(watch) == [("SUN", 7, 20), ("WND", 0, None)]
    watch(page(spark, 13, ["SUN", "WND"]), 4)  # lands late
    assert found(watch) == [("WND", 0, 13)]
    watch(page(spark, 13, ["SUN", "WND"]), 4)  # is replayed
    assert found(watch) == [("WND", 0, 13)]


def test_a_restart_continues(spark, workdir):
    landing = f"{workdir}/landing"
    for i, pages in enumerate([page(spark, 0, ["SUN", "WND"]), page(spark, 30, ["SUN"])]):
        pages.write.parquet(f"{landing}/{i}")
        watch = SilenceWatch(spark, f"{workdir}/watch", codes(spark))
        run_until_caught_up(start_watch(spark, landing, watch, f"{workdir}/checkpoint",
                                        available_now=True, file_glob="*.parquet"))
    assert found(watch) == [("SUN", 0, 30), ("WND", 0, None)]
