"""Reports over the hand-made raw table and pages, each against rows worked out
by hand from the comments in ``tests.golden`` and ``tests.test_loads``."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridshare.operators import profiling
from gridshare.operators.dedup import dedup_preferred_zone
from gridshare.operators.filters import requested_facets
from gridshare.operators.paging import newest_first
from gridshare.operators.ranking import share_positions, top_share
from gridshare.plans import checks, feeds, marts, requests
from gridshare.plans.loads import offered_and_written
from gridshare.plans.staging import stg_energy_data
from tests.golden import LOADED, without_ids
from tests.test_loads import landed

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def day(month, number):
    return dt.date(2024, month, number)


def midnight(month, number):
    return dt.datetime(2024, month, number)


def rows(df):
    def plain(value):
        return round(value, 6) if isinstance(value, float) else value
    return {tuple(map(plain, r)) for r in df.collect()}


@pytest.fixture(scope="module")
def staging(raw):
    return stg_energy_data(raw)


def test_late_arrivals(raw):
    assert rows(profiling.late_arrivals(raw)) == {(JAN, 4, 4), (FEB, 5, 5), (MAR, 3, 0)}


def test_duplicate_key_stats(raw):
    assert rows(profiling.duplicate_key_stats(raw)) == {
        (JAN, 4, 3, 2), (FEB, 5, 5, 1), (MAR, 3, 3, 1), (None, 2, 1, 2)}


def test_label_code_conflicts(raw):
    assert rows(profiling.label_code_conflicts(raw)) == {
        ("SUN", "Solar", 4, 1, 2), ("SNB", "Solar", 1, 1, 2), ("WND", "Wind", 2, 1, 1),
        ("BAT", "Battery", 2, 1, 1), ("NG", "Natural Gas", 1, 1, 1),
        ("OIL", "Petroleum", 1, 1, 1), ("NUC", "Nuclear", 1, 1, 1), ("COL", "Coal", 2, 1, 1)}


def test_raw_quality_report(raw):
    found = rows(profiling.null_counts(raw))
    assert len(found) == 4 * 10
    assert {r for r in found if r[3]} == {
        (JAN, "timezone", 4, 1), (JAN, "timezone_description", 4, 1), (FEB, "value", 5, 1),
        (MAR, "value", 3, 1), (None, "period", 2, 2)}


def test_data_freshness(raw):
    assert rows(profiling.data_freshness(raw)) == {
        ("CISO", midnight(3, 10), LOADED, 10), ("ERCO", midnight(1, 31), LOADED, 2),
        ("NYIS", midnight(3, 11), LOADED, 2)}


def test_missing_days(staging):
    assert rows(profiling.missing_day_runs(staging)) == {
        ("CISO", "SUN", day(2, 1), day(2, 28), 28), ("CISO", "BAT", day(2, 2), day(3, 9), 37)}


def test_zero_total_days(staging):
    assert rows(checks.zero_total_days(marts.daily_totals(staging))) == {(day(3, 10), 2)}


def test_top_fuel_per_day(staging):
    assert rows(top_share(marts.daily_share(staging, on_zero="null"), "day")) == {
        (day(1, 31), "Wind", 70.0), (day(2, 1), "Natural Gas", 125.0),
        (day(2, 29), "Solar", 100.0), (None, "Coal", 100.0)}


def test_daily_share_rank(spark):
    mart = marts.daily_share(stg_energy_data(without_ids(spark, {10, 11})))
    assert rows(share_positions(mart, "day")) == {
        (day(1, 31), "Wind", 70.0, 1), (day(1, 31), "Solar", 30.0, 2),
        (day(2, 1), "Petroleum", None, 1), (day(2, 1), "Natural Gas", 125.0, 2),
        (day(2, 1), "Battery", -25.0, 3), (day(2, 29), "Solar", 100.0, 1),
        (day(3, 11), "Nuclear", None, 1), (None, "Coal", 100.0, 1)}


def test_monthly_share_rank(staging):
    assert rows(share_positions(marts.monthly_share(staging), "month")) == {
        (JAN, "Wind", 70.0, 1), (JAN, "Solar", 30.0, 2),
        (FEB, "Petroleum", None, 1), (FEB, "Solar", 60.0, 2), (FEB, "Natural Gas", 50.0, 3),
        (FEB, "Battery", -10.0, 4),
        (MAR, "Battery", None, 1), (MAR, "Nuclear", None, 2), (MAR, "Wind", None, 3),
        (None, "Coal", 100.0, 1)}


def test_newest_page(raw):
    page = newest_first(raw, offset=1, length=3).select("position", "id")
    assert rows(page) == {(1, 10), (2, 11), (3, 8)}


def test_respondent_daily_share(staging):
    found = rows(marts.respondent_daily_share(staging))
    assert len(found) == 11
    assert {r for r in found if r[0] in (day(1, 31), day(3, 10), day(3, 11))} == {
        (day(1, 31), "CISO", "Solar", 100, 100, 100.0),
        (day(1, 31), "ERCO", "Solar", 200, 900, 22.222222),
        (day(1, 31), "ERCO", "Wind", 700, 900, 77.777778),
        (day(3, 10), "CISO", "Battery", -40, 0, None), (day(3, 10), "CISO", "Wind", 40, 0, None),
        (day(3, 11), "NYIS", "Nuclear", None, None, None)}


def test_code_monthly_share(staging):
    assert {r for r in rows(marts.code_monthly_share(staging)) if r[0] in (FEB, None)} == {
        (FEB, "BAT", -50, 500, -10.0), (FEB, "NG", 250, 500, 50.0), (FEB, "OIL", None, 500, None),
        (FEB, "SUN", 200, 500, 40.0), (FEB, "SNB", 100, 500, 20.0), (None, "COL", 5, 5, 100.0)}


def test_dedup_preferred_zone(raw):
    kept = dedup_preferred_zone(raw, "Eastern").select("id")
    assert rows(kept) == {(i,) for i in range(2, 14)}


def test_preferred_zone_daily_share(spark):
    found = rows(marts.preferred_zone_daily_share(without_ids(spark, {10, 11}), "Eastern"))
    assert len(found) == 8
    assert {r for r in found if r[8]} == {
        (day(1, 31), "Solar", 300, 1000, 30.0, 310, 1010, 30.693069, 0.693069),
        (day(1, 31), "Wind", 700, 1000, 70.0, 700, 1010, 69.306931, -0.693069)}


def test_facet_filter(spark, raw):
    codes = spark.createDataFrame(
        [("fueltype", "SUN", True), ("fueltype", "WND", False), ("fueltype", "BAT", True),
         ("respondent", "CISO", True), ("respondent", "ERCO", False), ("respondent", "SUN", True)],
        "facet string, code string, requested boolean")
    assert rows(requested_facets(raw, codes).select("id")) == {(i,) for i in (1, 2, 5, 8, 10)}


def test_backfill_gaps(spark):
    _, runs = landed(spark)
    assert rows(requests.backfill_gaps(runs, without_ids(spark, {8}))) == {
        (10, FEB, day(2, 29))}


def test_slice_record_counts(spark):
    pages, runs = landed(spark)
    assert rows(feeds.slice_record_counts(runs, pages.filter(F.col("page_id") != 2))) == {
        (10, JAN, 1, 2), (10, FEB, 0, 0)}


def test_facet_coverage(spark):
    pages, runs = landed(spark)
    assert rows(feeds.facet_coverage(runs, pages.filter(F.col("page_id") != 4))) == {
        (21, "CISO", "SUN"), (21, "CISO", "WND")}


def test_load_counts(spark, raw):
    pages, runs = landed(spark)
    assert rows(offered_and_written(runs, pages.union(pages), raw)) == {
        (10, "backfill", 2, 3, 3), (20, "incremental", 1, 3, 3), (21, "incremental", 2, 3, 2)}


def test_refetch_plan(spark):
    pages, runs = landed(spark)
    assert rows(requests.refetch_plan(runs, pages)) == set()
    assert rows(requests.refetch_plan(runs, pages.filter(F.col("page_id") <= 2))) == {
        ("CISO", "SUN", MAR, day(3, 2), 2), ("CISO", "WND", FEB, day(3, 2), 31)}
