"""The REST data source against a stand-in service: month slicing, paging
until exhausted, key handling, and the page pipeline on top of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridshare.sources import pages as feed
from gridshare.sources.api import fetch_pages, month_slices
from tests import fake_service

URL = "http://service.invalid/data"  # never contacted; the transport answers
ANSWER = "tests.fake_service:answer"


@pytest.fixture()
def key(monkeypatch):
    monkeypatch.setenv("GRIDSHARE_TEST_KEY", fake_service.SECRET)
    return "GRIDSHARE_TEST_KEY"


def test_month_slices_bounds():
    import datetime as dt
    D = dt.date
    assert month_slices(D(2024, 1, 15), D(2024, 3, 10)) == [
        (D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29)),
        (D(2024, 3, 1), D(2024, 3, 10))]
    assert month_slices(D(2024, 3, 1), D(2024, 1, 10)) == []


def test_pages_through_every_slice(spark, key):
    pages = fetch_pages(spark, URL, "2024-01-15", "2024-03-10", respondents=["CISO", "ERCO"],
                        fueltypes=["SUN", "WND"], page_length=50, run_id=3,
                        api_key_env=key, transport=ANSWER)
    assert pages.rdd.getNumPartitions() == 3
    landed = pages.collect()
    per_slice = {}
    for p in landed:
        per_slice.setdefault(p["slice_start"], []).append(p["page_offset"])
    assert {k: sorted(v) for k, v in per_slice.items()} == {
        "2024-01-01": [0, 50, 100], "2024-02-01": [0, 50, 100], "2024-03-01": [0]}
    assert len({p["page_id"] for p in landed}) == 7
    assert all(fake_service.SECRET not in p["body"] for p in landed)
    records = feed.parse_envelope(pages)
    assert records.count() == 70 * 4
    assert records.select("period", "respondent", "fueltype").distinct().count() == 280
    assert records.filter(F.col("value").isNull()).count() == 0


def test_single_range_and_reversed_range(spark, key):
    one = fetch_pages(spark, URL, "2024-01-15", "2024-03-10", slicing="none",
                      respondents=["CISO"], fueltypes=["SUN"], api_key_env=key,
                      transport=ANSWER)
    assert one.count() == 1
    assert feed.parse_envelope(one).count() == 56
    none = fetch_pages(spark, URL, "2024-03-01", "2024-01-10", api_key_env=key,
                       transport=ANSWER)
    assert none.count() == 0


@pytest.mark.parametrize("transport", ["capped", "untold", "recovering"])
def test_every_record_arrives(spark, transport):
    pages = fetch_pages(spark, URL, "2024-01-01", "2024-01-25", respondents=["CISO"],
                        fueltypes=["SUN"], page_length=20, retry_wait=0,
                        transport=f"tests.fake_service:{transport}")
    assert feed.parse_envelope(pages).select("period").distinct().count() == 25


def test_failed_page_fails_the_job(spark):
    pages = fetch_pages(spark, URL, "2024-01-01", "2024-01-25", respondents=["CISO"],
                        fueltypes=["SUN"], retries=1, retry_wait=0,
                        transport="tests.fake_service:broken_second_page")
    with pytest.raises(Exception, match="offset 10: status 503"):
        pages.collect()


def test_repeated_fetch_replaces_its_pages_and_rows(spark, key, workdir):
    from gridshare.plans.fetch import backfill_from_service, land
    from gridshare.sinks.raw_table import RawTable

    request = dict(respondents=["CISO"], fueltypes=["SUN"], page_length=20, api_key_env=key,
                   transport=ANSWER)
    land(spark, fetch_pages(spark, URL, "2024-01-01", "2024-01-25", run_id=2 ** 40, **request),
         f"{workdir}/landing", 2 ** 40)
    table = RawTable(spark, f"{workdir}/raw")
    for _ in range(2):
        assert backfill_from_service(spark, table, URL, "2024-01-01", "2024-01-25", 2 ** 40,
                                     f"{workdir}/landing", **request) == 25
        assert table.read().select("period").distinct().count() == table.read().count() == 25


def test_rejected_key_fails_without_showing_it(spark, monkeypatch):
    monkeypatch.setenv("GRIDSHARE_TEST_KEY", "made-up-wrong-key")
    pages = fetch_pages(spark, URL, "2024-01-01", "2024-01-31", api_key_env="GRIDSHARE_TEST_KEY",
                        transport=ANSWER, retries=0)
    with pytest.raises(Exception, match="status 403") as info:
        pages.collect()
    assert "made-up-wrong-key" not in str(info.value)


def test_transport_failure_hides_the_key(spark, key):
    pages = fetch_pages(spark, URL, "2024-01-01", "2024-01-31", api_key_env=key,
                        transport="tests.fake_service:failing", retries=0)
    with pytest.raises(Exception) as info:
        pages.collect()
    assert fake_service.SECRET not in str(info.value)
    assert "ConnectionError" in str(info.value)


def test_backfill_then_incremental_from_the_service(spark, key, workdir):
    import datetime as dt

    from gridshare.plans.fetch import (backfill_from_service, incremental_from_service,
                                       trailing_month_range)
    from gridshare.plans.staging import stg_energy_data
    from gridshare.sinks.raw_table import RawTable

    D = dt.date
    assert trailing_month_range("2024-03-31") == (D(2024, 2, 29), D(2024, 3, 31))
    assert trailing_month_range("2024-01-15") == (D(2023, 12, 15), D(2024, 1, 15))
    table = RawTable(spark, f"{workdir}/raw").ensure()
    request = dict(respondents=["CISO"], fueltypes=["SUN", "WND"], api_key_env=key,
                   transport=ANSWER, page_length=20)
    landing = f"{workdir}/landing"
    appended = backfill_from_service(spark, table, URL, "2024-01-10", "2024-02-29", 1,
                                     landing, **request)
    assert appended == (31 + 29) * 2
    written = incremental_from_service(spark, table, URL, "2024-03-05", 2, landing, **request)
    # trailing month 2024-02-05 .. 2024-03-05: only the five March days are new
    assert written == 5 * 2
    assert stg_energy_data(table.read()).count() == (31 + 29 + 5) * 2


def test_key_not_in_query_plans(spark, key):
    pages = fetch_pages(spark, URL, "2024-01-01", "2024-01-31", api_key_env=key,
                        transport=ANSWER)
    qe = pages._jdf.queryExecution()
    assert fake_service.SECRET not in qe.toString()
    assert fake_service.SECRET not in qe.executedPlan().toString()
