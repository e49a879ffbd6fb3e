"""Marts under fixed names: rebuilt in place, served without the raw table, and
kept current by the scheduled cycle and the continuous load."""

from __future__ import annotations

import os

from gridshare.__main__ import main
from gridshare.plans import marts, serving
from gridshare.plans.cycle import refresh_cycle, served_shares
from gridshare.sinks.raw_table import RawTable
from gridshare.sinks.warehouse import Warehouse
from tests.golden import without_ids
from tests.test_loads import landed


def test_serving_reads_the_one_stored_copy(spark, small_dir, workdir):
    warehouse = f"{workdir}/warehouse"
    for _ in range(2):
        marts.run_daily_share(spark, small_dir, warehouse)
    built = marts.run_monthly_share(spark, small_dir, warehouse).count()
    assert sorted(os.listdir(warehouse)) == ["daily_share", "monthly_share"]
    series = serving.run_monthly_energy_series(spark, small_dir, warehouse)
    assert series.count() == built
    for job in (serving.run_date_bounds, serving.run_daily_share_series,
                serving.run_request_summary, serving.run_fuel_monthly_share):
        served = job(spark, small_dir, warehouse=warehouse)
        assert "raw_generation" not in served._jdf.queryExecution().toString()
    assert serving.run_date_bounds(spark, small_dir, warehouse).collect() == \
        serving.run_date_bounds(spark, small_dir).collect()


def test_second_cycle_changes_nothing(spark, workdir):
    pages, runs = landed(spark)
    table = RawTable(spark, f"{workdir}/raw", seed=without_ids(spark, {10, 11}))
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    assert refresh_cycle(table, warehouse, pages, runs) == 5
    first = sorted(map(str, served_shares(warehouse).collect()))
    assert refresh_cycle(table, warehouse, pages, runs) == 0
    assert sorted(map(str, served_shares(warehouse).collect())) == first


def test_ingest_command(spark, workdir):
    pages, runs = landed(spark)
    runs.write.parquet(f"{workdir}/data/load_runs.parquet")
    pages.write.parquet(f"{workdir}/landing")
    main(["ingest", f"{workdir}/data", "--landing", f"{workdir}/landing", "--table",
          f"{workdir}/raw", "--warehouse", f"{workdir}/warehouse", "--once", "--no-stop"])
    assert RawTable(spark, f"{workdir}/raw").read().count() == 6
    assert Warehouse(spark, f"{workdir}/warehouse").read("monthly_share").count() > 0
