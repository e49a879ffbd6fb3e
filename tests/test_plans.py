"""Plan shape: no Python evaluation, no single-partition window, pruned
columns and filters that reach the Parquet scan."""

from __future__ import annotations

from gridshare.operators.filters import days_between, period_between
from gridshare.plans.marts import daily_share, monthly_share
from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark, small_dir):
    stg = stg_energy_data(read_raw(spark, small_dir))
    for df in (stg, daily_share(stg), monthly_share(stg)):
        text = plan(df)
        assert "Python" not in text
        assert "SinglePartition" not in text


def test_daily_mart_reads_only_needed_columns(spark, small_dir):
    text = plan(daily_share(stg_energy_data(read_raw(spark, small_dir))))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("respondent_name", "value_units", "timezone_description", "inserted_at"):
        assert unused not in schema, schema


def test_period_filter_reaches_the_scan(spark, small_dir):
    text = plan(period_between(read_raw(spark, small_dir), "2024-01-01", "2024-03-31"))
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(period" in pushed and "LessThan(period" in pushed


def test_day_filter_reaches_the_scan_through_the_windows(spark, small_dir):
    daily = daily_share(stg_energy_data(read_raw(spark, small_dir)))
    text = plan(days_between(daily, "2024-01-01", "2024-01-31"))
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(period" in pushed and "LessThan(period" in pushed


def test_period_filter_prunes_stored_month_partitions(spark, raw, workdir):
    from gridshare.sinks.raw_table import RawTable

    table = RawTable(spark, f"{workdir}/raw").ensure()
    table.append(raw)
    kept = period_between(table.read_all(), "2024-02-01", "2024-02-29")
    text = plan(kept)
    assert "period_month" in partition_filters(text)
    assert sorted(r["id"] for r in kept.collect()) == [5, 6, 7, 8, 9]


def test_looking_for_the_earliest_arrivals_skips_other_loads(spark, raw, workdir):
    from gridshare.sinks.raw_table import RawTable

    table = RawTable(spark, f"{workdir}/raw").ensure()
    table.append(raw)
    text = plan(table.read())
    assert "IsNotNull(continuous)" in text
    assert table.read().count() == raw.count()


def partition_filters(text: str) -> str:
    start = text.index("PartitionFilters: [") + len("PartitionFilters: [")
    return text[start:text.index("]", start)]


def test_lookups_and_refresh_prune_stored_months(spark, raw, workdir):
    import datetime as dt

    from pyspark.sql import functions as F

    from gridshare.plans.rebuild import Warehouse, full_rebuild, refresh_months
    from gridshare.sinks.raw_table import RawTable

    table = RawTable(spark, f"{workdir}/raw").ensure()
    table.append(raw.filter(~F.col("id").isin(10, 11)))
    months = [dt.date(2024, 2, 1), None]
    for df in (table.loaded_records(months), table.arrivals(months), table.keys_in_months(months),
               table.read_all(months)):
        folders = {f.split("period_month=")[1].split("/")[0] for f in df.inputFiles()}
        assert folders == {"2024-02-01", "__HIVE_DEFAULT_PARTITION__"}
    warehouse = Warehouse(spark, f"{workdir}/wh")
    full_rebuild(warehouse, table.read())
    refresh_months(warehouse, table.read_all(), months)
    assert warehouse.read("stg_energy_data").count() == 10
