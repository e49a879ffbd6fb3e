"""Properties that hold on any input: unique staging keys, shares adding up
to 100, monthly values equal to summed daily values, and results that do not
depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridshare.plans.checks import monthly_daily_reconciliation, share_sums
from gridshare.plans.marts import daily_share, monthly_share
from gridshare.plans.staging import stg_energy_data
from gridshare.schemas import KEY_COLUMNS
from gridshare.sources.tables import read_raw

FOLDERS = ["small_dir", "odd_dir"]


def staged(spark, request, folder):
    return stg_energy_data(read_raw(spark, request.getfixturevalue(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_staging_keys_unique(spark, request, folder):
    raw = read_raw(spark, request.getfixturevalue(folder))
    stg = stg_energy_data(raw)
    keys = raw.select(*KEY_COLUMNS).distinct().count()
    assert stg.count() == keys
    by_key = stg.groupBy("date_time", "respondent", "fueltype").count()
    assert by_key.filter(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_non_null_shares_add_up_to_100(spark, request, folder):
    daily = daily_share(staged(spark, request, folder), on_zero="null")
    sums = share_sums(daily).join(daily.groupBy("day").agg(F.max("daily_total").alias("t")),
                                  "day")
    for r in sums.filter(F.col("t").isNotNull() & (F.col("t") != 0)).collect():
        assert abs(r["share_sum"] - 100.0) < 1e-6, r


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_values_equal_summed_daily_values(spark, request, folder):
    stg = staged(spark, request, folder)
    rec = monthly_daily_reconciliation(monthly_share(stg), daily_share(stg, on_zero="null"))
    assert rec.filter(~F.col("equal")).count() == 0


def test_marts_do_not_depend_on_partitioning(spark, small_dir):
    def run():
        stg = stg_energy_data(read_raw(spark, small_dir))
        return (sorted(daily_share(stg, on_zero="null").collect(), key=str),
                sorted(monthly_share(stg).collect(), key=str))
    baseline = run()
    for n in ("1", "3", "31"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            assert run() == baseline
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
