"""Approximate profiles stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridshare.operators.profiling import approx_distinct_keys, approx_value_quantiles
from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_distinct_keys_within_five_percent(spark, request, folder):
    raw = read_raw(spark, request.getfixturevalue(folder))
    exact = {r["month"]: r["n"] for r in
             raw.groupBy(F.trunc(F.col("period").cast("date"), "month").alias("month"))
                .agg(F.count_distinct(F.struct("period", "respondent", "fueltype")).alias("n"))
                .collect()}
    approx = {r["month"]: r["approx_keys"] for r in approx_distinct_keys(raw).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_are_actual_values_near_the_rank(spark, request, folder):
    staged = stg_energy_data(read_raw(spark, request.getfixturevalue(folder)))
    values = {}
    for r in staged.filter(F.col("amt_energy").isNotNull()) \
                   .select("type_name", "amt_energy").collect():
        values.setdefault(r[0], []).append(r[1])
    got = approx_value_quantiles(staged).collect()
    assert {r["type_name"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["type_name"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            slack = 0.01 * n + 1
            assert lo - slack <= q * n <= hi + slack, (r["type_name"], q, v)

