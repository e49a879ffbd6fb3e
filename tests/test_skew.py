"""Results stay exact when one logical key holds a third of all rows.

The rows are made up: one hot key repeated with changing values and zones,
ordinary keys, NULL key parts and exact copies.  Each result is compared with
a brute-force computation in plain Python.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridshare.operators import dedup
from gridshare.operators.dedup import dedup_first
from gridshare.operators.profiling import value_revisions, zone_conflicts
from gridshare.plans.loads import key_anti_join
from gridshare.plans.marts import daily_share
from gridshare.plans.reconcile import value_history
from gridshare.plans.staging import stg_energy_data
from gridshare.schemas import RAW_SCHEMA

N = 3000


def made_up_rows():
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    loaded = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(N):
        if i % 3 == 0:  # the hot key: a third of all rows
            key = (base, "TQEX", "NG")
            zone = rng.choice(["Central", "Eastern"])
        else:
            key = (base + dt.timedelta(days=rng.randrange(40)),
                   rng.choice(["KVRA", "LMSO", None]), rng.choice(["SUN", "WND", "NG", None]))
            if rng.random() < 0.02:
                key = (None,) + key[1:]
            zone = rng.choice(["Central", "Pacific", None])
        label = {"NG": "Natural Gas", "SUN": "Solar", "WND": "Wind"}.get(key[2])
        value = rng.choice([None, rng.randrange(-50, 500)])
        rows.append((i + 1, key[0], key[1], "Op", key[2], label, zone, zone, value, "MWh", loaded))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = made_up_rows()
    return rows, spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)


def by_key(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1], r[2], r[4])].append(r)
    return groups


def test_dedup_keeps_lowest_id(skewed):
    rows, df = skewed
    expected = sorted(min(g, key=lambda r: r[0]) for g in by_key(rows).values())
    got = sorted(tuple(r) for r in dedup_first(df).collect())
    assert got == expected


def test_daily_share_matches_brute_force(skewed):
    rows, df = skewed
    survivors = [min(g, key=lambda r: r[0]) for g in by_key(rows).values()]
    values = defaultdict(list)
    for r in survivors:
        values[(r[1].date() if r[1] else None, r[5])].append(r[8])
    sums = {k: (sum(x for x in v if x is not None) if any(x is not None for x in v) else None)
            for k, v in values.items()}
    totals = defaultdict(list)
    for (day, _), v in sums.items():
        totals[day].append(v)
    day_total = {d: (sum(x for x in v if x is not None) if any(x is not None for x in v)
                     else None) for d, v in totals.items()}
    got = {(r["day"], r["type_name"]): (r["fueltype_daily_value"], r["daily_total"],
                                        r["share_pct"])
           for r in daily_share(stg_energy_data(df), on_zero="null").collect()}
    assert set(got) == set(sums)
    for k, v in sums.items():
        t = day_total[k[0]]
        share = None if v is None or t in (None, 0) else v / t * 100.0
        g = got[k]
        assert g[0] == v and g[1] == t
        assert (g[2] is None and share is None) or abs(g[2] - share) < 1e-9


def test_per_key_reports(skewed):
    rows, df = skewed
    groups = by_key(rows)
    revisions = {k: len({r[8] for r in g if r[8] is not None}) for k, g in groups.items()}
    got = {(r["period"], r["respondent"], r["fueltype"]): r["versions"]
           for r in value_revisions(df).collect()}
    assert got == {k: v for k, v in revisions.items() if v >= 2}
    zones = {k: len({r[7] for r in g if r[7] is not None}) for k, g in groups.items()}
    got = {(r["period"], r["respondent"], r["fueltype"]): (r["zones"], r["rows"])
           for r in zone_conflicts(df).collect()}
    assert got == {k: (v, len(groups[k])) for k, v in zones.items() if v >= 2}


def test_anti_join_against_a_hot_stored_key(skewed, spark):
    rows, df = skewed
    stored = df.filter("id % 2 = 0")
    batch = df.filter("id % 2 = 1")
    stored_keys = {(r[1], r[2], r[4]) for r in rows if r[0] % 2 == 0
                   and None not in (r[1], r[2], r[4])}
    expected = sorted(r for r in rows if r[0] % 2 == 1
                      and (None in (r[1], r[2], r[4]) or (r[1], r[2], r[4]) not in stored_keys))
    assert sorted(tuple(r) for r in key_anti_join(batch, stored).collect()) == expected


def test_zone_duplicate_share_matches_brute_force(skewed):
    from gridshare.operators.profiling import zone_duplicate_share

    rows, df = skewed
    per_group = defaultdict(lambda: [0, 0])
    for (period, respondent, _), g in by_key(rows).items():
        month = period.date().replace(day=1) if period else None
        zones = {r[7] for r in g if r[7] is not None}
        per_group[(month, respondent)][0] += 1
        per_group[(month, respondent)][1] += len(zones) >= 2
    got = {(r["month"], r["respondent"]): [r["keys"], r["multi_zone_keys"]]
           for r in zone_duplicate_share(df).collect()}
    assert got == {k: v for k, v in per_group.items()}


def test_only_common_keys_are_shuffled_twice(skewed, monkeypatch):
    rows, df = skewed

    def shuffles(kept):
        return kept._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")

    usual = shuffles(dedup_first(df)) - shuffles(df)
    monkeypatch.setattr(dedup, "TASK_ROWS", N)  # the hot key has a third of these
    assert (usual, shuffles(dedup_first(df)) - shuffles(df)) == (1, 2)
    expected = sorted(min(g, key=lambda r: r[0]) for g in by_key(rows).values())
    assert sorted(tuple(r) for r in dedup_first(df).collect()) == expected


def test_value_history_gathers_each_figure_once(skewed, spark, monkeypatch):
    df = skewed[1].withColumn("inserted_at", F.col("inserted_at") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.col("id") % 50).cast("int")))
    landed = spark.createDataFrame([], "period timestamp_ntz, respondent string, fueltype string, "
                                   "timezone string, value int, fetched_at timestamp_ntz, "
                                   "page_id bigint, position int")
    usual = value_history(df, landed)
    plan = usual._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    found = sorted(tuple(r) for r in usual.collect())
    monkeypatch.setattr(dedup, "TASK_ROWS", N)  # the hot figures are spread first
    assert sorted(map(tuple, value_history(df, landed).collect())) == found and found


def test_rows_are_dealt_out_before_the_first_sort(skewed, spark, tmp_path):
    """One task may read a whole file, but must not sort all of it."""
    skewed[1].coalesce(1).write.parquet(f"{tmp_path}/raw")
    plan = dedup_first(spark.read.parquet(f"{tmp_path}/raw"))._jdf.queryExecution() \
        .sparkPlan().toString()
    scan_side = plan[plan.rindex("WindowGroupLimit"):]
    assert "Exchange" in scan_side or "Repartition" in scan_side


def test_more_rows_give_more_tasks(skewed, monkeypatch):
    """Each task sorts its rows, so their number must not grow with the table."""
    rows, df = skewed
    expected = sorted(tuple(r) for r in dedup_first(df).collect())
    monkeypatch.setattr(dedup, "TASK_ROWS", 100)
    many = dedup_first(df)
    assert many.rdd.getNumPartitions() == N // 100
    assert sorted(tuple(r) for r in many.collect()) == expected


def test_tasks_are_not_merged_beyond_their_rows(skewed, spark, monkeypatch):
    """Rows that compress well must not end up in a few tasks."""
    monkeypatch.setattr(dedup, "TASK_ROWS", 100)
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        tasks = dedup_first(skewed[1]).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert tasks == max(N // 100, spark.sparkContext.defaultParallelism)
