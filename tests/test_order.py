"""Served tables come back in their serving order."""

from __future__ import annotations

from gridshare.jobs import JOBS


def _share_key(bucket_index, share_index, label_index):
    def key(r):
        bucket, share, label = r[bucket_index], r[share_index], r[label_index]
        return (bucket is None, bucket or 0, share is not None, -(share or 0.0),
                label is None, label or "")
    return key


def test_daily_mart_order(spark, small_dir):
    rows = JOBS["daily_share"](spark, small_dir).collect()
    assert rows == sorted(rows, key=_share_key(0, 4, 1))


def test_monthly_mart_order(spark, small_dir):
    rows = JOBS["monthly_share"](spark, small_dir).collect()
    assert rows == sorted(rows, key=_share_key(0, 4, 1))


def test_series_ordered_by_day_within_request(spark, small_dir):
    rows = JOBS["daily_share_series"](spark, small_dir).collect()
    keys = [(r["request_id"], r["day"]) for r in rows]
    assert keys == sorted(keys)


def test_monthly_bar_series_chronological(spark, small_dir):
    for name in ("monthly_energy_series", "fuel_monthly_share"):
        months = [r["month"] for r in JOBS[name](spark, small_dir).collect()]
        assert months == sorted(months, key=lambda m: (m is None, m))


def test_fuel_options_code_point_order(spark, small_dir):
    rows = JOBS["fuel_options"](spark, small_dir).orderBy("position").collect()
    labels = [r["type_name"] for r in rows]
    assert labels == sorted(labels)
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
