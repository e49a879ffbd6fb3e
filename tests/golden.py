"""A hand-made raw table covering the edge cases of staging and the marts.

All rows are made up for the tests.  Each row's comment names the case it
covers; the expected staging ids, local times and mart rows in the tests were
derived by hand from these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridshare.schemas import RAW_SCHEMA


def _day(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


LOADED = dt.datetime(2024, 4, 1, 12, 0)

# (id, period, respondent, fueltype, type_name, timezone_description, value)
GOLDEN_ROWS = [
    (1, "2024-01-31", "CISO", "SUN", "Solar", "Pacific", 100),       # first arrival
    (2, "2024-01-31", "CISO", "SUN", "Solar", "Eastern", 110),       # same key, other zone
    (3, "2024-01-31", "ERCO", "SUN", "Solar", "US Central", 200),    # space in the zone
    (4, "2024-01-31", "ERCO", "WND", "Wind", None, 700),             # NULL id part
    (5, "2024-02-01", "CISO", "BAT", "Battery", "Pacific", -50),     # negative value
    (6, "2024-02-01", "CISO", "NG", "Natural Gas", "Pacific", 250),  # share above 100
    (7, "2024-02-01", "NYIS", "OIL", "Petroleum", "Eastern", None),  # all-NULL group
    (8, "2024-02-29", "CISO", "SUN", "Solar", "Pacific", 200),       # leap day
    (9, "2024-02-29", "CISO", "SNB", "Solar", "Pacific", 100),       # two codes, one label
    (10, "2024-03-10", "CISO", "BAT", "Battery", "Pacific", -40),    # zero total
    (11, "2024-03-10", "CISO", "WND", "Wind", "Pacific", 40),        # zero total
    (12, "2024-03-11", "NYIS", "NUC", "Nuclear", "Eastern", None),   # NULL total, daylight time
    (13, None, "CISO", "COL", "Coal", "Pacific", 5),                 # NULL key part
    (14, None, "CISO", "COL", "Coal", "Pacific", 6),                 # NULL keys dedup together
]


def golden_tuples(rows=GOLDEN_ROWS, loaded: dt.datetime = LOADED) -> list[tuple]:
    out = []
    for rid, period, resp, fuel, label, zone, value in rows:
        out.append((rid, _day(period), resp, f"Operator {resp}", fuel, label,
                    (zone or "").split(" ")[-1] or None, zone, value, "megawatthours", loaded))
    return out


def golden_raw(spark: SparkSession, rows=GOLDEN_ROWS) -> DataFrame:
    return spark.createDataFrame(golden_tuples(rows), RAW_SCHEMA)


def without_ids(spark: SparkSession, ids: set[int]) -> DataFrame:
    return golden_raw(spark, [r for r in GOLDEN_ROWS if r[0] not in ids])
