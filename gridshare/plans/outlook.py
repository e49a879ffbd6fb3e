"""Where the fuel shares are heading: next month's forecast, and the days on which a
share shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.plans.marts import daily_share, monthly_share
from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw

TESTED = 12         # past months that are forecast too, to show the error
FADING = 0.98       # weight of a month against the one after it
SEASON = 1.0        # how fast the weight falls with the distance in the year
LEAST_DAYS = 365    # between two shifts, so that no season passes for one


def share_forecast(mart: DataFrame) -> DataFrame:
    """Per label the share expected next month and in each of the last twelve.

    A forecast is the average share of all earlier months; those at the same time of
    the year and recent ones weigh more.  Labels without an earlier share have none."""
    known = mart.filter("month is not null and type_name is not null")
    newest = known.agg(F.max("month").alias("newest"))
    ahead = F.explode(F.sequence(F.lit(1 - TESTED), F.lit(1)))
    months = newest.select(ahead.alias("ahead"), "newest").select(
        F.add_months("newest", F.col("ahead")).alias("forecast_month"))
    # Thirteen months at most, so every row may meet them all.
    pairs = known.filter("share_pct is not null").join(
        F.broadcast(months), F.col("month") < F.col("forecast_month"))
    age = F.months_between("forecast_month", "month")
    apart = F.least(age % 12, 12 - age % 12)
    weight = F.pow(F.lit(FADING), age) * F.exp(-SEASON * apart)
    forecast = (pairs.withColumn("w", weight).groupBy("type_name", "forecast_month")
                .agg((F.sum(F.col("w") * F.col("share_pct")) / F.sum("w")).alias("forecast_pct")))
    actual = known.select(F.col("type_name").alias("label"), "month",
                          F.col("share_pct").alias("actual_pct"))
    same = (F.col("type_name") == F.col("label")) & (F.col("forecast_month") == F.col("month"))
    return forecast.join(actual, same, "left").select(
        "type_name", F.col("forecast_month").alias("month"), "forecast_pct", "actual_pct")


def best_starts(values: np.ndarray, days: np.ndarray, penalty: float) -> list[int]:
    """First positions of the segments with the least squared deviation and penalty.

    Segments start LEAST_DAYS or more apart, and later ones as long before the last
    day.  Of equal totals (within 1e-12) the fewest segments win, then the earliest
    starts."""
    n = len(values)
    sums = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values ** 2)))

    def cost(first: np.ndarray, end: int) -> np.ndarray:
        total = sums[end] - sums[first]
        return np.maximum(squares[end] - squares[first] - total ** 2 / (end - first), 0)

    later = np.flatnonzero((days - days[0] >= LEAST_DAYS) & (days[-1] - days >= LEAST_DAYS))
    starts = np.concatenate(([0], later))
    # The least total of all days before each start, and the segments that give it.
    least, chosen = np.zeros(len(starts)), [()] * len(starts)
    for i, end in enumerate([*later, n], start=1):
        reach = i if end == n else np.searchsorted(days[starts], days[end] - LEAST_DAYS, "right")
        totals = least[:reach] + cost(starts[:reach], end) + penalty
        tied = np.flatnonzero(totals <= totals.min() + 1e-12)
        best = min(((*chosen[k], int(starts[k])) for k in tied), key=lambda p: (len(p), p))
        if end == n:
            return list(best)
        least[i], chosen[i] = totals.min(), best
    return [0]


def _segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day", ignore_index=True)
    adjusted, n = rows["adjusted"].to_numpy(), len(rows)
    days = pd.to_datetime(rows["day"]).to_numpy().astype("datetime64[D]").astype(int)
    noise = float(np.mean(np.diff(adjusted) ** 2)) if n > 1 else 0.0
    starts = best_starts(adjusted, days, np.log(n) * noise)
    parts = list(zip(starts, [*starts[1:], n]))
    means = [adjusted[a:b].mean() for a, b in parts]
    return pd.DataFrame({
        "type_name": rows["type_name"][0],
        "segment_start": [rows["day"][a] for a, _ in parts],
        "segment_end": [rows["day"][b - 1] for _, b in parts],
        "days": [b - a for a, b in parts],
        "mean_share_pct": [rows["share_pct"][a:b].mean() for a, b in parts],
        "change": [None, *np.diff(means)]})


def share_change_points(mart: DataFrame) -> DataFrame:
    """Per label the stretches of time with a steady share, apart from the seasons.

    From each share the label's mean of that calendar month is taken off; the days
    are then cut where that lowers the squared deviations by more than a cut costs.
    A group is one label with at most one row per calendar day."""
    season = Window.partitionBy("type_name", F.month("day"))
    rows = mart.dropna(subset=["day", "type_name", "share_pct"]).select(
        "type_name", "day", "share_pct",
        (F.col("share_pct") - F.avg("share_pct").over(season)).alias("adjusted"))
    return rows.groupBy("type_name").applyInPandas(
        _segments, "type_name string, segment_start date, segment_end date, days bigint, "
                   "mean_share_pct double, change double")


def run_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_forecast(monthly_share(stg_energy_data(read_raw(spark, data_dir))))


def run_share_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = stg_energy_data(read_raw(spark, data_dir))
    return share_change_points(daily_share(staging, on_zero="null"))
