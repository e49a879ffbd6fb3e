"""Daily series of one operator and fuel code: unusual values and estimates for
missing days.

Both reports look only along a series, with windows over at most one row per
calendar day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.plans.staging import stg_energy_data
from gridshare.sources.tables import read_raw

SERIES = ["respondent", "fueltype"]
WEEKS = 52          # how far back a day is compared with its own weekday
LEAST = 5           # values needed to judge a day
SPREADS = 5         # accepted distance from the usual value, in spreads


def daily_series(staging: DataFrame) -> DataFrame:
    """(respondent, fueltype, day, value): a day's energy, NULL if none is known."""
    return (staging.dropna(subset=["date_time", *SERIES])
            .groupBy(*SERIES, F.col("date_time").cast("date").alias("day"))
            .agg(F.sum("amt_energy").alias("value")))


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def median(values: Column) -> Column:
    """Median of an array without NULLs; of an even count the mean of the middle two."""
    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int"))
                + F.get(ordered, F.floor(n / 2).cast("int"))).cast("double") / 2
    return once(F.sort_array(values), middle)


def value_outliers(staging: DataFrame, spreads: float = SPREADS) -> DataFrame:
    """Days whose value is more than ``spreads`` times the usual spread away from what
    the series reported on that weekday in the 52 weeks before.

    ``usual`` is the median of those values, ``spread`` the median distance from it.
    Days with fewer than five values to compare with are not judged."""
    days = daily_series(staging).filter("value is not null")
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = (Window.partitionBy(*SERIES, F.dayofweek("day")).orderBy(number)
              .rangeBetween(-7 * WEEKS, -7))
    compared = days.withColumn("past", F.collect_list("value").over(before)) \
                   .filter(F.size("past") >= LEAST)

    def judge(usual: Column) -> Column:
        distance = F.transform("past", lambda v: F.abs(v - usual))
        return F.struct(usual.alias("usual"), median(distance).alias("spread"))

    # The generator keeps the judgement from being made again in the filter.
    return (compared.select("day", *SERIES, "value",
                            F.inline(F.array(once(median(F.col("past")), judge))))
            .filter(F.abs(F.col("value") - F.col("usual")) > F.lit(spreads) * F.col("spread")))


def gap_estimates(staging: DataFrame) -> DataFrame:
    """One row per day missing inside a series, on the straight line between the
    nearest days before and after that have a value.

    Reported days without a value are not missing, and no estimate starts from them.
    If no day with a value lies on one side, the estimate is NULL."""
    order = Window.partitionBy(*SERIES).orderBy("day")
    known = F.when(F.col("value").isNotNull(), F.struct("day", "value"))
    days = daily_series(staging).select(
        *SERIES, "day", F.lead("day").over(order).alias("next_day"),
        F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
         .alias("before"),
        F.first(known, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
         .alias("after"))
    missing = days.filter(F.datediff("next_day", "day") > 1).select(
        *SERIES, "before", "after",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"))
    passed = F.datediff("day", "before.day") / F.datediff("after.day", "before.day")
    return missing.select(
        *SERIES, "day", F.col("before.day").alias("before_day"),
        F.col("after.day").alias("after_day"),
        (F.col("before.value") + (F.col("after.value") - F.col("before.value")) * passed)
        .alias("estimate"))


def run_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_outliers(stg_energy_data(read_raw(spark, data_dir)))


def run_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_estimates(stg_energy_data(read_raw(spark, data_dir)))
