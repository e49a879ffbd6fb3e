"""Share charts as they were when they were requested, beside today's.

Late and revised rows change the marts afterwards.  Rebuilding the mart for
every request would repeat the whole work each time; instead every change is
kept as a step.  A key's surviving row holds from its load until a row with a
lower id is loaded, so each (day, label) value, and each day's total, is a step
function of time, and a request reads the step of its moment.  Steps and requests of a
day and label are sorted by time together, so each request meets one step and not all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.functions.shares import percent_of
from gridshare.operators.dedup import keep_first
from gridshare.schemas import KEY_COLUMNS
from gridshare.sources.tables import read_dashboard_requests, read_raw

SIDES = ("seen", "current")
SUMS = ("rows", "value", "known")


def survivor_changes(raw: DataFrame) -> DataFrame:
    """(day, type_name, at, rows, value, known): what each load adds to the daily
    sums of surviving rows or takes from them."""
    # Of one load only a key's lowest id can survive; that limits a key to as
    # many rows as there were loads.
    loads = keep_first(raw, [*KEY_COLUMNS, "inserted_at"])
    by_load = Window.partitionBy(*KEY_COLUMNS).orderBy("inserted_at")
    lowest = F.min("id").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    survivors = (loads.withColumn("lowest", lowest)
                 .filter(F.col("lowest").isNull() | (F.col("id") < F.col("lowest")))
                 .withColumn("until", F.lead("inserted_at").over(by_load)))

    def change(at: str, sign: int):
        return F.struct(F.col(at).alias("at"), F.lit(sign).alias("rows"),
                        (F.coalesce("value", F.lit(0)).cast("bigint") * sign).alias("value"),
                        (F.col("value").isNotNull().cast("int") * sign).alias("known"))
    return (survivors.select(F.col("period").cast("date").alias("day"), "type_name",
                             F.explode(F.array(change("inserted_at", 1), change("until", -1)))
                             .alias("c"))
            .select("day", "type_name", "c.*").filter("at is not null and day is not null"))


def chart_value(sums: dict[str, Column]) -> Column:
    """What a chart shows for these sums: NULL without a row, else its ``value``, which
    is NULL if no row has one."""
    return F.when(sums["rows"] > 0,
                  F.struct(F.when(sums["known"] > 0, sums["value"]).alias("value")))


def steps(changes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Running sums per group: ``shown`` holds from ``at`` to the group's next step."""
    summed = changes.groupBy(*groups, "at").agg(*[F.sum(c).alias(c) for c in SUMS])
    order = Window.partitionBy(*groups).orderBy("at")
    return summed.select(*groups, "at", F.struct(chart_value(
        {c: F.sum(c).over(order) for c in SUMS}).alias("shown")).alias("step"))


def asked_days(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Per request and day: whether the day is in its chart's range then and now."""
    # One row with the load that first brought each calendar day.
    days = (changes.groupBy("day").agg(F.min("at").alias("since"))
            .agg(F.collect_list(F.struct("day", "since")).alias("days")))
    moment = F.col("requested_at").cast("timestamp_ntz")
    known = {"seen": F.filter("days", lambda d: d["since"] <= moment), "current": F.col("days")}
    ranges = requests.withColumn("one", F.lit(0)).join(
        F.broadcast(days.withColumn("one", F.lit(0))), "one").select(
        "request_id", "labels", moment.alias("at"), "days",
        *[F.coalesce(own, end(known[side]["day"])).alias(f"{side}_{name}") for side in SIDES
          for name, own, end in (("lo", F.col("start_day"), F.array_min),
                                 ("hi", F.col("end_day"), F.array_max))])
    within = [F.coalesce(F.col("day").between(F.col(f"{side}_lo"), F.col(f"{side}_hi")),
                         F.lit(False)).alias(f"in_{side}") for side in SIDES]
    return (ranges.withColumn("day", F.explode(F.col("days")["day"]))
            .select("request_id", "labels", "at", "day", *within).filter("in_seen or in_current"))


def chart_as_seen(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Per request, day and label: value and share in the chart of the rows
    loaded by then (``seen_``) and in the chart of all rows (``current_``)."""
    changes = survivor_changes(raw).checkpoint(eager=True)
    # A day's total is one more series of that day.
    series = changes.withColumn("total", F.lit(False)).unionByName(
        changes.withColumn("type_name", F.lit(None).cast("string"))
        .withColumn("total", F.lit(True)))
    groups = ["day", "total", "type_name"]
    now = series.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        *groups, chart_value({c: F.col(c) for c in SUMS}).alias("now"))
    chosen = (F.col("total") | (F.coalesce(F.size("labels"), F.lit(0)) <= 0)
              | F.coalesce(F.array_contains("labels", F.col("type_name")), F.lit(False)))
    asked = (asked_days(requests, changes).join(now, "day").filter(chosen).drop("labels")
             .withColumn("asked", F.lit(True)))
    # All that follows stays within a day, so this is the only shuffle of these rows.
    both = (steps(series, groups).withColumn("asked", F.lit(False))
            .unionByName(asked, allowMissingColumns=True).repartition("day"))
    so_far = (Window.partitionBy(*groups).orderBy("at", "asked")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    then = F.last("step", ignorenulls=True).over(so_far)
    rows = both.withColumn("then", then).filter("asked").select(
        "request_id", *groups, F.when(F.col("in_seen"), F.col("then.shown")).alias("seen"),
        F.when(F.col("in_current"), F.col("now")).alias("current"))
    chart = Window.partitionBy("day", "request_id")
    totals = {side: F.max(F.when(F.col("total"), F.col(f"{side}.value"))).over(chart)
              for side in SIDES}
    shares = (rows.select("*", *[total.alias(f"{side}_total") for side, total in totals.items()])
              .filter("not total and (seen is not null or current is not null)"))
    return shares.groupBy("request_id", "day", "type_name").agg(*[
        F.max(column).alias(f"{side}_{name}") for side in SIDES
        for name, column in (("value", F.col(f"{side}.value")), ("share_pct", percent_of(
            F.col(f"{side}.value"), F.col(f"{side}_total"), "null", "daily total")))])


def run_chart_as_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_as_seen(read_dashboard_requests(spark, data_dir), read_raw(spark, data_dir))
