"""Grouped sums and shares of a total.

Sums run as hash aggregations with map-side partial aggregation, so the
shuffle carries one row per group and task, not one per input row.  The total
is a window over the already aggregated rows, which avoids a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshare.functions.shares import percent_of


def grouped_sum(df: DataFrame, groups: Sequence[str], value: str,
                alias: str = "value") -> DataFrame:
    """Sum of ``value`` per group as bigint; NULLs skipped, all-NULL gives NULL.

    NULL group values form their own groups.
    """
    return df.groupBy(*groups).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def share_of_total(df: DataFrame, groups: Sequence[str], total_by: Sequence[str],
                   value: str, on_zero: str = "null", what: str = "total",
                   value_alias: str = "value", total_alias: str = "total",
                   share_alias: str = "share_pct") -> DataFrame:
    """Sum ``value`` per ``groups`` and express it as a percentage of the sum
    per ``total_by`` (a prefix of ``groups``).

    Shares are never renormalised: a group with a NULL value keeps a NULL
    share and still counts toward nothing in the total.
    """
    summed = grouped_sum(df, groups, value, value_alias)
    total = F.sum(value_alias).over(Window.partitionBy(*total_by))
    return (summed.withColumn(total_alias, total)
                  .withColumn(share_alias,
                              percent_of(F.col(value_alias), F.col(total_alias),
                                         on_zero, what)))
