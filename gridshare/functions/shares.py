"""Percentage of a total, with an explicit rule for zero totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_ZERO = ("error", "null")


def percent_of(value: Column, total: Column, on_zero: str = "null",
               what: str = "total") -> Column:
    """``value / total * 100`` as an unrounded double.

    NULL when either side is NULL.  A zero total gives NULL under
    ``on_zero="null"`` and fails the job under ``on_zero="error"``; the failure
    does not depend on the session's ANSI setting.
    """
    if on_zero not in ON_ZERO:
        raise ValueError(f"on_zero must be one of {ON_ZERO}, not {on_zero!r}")
    ratio = value.cast("double") / total.cast("double") * F.lit(100.0)
    if on_zero == "null":
        return F.when(total != 0, ratio).cast("double")
    return F.when(total == 0,
                  F.raise_error(F.lit(f"share undefined: {what} is zero"))
                  ).otherwise(ratio).cast("double")
