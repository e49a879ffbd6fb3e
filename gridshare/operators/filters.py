"""Row filters written so that they reach the Parquet scan.

Range filters compare the stored timestamp column itself (never a cast of
it), so Parquet row-group statistics can skip data; when the raw table is
stored by period month, the month partitions outside the range are pruned.
Code lists are semi joins, whatever their length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.schemas import RAW_PARTITION


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def period_between(df: DataFrame, start, end, column: str = "period") -> DataFrame:
    """Rows whose reporting day lies in ``[start, end]``; NULL periods drop."""
    lo, hi = _as_date(start), _as_date(end)
    lo_ts = dt.datetime.combine(lo, dt.time())
    hi_ts = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    c = F.col(column)
    cond = (c >= F.lit(lo_ts).cast("timestamp_ntz")) & (c < F.lit(hi_ts).cast("timestamp_ntz"))
    if RAW_PARTITION in df.columns:
        cond = cond & F.col(RAW_PARTITION).between(F.lit(lo.replace(day=1)),
                                                   F.lit(hi.replace(day=1)))
    return df.filter(cond)


def codes_in(df: DataFrame, column: str, codes: DataFrame, code_column: str = "code") -> DataFrame:
    """Rows whose ``column`` equals one of ``codes``; NULL never matches.

    Spark sends a short code list to every task and shuffles a long one."""
    keys = codes.select(F.col(code_column).alias("__code")).distinct()
    return df.join(keys, F.col(column) == F.col("__code"), "left_semi")


def requested_facets(raw: DataFrame, facet_codes: DataFrame) -> DataFrame:
    """Raw rows for requested fuel codes and requested operators only."""
    wanted = facet_codes.filter(F.col("requested"))
    fuels = wanted.filter(F.col("facet") == "fueltype")
    operators = wanted.filter(F.col("facet") == "respondent")
    return codes_in(codes_in(raw, "fueltype", fuels), "respondent", operators)


def labels_selected(df: DataFrame, labels: Sequence[str] | None,
                    column: str = "type_name") -> DataFrame:
    """Keep the chosen labels; an empty or missing choice keeps every row."""
    if not labels:
        return df
    return df.filter(F.col(column).isin(list(dict.fromkeys(labels))))


def days_between(df: DataFrame, start, end, column: str = "day") -> DataFrame:
    """Inclusive day range; a missing bound is open.  NULL days never pass."""
    c: Column = F.col(column)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(_as_date(start)))
    if end is not None:
        cond = cond & (c <= F.lit(_as_date(end)))
    return df.filter(cond)
