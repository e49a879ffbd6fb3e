"""One page of rows in a total order, with each row's 0-based position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshare.operators.sequence import number_rows

# Pages ending within this many rows use a top-k (bounded memory per task);
# deeper pages number the whole ordered table instead.
TOP_K_LIMIT = 100_000


def page(df: DataFrame, order: Sequence[Column], offset: int, length: int,
         position: str = "position") -> DataFrame:
    """Rows ``offset`` to ``offset + length - 1`` of ``df`` in ``order``."""
    if offset < 0 or length < 0:
        raise ValueError("offset and length must not be negative")
    end = offset + length
    if end <= TOP_K_LIMIT:
        top = df.orderBy(*order).limit(end)
        w = Window.orderBy(*order)
        numbered = top.withColumn(position, F.row_number().over(w) - 1)
    else:
        numbered = number_rows(df, order, position, start=0)
    numbered = numbered.withColumn(position, F.col(position).cast("bigint"))
    return numbered.filter((F.col(position) >= offset) & (F.col(position) < end))


def newest_first(df: DataFrame, offset: int = 0, length: int = 5000) -> DataFrame:
    """Newest reporting day first (NULL periods last), then lowest id."""
    order = [F.col("period").desc_nulls_last(), F.col("id").asc()]
    paged = page(df, order, offset, length)
    return paged.select("position", *[c for c in df.columns])
