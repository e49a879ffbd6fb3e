"""Dense 1-based row numbers in a total order, computed without a single task.

A window without ``partitionBy`` moves every row into one task.  Instead the
rows are range-partitioned and sorted, checkpointed to the shared folder (so a
lost executor cannot reshuffle rows between the two passes below), counted per
partition, and numbered as the partition's offset plus the row's place within
its partition.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.session import shared_folder


def number_rows(df: DataFrame, order: Sequence[Column], column: str = "position",
                start: int = 1) -> DataFrame:
    """Add ``column`` = ``start`` + place in ``order`` (which must be total)."""
    shared_folder(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    part = F.spark_partition_id()
    counts = dict(ordered.groupBy(part.alias("p")).count().collect())
    n_parts = max(counts, default=0) + 1  # partitions past the last non-empty one hold no rows
    sizes = [counts.get(i, 0) for i in range(n_parts)]
    offsets = [0, *accumulate(sizes)][:n_parts] or [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), part + 1)
    within = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    return ordered.withColumn(column, F.lit(start).cast("bigint") + offset + within)
