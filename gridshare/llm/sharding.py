"""Near-equal shards: a minimax partition of ordered groups of rows.

Rows that belong together (equal texts) are atomic: they share a shard.  Groups
are ordered by a hash and gathered, in that order, into a fixed number of
units, whose sizes fit in memory however large the corpus is.  A unit above the
mean load gets a shard of its own.  Over the others a binary search finds the
smallest capacity for which consecutive units fill no more than the remaining
shards, and the cuts spread the load evenly within it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.llm.common import read_documents, stored

SHARDS = 24
UNITS = 16_384
SPREAD = 64


def shards_alone(unit_sizes: DataFrame, shards: int) -> list[int]:
    """The units that need a shard of their own, largest first: each is above the mean
    load of what is left for the other shards."""
    left = unit_sizes.agg(F.sum("size")).first()[0] or 0
    alone = []
    for unit, size in (unit_sizes.select("unit", "size").orderBy(F.desc("size"), "unit")
                       .limit(shards - 1).collect()):
        if size * (shards - len(alone)) <= left:
            break
        alone.append(unit)
        left -= size
    return alone


def shard_cuts(unit_sizes: DataFrame, shards: int) -> list[int]:
    """The units that open shards 1, 2, ...; at most ``shards`` - 1 numbers.

    ``unit_sizes`` has columns (unit int, size bigint), one row per unit.  A
    binary search finds the smallest capacity.  Within it, each shard ends as
    near to an even share of what is left as the later ones allow."""
    rows = sorted(unit_sizes.select("unit", "size").collect())
    ends = [0, *accumulate(r["size"] for r in rows)]
    total, largest = ends[-1], max((r["size"] for r in rows), default=0)

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == len(rows)

    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    earliest = [len(rows)]  # where each shard may start so that the later ones suffice
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - high))
    cuts = [0]
    for left in range(shards, 1, -1):
        share = ends[cuts[-1]] + (total - ends[cuts[-1]]) / left
        after = bisect_left(ends, share)
        near = after - 1 if after and share - ends[after - 1] < ends[after] - share else after
        cuts.append(min(max(near, earliest[left - 1]), reach(cuts[-1], high)))
    return [rows[c]["unit"] for c in sorted(set(cuts)) if 0 < c < len(rows)]


def shard_rows(rows: DataFrame, size: Column, group: Column, shards: int = SHARDS,
               units: int = UNITS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within its shard).

    ``size`` is the load a row brings and ``group`` a hash of what must stay
    together.  A group larger than the mean load fills a shard of its own, and
    the rest is spread evenly over the other shards.  ``rows`` must have a
    doc_id, which spreads a large group over tasks while its rows are numbered.
    Input columns named shard or slot are replaced; an empty table stays empty."""
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    unit = F.pmod(group, F.lit(units)).cast("int")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    packed = rows.select(unit.alias("unit"), cell.alias("cell"), size.alias("size"),
                         F.col("doc_id").alias("order_id"), group.alias("group"),
                         F.struct(*kept).alias("row"))
    cells = stored(packed.groupBy("unit", "cell").agg(F.sum("size").alias("size"),
                                                      F.count("*").alias("n")), "shard-cells")
    sizes = cells.groupBy("unit").agg(F.sum("size").alias("size"))
    alone = shards_alone(sizes, shards)
    cuts = shard_cuts(sizes.filter(~F.col("unit").isin(alone)), shards - len(alone))
    own, opened = (F.array(*[F.lit(u) for u in chosen]).cast("array<int>")
                   for chosen in (alone, cuts))
    shard = (F.when(F.array_contains(own, F.col("unit")), F.array_position(own, F.col("unit")) - 1)
             .otherwise(len(alone) + F.size(F.filter(opened, lambda c: c <= F.col("unit"))))
             .cast("int"))
    before = (Window.partitionBy("shard").orderBy("unit", "cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (cells.withColumn("shard", shard)
               .select("unit", "cell", "shard",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("order_id", "group"))
    return (packed.withColumn("place", place).join(offsets, ["unit", "cell"])
            .select("row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def text_bytes(text: Column) -> Column:
    """The load of a document: its UTF-8 bytes and 8 for its frame."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def text_group(text: Column) -> Column:
    return F.xxhash64(text, text.isNull())


def run_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, near equal in bytes, equal texts together."""
    text = F.col("text")
    sized = read_documents(spark, data_dir).select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(text).alias("text_crc32"),
        text_group(text).alias("text_group"))
    return shard_rows(sized, F.col("size"), F.col("text_group")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
