"""Near-duplicate documents by SimHash fingerprints within two bits.

A fingerprint has 64 bits; each is set if more than half of the text's word
shingles have it set in their hash.  Documents whose fingerprints differ in at
most two bits are linked, and linked documents form groups.

Of two fingerprints within two bits, one half differs in at most one bit.  So every
fingerprint is entered in a table under each of its halves and looked up there under
all values one bit away from a half; what is found counts if the whole distance is at
most two.

Near copies share halves by the thousand.  A table entry with more than ``CROWDED``
fingerprints is not read pair by pair.  All that look it up meet under whole values
instead: under themselves and each value one bit away.  The value midway between two
fingerprints within two bits is such a neighbour of both, and has 65 at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.llm.common import read_documents, stored, text_key
from gridshare.llm.components import components

SEED = 42
BITS = 64
MAX_DISTANCE = 2
HALF = 32
CROWDED = 64  # fingerprints under one half that are still compared one by one


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """XXH64 of every word shingle.  Bytes methods treat exactly A-Z as upper
    case and exactly the six ASCII space characters as separators."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashed = xxhash.xxh64_intdigest
    return np.fromiter((hashed(b" ".join(s), SEED) for s in zip(*columns)), np.uint64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; 0 without words."""
    hashes = shingle_hashes(text or "", shingle_words)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a long text
        block = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def hexadecimal(number: Column) -> Column:
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def _halves(fp: Column) -> list[Column]:
    """Both halves as table keys: 32 bits, and above them which half it is."""
    return [fp.bitwiseAND(F.lit(2 ** HALF - 1)),
            F.shiftrightunsigned(fp, HALF) + F.lit(2 ** HALF)]


def _lookups(half: Column) -> Column:
    """The half itself and every value with one more bit set.  Of two halves one bit
    apart, the one without the bit finds the other."""
    return F.array_distinct(F.array(half, *[half.bitwiseOR(F.lit(1 << b)) for b in range(HALF)]))


def _distance(first: str, second: str) -> Column:
    return F.bit_count(F.col(first).bitwiseXOR(F.col(second)))


def _pairs_by_midpoint(fingerprints: DataFrame) -> DataFrame:
    """Pairs (fp, near) that link all of the distinct ``fp`` within two bits.

    Under a value every fingerprint is paired with the smallest one there:
    the links left out join the same fingerprints through that one."""
    flipped = [F.col("fp").bitwiseXOR(F.lit(int(np.uint64(1 << bit).astype(np.int64))))
               for bit in range(BITS)]
    table = fingerprints.select("fp", F.explode(F.array("fp", *flipped)).alias("value"))
    matches = table.withColumn("near", F.min("fp").over(Window.partitionBy("value")))
    return matches.filter(_distance("fp", "near").between(1, MAX_DISTANCE)).select("fp", "near")


def near_pairs(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs (fp, near) that link all of the distinct ``fp`` within two bits."""
    fp = F.col("fp")
    # Counting stops one past the limit, so no entry is ever gathered whole.
    rank = F.row_number().over(Window.partitionBy("entry").orderBy("fp"))
    table = (fingerprints.select("fp", F.explode(F.array(*_halves(fp))).alias("entry"))
             .withColumn("rank", rank).filter(F.col("rank") <= crowded + 1)
             .groupBy("entry").agg(F.collect_list("fp").alias("members")))
    lookups = fingerprints.select(
        "fp", F.explode(F.concat(*[_lookups(h) for h in _halves(fp)])).alias("entry"))
    found = F.when(F.size("members") <= crowded, F.col("members")) \
             .otherwise(F.array(F.lit(None).cast("bigint")))
    # The planner takes the lookups for as small as the table they are made from, and
    # would send all 66 of every fingerprint to each task by way of the driver.
    met = stored(lookups.join(table.hint("merge"), "entry")
                 .select("fp", F.explode(found).alias("near"))
                 .filter(F.col("near").isNull() | _distance("fp", "near").between(1, MAX_DISTANCE)),
                 "near-fingerprints")
    in_crowds = met.filter("near IS NULL").select("fp").distinct()
    return met.filter("near IS NOT NULL").unionByName(_pairs_by_midpoint(in_crowds))


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per row of ``documents``: doc_id, text_key, fp, component_id, root.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included; ``root`` names the group even where every doc_id is NULL and
    ``component_id`` with them.  A NULL text has no words, like an empty one;
    texts without words share the fingerprint 0 and are linked like any other.
    Repeated rows stay repeated.  Other columns are not read."""
    marked = stored(documents.select(
        "doc_id", text_key(F.col("text")).alias("text_key"),
        fingerprint_column(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    linked = components(near_pairs(distinct.select("fp")))
    # All these tables grow with the documents, so none is sent whole to every task.
    linked = linked.withColumnRenamed("node", "fp").hint("merge")
    rooted = stored(distinct.join(linked, "fp", "left")
                    .select("fp", "first_id", F.coalesce("component", "fp").alias("root")),
                    "rooted-fingerprints")
    least = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")),
                   "component-ids")
    named = stored(rooted.join(least.hint("merge"), "root").select("fp", "component_id", "root"),
                   "named-fingerprints")
    return marked.join(named.hint("merge"), "fp")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id.

    Columns and their values stay as they are, whatever their names.  NULL
    doc_ids rank last; of repeated rows one stays."""
    id_key = F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id_key")
    groups = near_duplicates(documents, shingle_words)
    kept = stored(groups.groupBy("root").agg(F.min(F.struct(id_key, "text_key")).alias("kept"))
                  .select("kept.*"), "kept-documents")
    packed = documents.select(id_key, text_key(F.col("text")).alias("text_key"),
                              F.struct(*documents.columns).alias("document"))
    keys = ["id_key", "text_key"]  # one shuffle serves the join and the window
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (packed.join(kept.hint("merge"), keys).withColumn("copy", first).filter("copy = 1")
            .select("document.*"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", hexadecimal(F.col("fp")).alias("fingerprint"), "component_id")
