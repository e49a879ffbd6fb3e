"""Finding benchmark passages in documents with a prefix-filtered join.

Each benchmark item is cut into windows of ten words, and each window into
word shingles.  A document that holds a window holds all of its shingles, so
joining on one is enough; taking the one that is rarest over all documents
keeps the candidates few.  The shingle's offset in its window says where the
window must start, and a start outside the document ends the matter.  What is
left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.llm.common import ascii_lower, read_documents, stored, text_key
from gridshare.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BROADCAST_ROWS = 200_000   # more window or shingle rows than this are shuffled
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), WORD_BREAK), "")


def _shingle(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, start + i) for i in range(length)])


def _small(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Ask for a broadcast only if the counted rows stay below ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window): every ten consecutive words; a shorter item is one window."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("w")).filter("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW_WORDS - 1), F.lit(1)))
    return (items.select("item_id", "w", F.explode(starts).alias("s"))
            .select("item_id", F.slice("w", F.col("s"), WINDOW_WORDS).alias("window")).distinct())


def window_shingles(windows: DataFrame) -> DataFrame:
    """(window, offset, shingle) of each distinct window; a window shorter than
    a shingle is a shingle of its own."""
    at = F.col("offset")
    hashed = F.when(F.size("window") >= SHINGLE_WORDS, _shingle(F.col("window"), at, SHINGLE_WORDS))
    for length in range(1, SHINGLE_WORDS):
        hashed = hashed.when(F.size("window") == length, _shingle(F.col("window"), at, length))
    offsets = F.sequence(F.lit(0), F.greatest(F.size("window") - SHINGLE_WORDS, F.lit(0)))
    return (windows.select("window").distinct()
            .select("window", F.explode(offsets).alias("offset"))
            .withColumn("shingle", hashed))


def document_shingles(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Add (at, shingle) for every word position, for each shingle length in use."""
    placed = documents.select("*", F.posexplode("w").alias("at", "word")).drop("word")
    tables = [placed.withColumn("shingle", _shingle(F.col("w"), F.col("at"), n)) for n in lengths]
    shingles = tables[0]
    for more in tables[1:]:
        shingles = shingles.union(more)
    return shingles


def occurrences(documents: DataFrame, benchmark: DataFrame,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(doc_id, text_key, item_id, start, length) wherever a window occurs."""
    windows = stored(item_windows(benchmark), "benchmark-windows")
    shingles = stored(window_shingles(windows), "window-shingles")
    n = shingles.count()
    lengths = sorted(r[0] for r in shingles.select(
        F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect())
    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"),
                             words_of(F.col("text")).alias("w"))
    found = document_shingles(texts, lengths or [SHINGLE_WORDS])
    wanted = _small(shingles.select("shingle").distinct(), n, broadcast_rows)
    frequency = found.select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    rarest = Window.partitionBy("window").orderBy("count", "offset")
    # A shingle that no document has cannot lead to its window, so the inner
    # join drops the windows that have one.
    needed = F.count("*").over(Window.partitionBy("window"))
    whole = F.greatest(F.size("window") - SHINGLE_WORDS, F.lit(0)) + 1
    prefixes = stored(shingles.join(frequency, "shingle").withColumn("present", needed)
                      .withColumn("rank", F.row_number().over(rarest))
                      .filter((F.col("rank") == 1) & (F.col("present") == whole))
                      .select("window", "offset", "shingle"), "window-prefixes")
    start, length = F.col("at") - F.col("offset"), F.size("window")
    if prefixes.count() <= broadcast_rows:
        candidates = found.join(F.broadcast(prefixes), "shingle")
    else:
        # Only places move; those that lead to a window meet their text again.
        places = (found.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"),
                               "at", "shingle").join(prefixes, "shingle").filter(start >= 0))
        candidates = places.join(texts, F.col("of_id").eqNullSafe(F.col("doc_id"))
                                 & (F.col("of_key") == F.col("text_key")))
    matched = (candidates.filter((start >= 0) & (start + length <= F.size("w")))
               .filter(F.slice("w", start + 1, length) == F.col("window"))
               .select("doc_id", "text_key", "window", start.alias("start"),
                       length.alias("length")))
    return matched.join(_small(windows, windows.count(), broadcast_rows), "window").drop("window")


def hits(documents: DataFrame, benchmark: DataFrame,
         broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(doc_id, text_key, n_hit, items) of the documents with an occurrence."""
    found = occurrences(documents, benchmark, broadcast_rows)
    covered = F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)
    return (found.select("doc_id", "text_key", "item_id", F.explode(covered).alias("at"))
            .groupBy("doc_id", "text_key")
            .agg(F.size(F.collect_set("at")).cast("bigint").alias("n_hit"),
                 F.collect_set("item_id").alias("items")))


def _beside(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Left-join what was found to the rows of ``documents`` it was found in."""
    found = found.withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                          & (F.col("text_key") == F.col("hit_key")), "left")


def contamination(documents: DataFrame, benchmark: DataFrame,
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_hit and the items found.

    A word is hit if any occurrence of a window covers it.  NULL and empty
    texts have no words; items without words are never found, and neither are
    items with a NULL id counted.  Repeated rows each get their own result."""
    counted = documents.select("doc_id", text_key(F.col("text")).alias("text_key"),
                               F.greatest(F.size(words_of(F.col("text"))), F.lit(0))
                               .cast("bigint").alias("n_words"))
    none = F.array().cast(benchmark.select(F.array("item_id").alias("a")).schema["a"].dataType)
    found = _beside(counted, hits(documents, benchmark, broadcast_rows))
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                        F.coalesce("items", none).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents in which no benchmark window occurs, all columns as they are."""
    found = stored(hits(documents, benchmark), "contaminated-documents")
    packed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"),
                              F.struct(*documents.columns).alias("document"))
    return _beside(packed, found).filter("n_hit is null").select("document.*")


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document, with a digest of the items."""
    found = contamination(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
