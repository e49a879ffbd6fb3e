"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.session import fresh_folder
from gridshare.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The written table cuts the lineage: an executor lost later costs a reread
    of its files, never the work that made them.  It also gives the planner a
    plain scan, so a later join on a crowded key can be split at run time."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Texts of ASCII characters alone take the short way."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; NULL and the empty text differ."""
    return F.xxhash64(text, text.isNull())


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or it with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the id alone, so held-out rows stay held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 42) -> DataFrame:
    """About ``per_label`` rows of each label, drawn by a hash of doc_id.

    Never more than twice as many rows as asked for in all, so the result may
    be broadcast or collected.  Only one count per label reaches the driver."""
    counts = [(r[0], r[1]) for r in rows.groupBy(label).count().collect() if r[0] is not None]
    if not counts:
        return rows.limit(0)
    chances = F.create_map(*[F.lit(x) for value, n in counts for x in (value, per_label / n)])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return (rows.filter(draw < F.element_at(chances, F.col(label)))
            .limit(2 * per_label * len(counts)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_label: int) -> DataFrame:
    """(doc_id, text, ``label``) for a bounded sample of the labelled documents.

    The sample is drawn from the narrow label table first; its row limit is
    what allows the broadcast, so no text is shuffled."""
    drawn = bounded_sample(labels.select("doc_id", label).filter(F.col(label).isNotNull()),
                           label, per_label)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
