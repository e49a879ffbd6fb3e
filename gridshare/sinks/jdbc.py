"""Writing a table to a relational database over JDBC.

Every executor opens its own connection and inserts its partition's rows in
batches, so the write scales with the cluster.  The database must be
reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows sent per round trip.
BATCH_ROWS = 500


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = BATCH_ROWS, max_connections: int | None = None) -> None:
    """Replace the contents of ``table`` with ``df``, ``batch_rows`` rows per
    insert batch.  ``max_connections`` caps concurrent connections by
    coalescing the rows into that many writing tasks."""
    if max_connections:
        df = df.coalesce(max_connections)
    (df.write.mode("overwrite")
       .option("truncate", "true")
       .option("batchsize", str(batch_rows))
       .jdbc(url, table, properties=properties or {}))
