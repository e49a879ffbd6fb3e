"""gridshare: electricity generation shares on Apache Spark.

The package loads daily generation records from landed API response pages
(batch backfill, incremental insert-if-absent, or Structured Streaming),
deduplicates them into a staging table, builds the row report and the daily
and monthly fuel share marts, and serves filtered chart series and data
quality reports.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the work scales out with the cluster.

Layout:
  functions/  column expressions (keys, calendar, value coercion, shares)
  operators/  DataFrame -> DataFrame building blocks (dedup, filters, joins,
              aggregations, ranking, paging, sequence ids, profiling)
  sources/    readers: named tables, landed feed pages, JDBC, the REST API
  sinks/      writers: raw table appends, insert-if-absent, table replacement
  plans/      the pipelines users run: staging, marts, serving, checks, loads
  streaming/  continuous ingest and mart refresh
"""

__version__ = "0.1.0"
