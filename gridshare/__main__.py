"""Run one named job from the command line.

    python -m gridshare JOB DATA_DIR [--warehouse PATH] [--out PATH] [--show N]
    python -m gridshare ingest DATA_DIR --landing PATH --table PATH --warehouse PATH

DATA_DIR holds the input tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet; otherwise up to N rows are printed.
Jobs that build or serve staging and the marts keep them under ``--warehouse``.
``python -m gridshare --list`` names the jobs.

``ingest`` runs until it is stopped: every 30 minutes (``--every``) it loads the
pages that have landed and refreshes staging and the marts.  DATA_DIR holds
``load_runs``, which is read again each time.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridshare.jobs import JOBS
from gridshare.plans.rebuild import full_rebuild
from gridshare.session import build_session
from gridshare.sinks.raw_table import RawTable, path_exists
from gridshare.sinks.warehouse import Warehouse
from gridshare.sources.tables import read_load_runs
from gridshare.streaming.ingest import DEFAULT_TRIGGER, run_until_caught_up, start_ingest


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the continuous load and wait for it."""
    table = RawTable(spark, args.table).ensure()
    warehouse = Warehouse(spark, args.warehouse)
    if not path_exists(spark, warehouse.table_path("monthly_share")):
        full_rebuild(warehouse, table.read())
    run_until_caught_up(start_ingest(
        spark, args.landing, table, lambda: read_load_runs(spark, args.data_dir),
        f"{args.table.rstrip('/')}_progress", warehouse, trigger=args.every,
        available_now=args.once))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridshare")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--warehouse", help="folder of the stored staging table and marts")
    parser.add_argument("--landing", help="folder where response pages land (ingest)")
    parser.add_argument("--table", help="folder of the raw table (ingest)")
    parser.add_argument("--every", default=DEFAULT_TRIGGER, help="pause between loads (ingest)")
    parser.add_argument("--once", action="store_true", help="load what has landed, then stop (ingest)")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--no-stop", action="store_true",
                        help="leave the Spark session running afterwards")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS and args.job != "ingest":
        parser.error(f"unknown job {args.job!r}; --list names them")
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    if args.job == "ingest" and not (args.landing and args.table and args.warehouse):
        parser.error("ingest needs --landing, --table and --warehouse")
    known = args.job == "ingest" or "warehouse" in inspect.signature(JOBS[args.job]).parameters
    if args.warehouse and not known:
        parser.error(f"{args.job} uses no warehouse")
    spark = build_session(f"gridshare-{args.job}")
    if args.job == "ingest":
        ingest(spark, args)
        return
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    result = JOBS[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if not args.no_stop:
        spark.stop()


if __name__ == "__main__":
    main()
