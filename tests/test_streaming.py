"""The streaming ingest equals the batch load, across a restart, and the
streaming mart refresh equals a full rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridshare.plans.loads import incremental_load, records_of
from gridshare.plans.rebuild import Warehouse, full_rebuild
from gridshare.sinks.raw_table import RawTable
from gridshare.streaming.ingest import run_until_caught_up, start_ingest
from tests.golden import golden_raw, without_ids
from tests.test_loads import LOAD_TIME, landed


def content(df):
    return sorted((tuple(r) for r in df.drop("id", "inserted_at").collect()), key=str)


def test_stream_with_restart_equals_batch(spark, workdir):
    pages, runs = landed(spark)
    landing = f"{workdir}/landing"
    checkpoint = f"{workdir}/checkpoint"
    seed = without_ids(spark, {10, 11})
    table = RawTable(spark, f"{workdir}/raw", seed=seed).ensure()
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    full_rebuild(warehouse, table.read())

    pages.filter(F.col("page_id") <= 3).coalesce(1).write.parquet(f"{landing}/a")
    run_until_caught_up(start_ingest(spark, landing, table, runs, checkpoint, warehouse,
                                     available_now=True, file_glob="*.parquet"))
    after_first = table.read().count()
    # restart: a new query on the same checkpoint sees only the new file
    pages.filter(F.col("page_id") > 3).coalesce(1).write.parquet(f"{landing}/b")
    run_until_caught_up(start_ingest(spark, landing, table, runs, checkpoint, warehouse,
                                     available_now=True, file_glob="*.parquet"))
    assert table.read().count() > after_first
    # a third start with nothing new changes nothing
    run_until_caught_up(start_ingest(spark, landing, table, runs, checkpoint, warehouse,
                                     available_now=True, file_glob="*.parquet"))

    batch = RawTable(spark, f"{workdir}/batch", seed=seed).ensure()
    incremental_load(batch, records_of(pages, runs, None), LOAD_TIME)
    assert content(table.read()) == content(batch.read())

    rebuilt = Warehouse(spark, f"{workdir}/rebuilt")
    full_rebuild(rebuilt, table.read())
    for name in ("stg_energy_data", "energy_report", "daily_share", "monthly_share"):
        assert sorted(warehouse.read(name).collect(), key=str) == \
            sorted(rebuilt.read(name).collect(), key=str), name


def test_golden_rows_survive_rebuild(spark, workdir):
    warehouse = Warehouse(spark, f"{workdir}/wh")
    counts = {r[0]: r[1] for r in
              full_rebuild(warehouse, without_ids(spark, {10, 11})).collect()}
    assert counts == {"stg_energy_data": 10, "energy_report": 10, "daily_share": 8,
                      "monthly_share": 8}
    assert golden_raw(spark).count() == 14


def test_replayed_batch_repairs_marts_after_a_crash(spark, workdir):
    from gridshare.streaming.ingest import IngestBatch

    pages, runs = landed(spark)
    seed = without_ids(spark, {10, 11})
    table = RawTable(spark, f"{workdir}/raw", seed=seed).ensure()
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    full_rebuild(warehouse, seed)  # stale once the batch is appended
    # the append ran but the process stopped before refreshing the marts
    IngestBatch(table, runs)(pages, 0)
    # the stream replays the same micro-batch after the restart
    IngestBatch(table, runs, warehouse)(pages, 0)
    rebuilt = Warehouse(spark, f"{workdir}/rebuilt")
    full_rebuild(rebuilt, table.read())
    touched = {r[0] for r in rebuilt.read("monthly_share").select("month").collect()}
    assert touched
    for name in ("stg_energy_data", "monthly_share"):
        got = sorted(warehouse.read(name).collect(), key=str)
        want = sorted(rebuilt.read(name).collect(), key=str)
        assert got == want, name


def test_replay_quarantines_bad_pages_once(spark, workdir):
    import datetime as dt
    import json

    from gridshare.schemas import FEED_PAGE_SCHEMA
    from gridshare.streaming.ingest import IngestBatch

    pages, runs = landed(spark)
    # made-up bad pages: a failed request and a body cut off mid-record
    bad = spark.createDataFrame(
        [(90, 20, "2024-02-01", "2024-03-01", 0, dt.datetime(2024, 3, 1), 503,
          json.dumps({"error": "unavailable"})),
         (91, 20, "2024-02-01", "2024-03-01", 0, dt.datetime(2024, 3, 1), 200,
          '{"response": {"data": [{"period": "2024')], FEED_PAGE_SCHEMA)
    table = RawTable(spark, f"{workdir}/raw").ensure()
    batch = pages.unionByName(bad)
    IngestBatch(table, runs)(batch, 0)
    IngestBatch(table, runs)(batch, 0)
    got = sorted((r["page_id"], r["outcome"]) for r in table.quarantined().collect())
    assert got == [(90, "error_status"), (91, "malformed")]


def test_only_pages_without_records_are_audited(spark, workdir, monkeypatch):
    """Parsing is most of a load's work; pages with records were parsed before."""
    from gridshare.streaming.ingest import IngestBatch

    pages, runs = landed(spark)
    audited = []
    monkeypatch.setattr(RawTable, "quarantine", lambda self, p: audited.extend(
        r["page_id"] for r in p.collect()))
    IngestBatch(RawTable(spark, f"{workdir}/raw"), runs)(pages, 0)
    assert audited == [5]


def test_landing_order_and_splits_do_not_change_the_result(spark, workdir):
    from gridshare.streaming.ingest import IngestBatch

    pages, runs = landed(spark)
    seed = without_ids(spark, {10, 11})
    expected = RawTable(spark, f"{workdir}/batch", seed=seed).ensure()
    incremental_load(expected, records_of(pages, runs, None), LOAD_TIME)
    rebuilt = Warehouse(spark, f"{workdir}/rebuilt")
    full_rebuild(rebuilt, expected.read())
    for n, splits in enumerate([[[4, 5], [3], [1, 2]], [[4], [1, 2, 3, 4, 5]]]):
        table = RawTable(spark, f"{workdir}/raw{n}", seed=seed).ensure()
        warehouse = Warehouse(spark, f"{workdir}/warehouse{n}")
        full_rebuild(warehouse, seed)
        for i, ids in enumerate(splits):
            IngestBatch(table, runs, warehouse)(pages.filter(F.col("page_id").isin(ids)), i)
        assert content(table.read()) == content(expected.read()), splits
        for name in ("stg_energy_data", "energy_report", "daily_share", "monthly_share"):
            assert sorted(warehouse.read(name).collect(), key=str) == \
                sorted(rebuilt.read(name).collect(), key=str), (splits, name)


def test_half_stored_page_is_completed(spark, workdir):
    from gridshare.plans.loads import incremental_load as load
    from gridshare.sources.pages import arriving_records
    from gridshare.streaming.ingest import IngestBatch

    pages, runs = landed(spark)
    page = pages.filter(F.col("page_id") == 3)
    table = RawTable(spark, f"{workdir}/raw").ensure()
    load(table, arriving_records(page).filter(F.col("position") == 0), LOAD_TIME)
    IngestBatch(table, runs)(page, 0)
    IngestBatch(table, runs)(page, 0)
    assert table.read().count() == 3


def test_page_of_a_run_added_later_waits(spark, workdir):
    from gridshare.streaming.ingest import IngestBatch

    pages, runs = landed(spark)
    known = [runs.filter(F.col("run_id") != 20)]
    table = RawTable(spark, f"{workdir}/raw").ensure()
    batch = IngestBatch(table, lambda: known[0])
    batch(pages.filter(F.col("page_id") <= 3), 0)
    assert table.read().count() == 2  # the two records of page 1 share a key
    known[0] = runs
    batch(pages.filter(F.col("page_id") > 3), 1)
    batch(pages.limit(0), 2)
    expected = RawTable(spark, f"{workdir}/batch").ensure()
    incremental_load(expected, records_of(pages, runs, None), LOAD_TIME)
    assert content(table.read()) == content(expected.read())
