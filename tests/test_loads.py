"""Loading into the raw table: insert-if-absent, append, incremental load and
backfill from landed pages, and their replay after a restart."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridshare.plans.cycle import refresh_cycle

from gridshare.plans.loads import (historical_backfill, incremental_load, insert_if_absent,
                                   key_anti_join, load_report, newest_fetch, records_in,
                                   records_of, slice_name)
from gridshare.plans.staging import stg_energy_data
from gridshare.schemas import FEED_PAGE_SCHEMA
from gridshare.sinks.raw_table import SLICE, RawTable
from gridshare.sinks.warehouse import Warehouse
from gridshare.sources.pages import arriving_records
from gridshare.streaming.ingest import IngestBatch
from tests.golden import GOLDEN_ROWS, golden_raw

LOAD_TIME = dt.datetime(2024, 4, 2)


def table_at(spark, folder, seed=None) -> RawTable:
    return RawTable(spark, f"{folder}/raw", seed=seed).ensure()


def test_insert_if_absent_into_empty_table(spark, raw, workdir):
    table = table_at(spark, workdir)
    assert insert_if_absent(table, raw) == 13
    stored_ids = sorted(r["id"] for r in table.read().collect())
    assert stored_ids == [i for i in range(1, 15) if i != 2]


def test_replaying_a_batch_only_repeats_null_keys(spark, raw, workdir):
    table = table_at(spark, workdir)
    insert_if_absent(table, raw)
    staged_before = sorted(stg_energy_data(table.read()).collect())
    assert insert_if_absent(table, raw) == 2
    assert table.read().count() == 15
    assert sorted(stg_energy_data(table.read()).collect()) == staged_before


def test_revised_value_is_ignored(spark, raw, workdir):
    table = table_at(spark, workdir)
    insert_if_absent(table, raw)
    revision = golden_raw(spark, [(99, "2024-01-31", "CISO", "SUN", "Solar", "Pacific", 999)])
    assert insert_if_absent(table, revision) == 0
    staged = {r["id"]: r["amt_energy"] for r in stg_energy_data(table.read()).collect()}
    assert staged["31_01_2024_CISO_SUN_Pacific"] == 100


def test_insert_checks_keys_already_in_the_seed(spark, raw, workdir):
    seed = raw.filter(F.col("id") <= 6)
    table = table_at(spark, workdir, seed=seed)
    rest = raw.filter(F.col("id") > 6)
    assert insert_if_absent(table, rest) == 8
    assert table.read().count() == 14


def test_append_twice_keeps_duplicates(spark, raw, workdir):
    table = table_at(spark, workdir)
    table.append(raw)
    table.append(raw)
    assert table.read().count() == 28
    assert stg_energy_data(table.read()).count() == 12


def test_key_anti_join_null_rules(spark, raw):
    stored = raw.filter(F.col("id").isin(1, 13))
    batch = raw.filter(F.col("id").isin(2, 3, 14))
    assert sorted(r["id"] for r in key_anti_join(batch, stored).collect()) == [3, 14]


# ---- loads from landed pages -------------------------------------------------------

RUNS = ("run_id bigint, kind string, started_at timestamp_ntz, as_of date, "
        "backfill_start date, respondents array<string>, fueltypes array<string>, "
        "page_length int, status string")


def rec(period, resp, fuel, value, zone="Pacific"):
    return {"period": period, "respondent": resp, "respondent-name": f"Operator {resp}",
            "fueltype": fuel, "type-name": fuel.title(), "timezone": zone,
            "timezone-description": zone, "value": value, "value-units": "megawatthours"}


def page(page_id, run_id, start, end, records, fetched, status=200):
    body = json.dumps({"response": {"total": len(records), "offset": 0, "data": records}})
    return (page_id, run_id, start, end, 0, fetched, status, body)


def landed(spark):
    """Made-up landed pages of one backfill run (two month slices) and two
    overlapping incremental polls."""
    t = dt.datetime
    pages = [
        page(1, 10, "2024-01-01", "2024-01-31",
             [rec("2024-01-31", "CISO", "SUN", "5"), rec("2024-01-31", "CISO", "SUN", "6",
                                                         zone="Eastern")], t(2024, 2, 1)),
        page(2, 10, "2024-02-01", "2024-02-29",
             [rec("2024-02-01", "CISO", "SUN", "7")], t(2024, 2, 1, 0, 1)),
        page(3, 20, "2024-02-01", "2024-03-01",
             [rec("2024-03-01", "CISO", "WND", "9"), rec("2024-02-01", "CISO", "SUN", "8"),
              rec(None, "CISO", "SUN", "1")], t(2024, 3, 1)),
        page(4, 21, "2024-02-02", "2024-03-02",
             [rec("2024-03-02", "CISO", "WND", "3"), rec("2024-03-01", "CISO", "WND", "99"),
              rec(None, "CISO", "SUN", "1")], t(2024, 3, 2)),
        page(5, 21, "2024-02-02", "2024-03-02", [], t(2024, 3, 2)),
    ]
    runs = [(10, "backfill", t(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 1, 1),
             ["CISO"], ["SUN"], 5000, "success"),
            (20, "incremental", t(2024, 3, 1), dt.date(2024, 3, 1), None,
             ["CISO"], ["SUN", "WND"], 5000, "success"),
            (21, "incremental", t(2024, 3, 2), dt.date(2024, 3, 2), None,
             ["CISO"], ["SUN", "WND"], 5000, "success")]
    return spark.createDataFrame(pages, FEED_PAGE_SCHEMA), spark.createDataFrame(runs, RUNS)


def test_backfill_then_incremental(spark, workdir):
    pages, runs = landed(spark)
    table = table_at(spark, workdir)
    assert historical_backfill(table, records_of(pages, runs, "backfill"), LOAD_TIME) == 3
    written = incremental_load(table, records_of(pages, runs, "incremental"), LOAD_TIME)
    # new: (03-01, WND) first as 9, (03-02, WND), and both NULL-period records
    assert written == 4
    rows = table.read().orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, 8))
    values = {(r["period"], r["fueltype"]): r["value"] for r in rows if r["period"]}
    assert values[(dt.datetime(2024, 3, 1), "WND")] == 9
    assert values[(dt.datetime(2024, 2, 1), "SUN")] == 7


def test_backfill_restart_skips_loaded_pages(spark, workdir):
    pages, runs = landed(spark)
    table = table_at(spark, workdir)
    records = records_of(pages, runs, "backfill")
    first = records.filter(F.col("page_id") == 1)
    assert historical_backfill(table, first, LOAD_TIME) == 2
    assert historical_backfill(table, records, LOAD_TIME) == 1
    assert table.read().count() == 3


def test_new_ids_continue_above_seed(spark, raw, workdir):
    pages, runs = landed(spark)
    table = table_at(spark, workdir, seed=raw)
    incremental_load(table, records_of(pages, runs, "incremental"), LOAD_TIME)
    new_ids = sorted(r["id"] for r in table.stored().collect())
    assert new_ids == [15, 16, 17, 18, 19]
    assert len(GOLDEN_ROWS) == 14


def test_ids_never_repeat_after_inserting_low_ids(spark, raw, workdir):
    pages, runs = landed(spark)
    table = table_at(spark, workdir, seed=raw.filter(F.col("id") > 10))
    insert_if_absent(table, raw.filter(F.col("id") <= 5))
    incremental_load(table, records_of(pages, runs, "incremental"), LOAD_TIME)
    ids = [r["id"] for r in table.read().collect()]
    assert len(set(ids)) == len(ids)
    assert max(ids) > 14


def test_report_counts_offered_and_written_records_per_run(spark, workdir):
    pages, runs = landed(spark)
    table = table_at(spark, workdir)
    incremental_load(table, records_of(pages, runs, "incremental"), LOAD_TIME)
    # run 22 offers only a record that run 20 has brought already
    again = spark.createDataFrame([page(9, 22, "2024-03-01", "2024-03-01",
                                        [rec("2024-03-01", "CISO", "WND", "1")],
                                        dt.datetime(2024, 3, 3))], FEED_PAGE_SCHEMA)
    more = runs.limit(1).withColumn("run_id", F.lit(22).cast("bigint")) \
        .withColumn("kind", F.lit("incremental"))
    later = records_of(again, more, "incremental")
    assert incremental_load(table, later, LOAD_TIME) == 0
    every = records_of(pages, runs, "incremental").unionByName(later)
    assert sorted(map(tuple, load_report(table, every).collect())) == [
        (20, 3, 3), (21, 3, 2), (22, 1, 0)]


def test_stopped_backfill_continues_with_the_missing_slices(spark, workdir, monkeypatch):
    pages, runs = landed(spark)
    table = table_at(spark, workdir)
    replace = RawTable.replace_slice

    def stop_in_february(self, rows, name, *args):
        if "2024-02-01" in name:
            raise RuntimeError("stopped")
        return replace(self, rows, name, *args)

    monkeypatch.setattr(RawTable, "replace_slice", stop_in_february)
    with pytest.raises(RuntimeError, match="stopped"):
        historical_backfill(table, records_of(pages, runs, "backfill"), LOAD_TIME)
    assert table.read().count() == 2
    monkeypatch.undo()
    assert historical_backfill(table, records_of(pages, runs, "backfill"), LOAD_TIME) == 1
    assert table.read().count() == 3


# ---- runs that are fetched again ---------------------------------------------------

def fetched(spark, records, hour, page_id=1, end="2024-01-31", run=10):
    """A made-up page, as it came at an hour of the day."""
    return spark.createDataFrame([page(page_id, run, "2024-01-01", end, records,
                                       dt.datetime(2024, 4, 1, hour))], FEED_PAGE_SCHEMA)


FIRST = [rec("2024-01-02", "CISO", "SUN", "2"), rec("2024-01-01", "CISO", "SUN", "1")]
AGAIN = [rec("2024-01-03", "CISO", "SUN", "3"), *FIRST]


def values(table):
    return sorted(((r["period"].day if r["period"] else 0, r["value"])
                   for r in table.read().collect()))


def test_a_slice_fetched_again_replaces_its_rows(spark, workdir):
    table = table_at(spark, workdir)
    other = fetched(spark, [rec("2024-01-09", "CISO", "SUN", "9")], 1, page_id=2, end="2024-01-09")

    def load(pages):
        return historical_backfill(table, arriving_records(pages), LOAD_TIME)

    assert load(fetched(spark, [*FIRST, rec(None, "CISO", "SUN", "0")], 1).union(other)) == 4
    assert values(table) == [(0, 0), (1, 1), (2, 2), (9, 9)]
    assert load(fetched(spark, AGAIN, 2)) == 3
    assert values(table) == [(1, 1), (2, 2), (3, 3), (9, 9)]  # none left without a day
    assert load(fetched(spark, AGAIN, 2)) == 0
    # Both fetches landed together: the newest counts.
    assert load(fetched(spark, FIRST, 1).union(fetched(spark, AGAIN, 2))) == 0
    assert values(table) == [(1, 1), (2, 2), (3, 3), (9, 9)]
    assert len({r["id"] for r in table.read().collect()}) == 4


def test_finding_the_newest_fetch_parses_bodies_once(spark):
    pages = fetched(spark, FIRST, 1).union(fetched(spark, AGAIN, 2))
    records = arriving_records(pages.repartition(2))
    newest = newest_fetch(records)
    assert sorted(r["value"] for r in newest.collect()) == [1, 2, 3]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (records, newest)]
    assert plans[0].count("Generate posexplode") == plans[1].count("Generate posexplode") == 1


def test_records_of_unknown_page_or_time_are_loaded(spark, workdir):
    records = arriving_records(fetched(spark, AGAIN, 1))
    for i, column in enumerate(("page_id", "fetched_at")):
        table = table_at(spark, f"{workdir}/{i}")
        unknown = records.withColumn(column, F.lit(None).cast(records.schema[column].dataType))
        assert historical_backfill(table, unknown, LOAD_TIME) == 3
        assert values(table) == [(1, 1), (2, 2), (3, 3)]


def test_choosing_pages_does_not_move_their_records(spark):
    records = arriving_records(fetched(spark, AGAIN, 1)).withColumn(SLICE, slice_name())
    records = records.unionByName(records.withColumn("page_id", F.lit(2).cast("bigint"))).checkpoint()
    pages = records.filter("page_id = 1").select(SLICE, "page_id", "fetched_at").distinct()
    chosen = records_in(records, pages.withColumn("of_group", F.lit(0)).checkpoint())
    assert [r["page_id"] for r in chosen.collect()] == [1, 1, 1]
    assert "Exchange hashpartitioning" not in chosen._jdf.queryExecution().executedPlan().toString()


def test_later_pages_of_one_fetch_join_their_slice(spark, workdir):
    table = table_at(spark, workdir)
    second = fetched(spark, [rec("2024-01-01", "CISO", "WND", "5")], 1, page_id=2)
    for pages, new in ((fetched(spark, AGAIN, 1), 3), (second, 1), (second, 0)):
        assert historical_backfill(table, arriving_records(pages), LOAD_TIME) == new
    assert values(table) == [(1, 1), (1, 5), (2, 2), (3, 3)]


def test_a_failed_repeat_leaves_the_slice(spark, workdir):
    table = table_at(spark, workdir)
    historical_backfill(table, arriving_records(fetched(spark, FIRST, 1)), LOAD_TIME)
    broken = table.stored().withColumn("value", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(Exception, match="broken"):
        table.replace_slice(broken, "10_2024-01-01_2024-01-31")
    assert values(table) == [(1, 1), (2, 2)]


def test_polls_find_what_a_repeated_fetch_adds(spark, workdir):
    runs = landed(spark)[1].filter("run_id = 20")
    stream, cycle = table_at(spark, f"{workdir}/stream"), table_at(spark, f"{workdir}/cycle")
    for i, (records, hour) in enumerate([(FIRST, 1), (AGAIN, 2), (AGAIN, 2)]):
        pages = fetched(spark, records, hour, run=20)
        IngestBatch(stream, runs)(pages, i)
        refresh_cycle(cycle, Warehouse(spark, f"{workdir}/marts"), pages, runs)
        days = [(r, r) for r in range(1, len(records) + 1)]
        assert values(stream) == values(cycle) == days
