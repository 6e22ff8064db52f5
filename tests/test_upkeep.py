"""Stopped loads, withdrawals, erasure, ledger compaction and expiry on small made-up ledgers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import ts
from tests.test_jobs import CONTENT, _rows, _sources, _warehouse
from tillroll.operators.clean import STAMP, clean_fact, ts_literal
from tillroll.plans import jobs, upkeep
from tillroll.plans.sales_reports import rejected_sales
from tillroll.sources import fs, tables
from tillroll.streaming import jobs as streams

LATER = dt.datetime(9999, 1, 1)
VERSION = ["is_active", "valid_from", "valid_to"]


class Stop(Exception):
    pass


def run_with_stops(monkeypatch, job, every: int) -> int:
    """Run ``job`` again and again, stopped before its first, then a later write or switch, until it gets through."""
    steps = {"left": 0}

    def counted(step):
        def run(*args, **kwargs):
            if steps["left"] == 0:
                raise Stop
            steps["left"] -= 1
            return step(*args, **kwargs)
        return run

    stops = 0
    with monkeypatch.context() as patch:
        for module, name in ((tables, "write_sized"), (tables, "_point"), (fs, "write_text")):
            patch.setattr(module, name, counted(getattr(module, name)))
        while True:
            steps["left"] = stops * every
            try:
                job()
                return stops
            except Stop:
                stops += 1


def contents(wh) -> dict[str, list]:
    """Every table that a refresh maintains, without the times at which it was written."""
    spark = wh.spark
    found = {"fact": _rows(spark.table(wh.name(*jobs.FACT)))}
    for name, columns in (("customer_dim", ["c_customer_sk", "c_first_name"]), ("item_dim", ["i_item_sk", "i_category"]),
                          ("date_dim", ["d_date_sk", "d_date"])):
        found[name] = sorted(map(str, jobs.history_table(wh, name).select(*columns, *VERSION).collect()))
    found["mart"] = sorted(map(str, spark.table(wh.name(*jobs.MART)).drop("gold_update_ts", "source_max_ts").collect()))
    found["churn"] = sorted(map(str, spark.table(wh.name(*jobs.CHURN)).collect()))
    return found


def loaded(spark, label, sources):
    wh = _warehouse(spark, label)
    for day in (1, 3):
        jobs.run_pipeline(wh, sources, ts(day + 1, 0), dt.date(2024, 4, 15))
    return wh


@pytest.fixture(scope="module")
def sources(spark):
    return _sources(spark)


def test_stopped_loads_run_again_in_the_same_session(spark, sources, monkeypatch):
    wh = _warehouse(spark, "stops")
    jobs.run_pipeline(wh, sources, ts(2, 0), ts(1).date(), ("land", "fact", "dimensions"))
    stages = ("land", "fact", "dimensions")
    assert run_with_stops(monkeypatch, lambda: jobs.run_pipeline(wh, sources, ts(4, 0), ts(3).date(), stages, ["item_dim"]), 1) > 3
    assert _rows(spark.table(wh.name(*jobs.FACT))) == _rows(clean_fact(sources["store_sales"]))
    once = _warehouse(spark, "once")
    jobs.run_pipeline(once, sources, ts(4, 0), ts(3).date(), ("land", "dimensions"), ["item_dim"])
    columns = ["i_item_sk", "i_category", *VERSION]
    assert sorted(map(str, jobs.history_table(wh, "item_dim").select(*columns).collect())) == sorted(
        map(str, jobs.history_table(once, "item_dim").select(*columns).collect()))


def test_readers_during_a_switch_find_old_or_new_contents(spark, sources, monkeypatch):
    wh = _warehouse(spark, "readers")
    stages = ("land", "fact", "dimensions")
    jobs.run_pipeline(wh, sources, ts(2, 0), ts(1).date(), stages, ["item_dim"])
    seen, point = [], tables._point

    def watched(spark_, name, copy):
        for switch in (lambda: None, lambda: point(spark_, name, copy)):
            switch()
            seen.append((name, spark.table(name).count()))

    old = {name: spark.table(name).count() for name in (wh.name(*jobs.FACT), wh.name("clean", "item_dim"))}
    monkeypatch.setattr(tables, "_point", watched)
    jobs.run_pipeline(wh, sources, ts(4, 0), ts(3).date(), stages, ["item_dim"])
    for name, rows in old.items():
        assert {n for t, n in seen if t == name} == {rows, spark.table(name).count()} and len([t for t, _ in seen if t == name]) >= 2


def test_withdrawal_equals_a_load_without_the_period(spark, sources, monkeypatch):
    wh, start, end = loaded(spark, "withdraw", sources), ts(2, 0), ts(3, 0)
    stays = {n: df.filter((F.col(STAMP) < ts_literal(start)) | (F.col(STAMP) >= ts_literal(end))) for n, df in sources.items()}
    want = contents(loaded(spark, "never", stays))
    assert contents(wh) != want
    run_with_stops(monkeypatch, lambda: upkeep.withdraw_landings(wh, start, end), 7)
    assert contents(wh) == want
    for name, df in stays.items():
        assert sorted(map(str, jobs.raw_table(wh, name).collect())) == sorted(map(str, df.select(*df.columns).collect()))
    assert spark.table(wh.name(*jobs.REJECTS)).filter((F.col(STAMP) >= start) & (F.col(STAMP) < end)).count() == 0
    upkeep.withdraw_landings(wh, start, end)
    jobs.run_pipeline(wh, stays, ts(4, 0), dt.date(2024, 4, 15))
    assert contents(wh) == want
    # The same rows under a later stamp are a delivery like any other.
    again = {n: df.filter((F.col(STAMP) >= ts_literal(start)) & (F.col(STAMP) < ts_literal(end))).withColumn(STAMP, ts_literal(ts(9)))
             for n, df in sources.items()}
    jobs.run_pipeline(wh, again, ts(10, 0), dt.date(2024, 4, 15))
    assert _rows(spark.table(wh.name(*jobs.FACT))) == _rows(clean_fact(stays["store_sales"].unionByName(again["store_sales"])))


def test_erased_customers_leave_every_file(spark, sources, monkeypatch):
    wh = loaded(spark, "erase", sources)
    before = contents(wh)
    customers = spark.createDataFrame([(8,), (10,), (None,)], "c_customer_sk long")
    left = []
    run_with_stops(monkeypatch, lambda: left.append(upkeep.erase_customers(wh, customers)), 4)
    after = contents(wh)
    assert after["mart"] == before["mart"] and after["fact"] == before["fact"]
    assert after["customer_dim"] == [r for r in before["customer_dim"] if "sk=8," not in r and "sk=10," not in r]
    assert set(left[-1].values()) == {0}
    # No Parquet file below any layer names them, live or not.
    for folder in ("raw/customer_dim", "raw/_versions/customer_dim", "clean/customer_dim", "clean/_versions/customer_dim"):
        if fs.files_in(spark, f"{wh.root}/{folder}", deep=True)[0]:
            rows = spark.read.option("recursiveFileLookup", True).parquet(f"{wh.root}/{folder}")
            assert rows.filter("c_customer_sk IN (8, 10)").count() == 0
    upkeep.erase_customers(wh, customers)
    assert contents(wh) == after


def test_compacted_ledgers_are_read_once(spark, sources):
    wh = _warehouse(spark, "ledgers")
    sales = sources["store_sales"]
    first = sales.filter(F.col(STAMP) < ts_literal(ts(3, 0)))
    tables.create_table(wh, first.repartition(6).withColumn(jobs.LANDED, F.lit(202401)), "raw", "store_sales", [jobs.LANDED], sized=False)
    streams.run_until_caught_up(streams.start_rejected_sales(wh))
    count = lambda: sum(n for n, _ in tables.partition_files(spark, wh.path("raw", "store_sales")).values())
    many = count()
    assert upkeep.compact_ledgers(wh)["store_sales"] == [202401] and count() == 1 < many
    assert upkeep.compact_ledgers(wh)["store_sales"] == []
    assert sorted(map(str, jobs.raw_table(wh, "store_sales").collect())) == sorted(map(str, first.collect()))
    jobs.land_delivered(wh, {"store_sales": sales}, LATER)
    assert count() == 2
    # A month that the stream has not finished stays as it is, and the stream reads only what is new.
    assert upkeep.compact_ledgers(wh)["store_sales"] == []
    streams.run_until_caught_up(streams.start_rejected_sales(wh))
    read = spark.read.parquet(wh.path("clean", "stream_sales_rejects"))
    assert read.count() == rejected_sales(sales).count()
    jobs.load_fact(wh)
    assert _rows(spark.table(wh.name(*jobs.FACT))) == _rows(clean_fact(sales))


def test_only_old_replaced_copies_expire(spark, sources):
    wh = loaded(spark, "expire", sources)
    fact = spark.table(wh.name(*jobs.FACT))
    rows = _rows(fact)
    tables.replace_table(wh, fact, *jobs.FACT, [jobs.DATE_COL])
    young = tables.expire_replaced(wh, *jobs.FACT, dt.timedelta(hours=1))
    assert young["removed_bytes"] == 0 < young["remaining_bytes"]
    # A run that was cut off leaves a folder without a finished copy.
    fact.limit(1).write.parquet(f"{wh.root}/clean/_versions/store_sales/20200101T000000000000-aaaaaaaa")
    fs.delete(spark, f"{wh.root}/clean/_versions/store_sales/20200101T000000000000-aaaaaaaa/_SUCCESS")
    others = tables.Warehouse(spark, wh.root, wh.prefix)
    assert tables.expire_replaced(others, *jobs.FACT, dt.timedelta(0))["removed_bytes"] == 0
    wh.written.add(f"{wh.root}/clean/_versions/store_sales/20200101T000000000000-aaaaaaaa")
    old = tables.expire_replaced(wh, *jobs.FACT, dt.timedelta(0))
    assert old["removed_bytes"] > young["remaining_bytes"] and old["remaining_bytes"] == 0
    assert tables.expire_replaced(wh, *jobs.FACT, dt.timedelta(0)) == {"removed_bytes": 0, "remaining_bytes": 0}
    spark.sql(f"DROP TABLE {wh.name(*jobs.FACT)}")
    assert _rows(jobs._fact_table(wh), CONTENT) == rows
