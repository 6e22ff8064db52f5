"""Upserts move whole rows once and give the newest row per key, wherever it was before."""

from __future__ import annotations

import datetime as dt

from tests.helpers import julian, sale, sales_df, ts
from tests.test_jobs import _rows, _warehouse
from tillroll.operators import upsert
from tillroll.operators.clean import SALE_KEYS, STAMP, clean_fact, valid_typed_sales
from tillroll.plans import jobs
from tillroll.sources.tables import live_folders

D1, D2 = julian(dt.date(2023, 12, 1)), julian(dt.date(2023, 12, 2))
PART = jobs.DATE_COL


def _merged(rows, held=None):
    located = upsert.locate_newest(rows, SALE_KEYS, PART, STAMP, held)
    return upsert.merge_partitions(rows, located, SALE_KEYS, PART, STAMP, held)


def test_newest_row_wins_across_dates_and_tasks(spark, monkeypatch):
    # Made-up sales: corrections, a sale that moves to another date and back, and equal stamps.
    first = sales_df(spark, [sale(1, 1, 1, "1.00", ts(1), D1), sale(2, 1, 1, "1.00", ts(1), D1), sale(3, 2, 1, None, ts(1), D2)])
    later = sales_df(spark, [sale(1, 1, 2, "2.00", ts(2), D2), sale(1, 1, 3, "3.00", ts(3), D1), sale(2, 1, 1, "1.00", ts(2), D2),
                             sale(2, 1, 5, "5.00", ts(2), D1), sale(3, 2, 1, None, ts(3), D2), sale(4, 4, 1, "1.00", ts(3), D2)])
    want = {(r.ss_item_sk, r[PART], r.ss_quantity) for r in clean_fact(first.union(later)).collect()}
    for size in (upsert.ROWS_PER_TASK, 1):
        monkeypatch.setattr(upsert, "ROWS_PER_TASK", size)
        held = _merged(valid_typed_sales(first)).drop("_changed")
        got = _merged(valid_typed_sales(later), held).collect()
        assert {(r.ss_item_sk, r[PART], r.ss_quantity) for r in got} == want and len(got) == len(want)
        # A sale that was sent again unchanged keeps its stamp.
        assert {r.ss_item_sk: r[STAMP] for r in got if not r._changed} == {3: ts(1)}


def test_whole_rows_are_shuffled_once(spark):
    rows = valid_typed_sales(sales_df(spark, [sale(1, 1, 1, "1.00", ts(1), D1)]))
    located = upsert.locate_newest(rows, SALE_KEYS, PART, STAMP).localCheckpoint()
    plan = upsert.merge_partitions(rows, located, SALE_KEYS, PART, STAMP, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_dates_are_dealt_to_tasks_by_their_rows(spark, monkeypatch):
    # Made-up sales: 120 lines on 40 dates.
    rows = valid_typed_sales(sales_df(spark, [sale(i, i, 1, "1.00", ts(1), D1 + i % 40) for i in range(120)]))
    located = upsert.locate_newest(rows, SALE_KEYS, PART, STAMP).localCheckpoint()
    monkeypatch.setattr(upsert, "ROWS_AT_ONCE", 10)
    merged = upsert.merge_partitions(rows, located, SALE_KEYS, PART, STAMP)
    assert f"hashpartitioning({PART}" in (plan := merged._jdf.queryExecution().executedPlan().toString())
    assert ", 12), REPARTITION_BY_NUM" in plan and merged.count() == 120


def test_known_sales_sent_again_rewrite_nothing(spark):
    wh, sales = _warehouse(spark, "again"), [sale(i, i, 1, "1.00", ts(1), D1 + i % 2) for i in range(6)]
    jobs.create_fact(wh, valid_typed_sales(sales_df(spark, sales)), ts(1))
    rows, folders = _rows(jobs._fact_table(wh)), live_folders(spark, wh.path(*jobs.FACT))
    again = valid_typed_sales(sales_df(spark, [(*s[:-1], ts(2)) for s in sales]))
    assert jobs.apply_fact_batch(wh, jobs._fact_table(wh), again, ts(2)) == []
    one = valid_typed_sales(sales_df(spark, [(*s[:-1], ts(3)) for s in sales[1:]] + [sale(0, 0, 9, "9.00", ts(3), D1)]))
    assert jobs.apply_fact_batch(wh, jobs._fact_table(wh), one, ts(3)) == [D1]
    now = live_folders(spark, wh.path(*jobs.FACT))
    assert [d for d in folders if folders[d] != now[d]] == [f"{PART}={D1}"] and len(_rows(jobs._fact_table(wh))) == len(rows)


def test_only_fact_rows_on_the_receipts_of_a_batch_are_compared(spark, monkeypatch):
    # Made-up sales: one line on each of 300 receipts; the batch speaks of the first, the last and a new one.
    held = valid_typed_sales(sales_df(spark, [sale(1, t, 1, "1.00", ts(1), D1) for t in range(-50, 250)]))
    batch = valid_typed_sales(sales_df(spark, [sale(2, t, 1, "1.00", ts(2), D2) for t in (-50, 63, 64, 249, 900)]))
    near = jobs.on_tickets_of(held, batch)
    assert near.columns == held.columns
    assert sorted(r.ss_ticket_number for r in near.collect()) == [-50, 63, 64, 249]
    assert jobs.on_tickets_of(held, batch.filter("false")) is None
    # Receipts too scattered to be sent around only limit the range.
    monkeypatch.setattr(jobs, "BROADCAST_BLOCKS", 1)
    assert jobs.on_tickets_of(held, batch).count() == 300
    located = upsert.locate_newest(batch, SALE_KEYS, PART, STAMP, held).collect()
    assert {(r[PART], r._rows) for r in located} == {(D2, 5)}
