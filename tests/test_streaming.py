"""Streams stop and restart from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import uuid

from tests.helpers import CUSTOMER_SCHEMA, customer, julian, sale, sales_df, ts
from tillroll.operators.clean import clean_fact
from tillroll.plans import jobs
from tillroll.plans.dimension_reports import history_of
from tillroll.plans.sales_reports import rejected_sales
from tillroll.session import new_warehouse_root
from tillroll.sources.tables import Warehouse
from tillroll.streaming import jobs as streams


def _warehouse(spark, label):
    wh = Warehouse(spark, new_warehouse_root(spark, label), prefix=f"t{uuid.uuid4().hex[:6]}_")
    wh.ensure_namespaces()
    return wh


def _sales(spark):
    # Made-up deliveries: a correction, a late older row landing last, and rejects.
    d = julian(dt.date(2023, 12, 1))
    return sales_df(spark, [
        sale(1, 10, 2, "2.00", ts(1), d), sale(2, 10, 0, "0.00", ts(1), d),
        sale(1, 10, 4, "4.00", ts(2), d), sale(3, 11, 1, None, ts(2), d), sale(4, None, 1, "1.00", ts(2), d),
        sale(1, 10, 9, "9.00", ts(1, 1), d),   # an older delivery of the key, landed after the correction
        sale(3, 11, 1, None, ts(3), d),
    ])


def test_sales_stream_restarts_without_loss_or_repeats(spark):
    wh = _warehouse(spark, "stream")
    src = _sales(spark)
    jobs.land_delivered(wh, {"store_sales": src.filter("bronze_ingestion_ts < '2024-01-01 03:00:00'")}, ts(3, 0))
    streams.run_until_caught_up(streams.start_sales_to_fact(wh))
    streams.run_until_caught_up(streams.start_rejected_sales(wh))
    # Stop, land more (including an older row), restart from the same checkpoints.
    late = src.filter("bronze_ingestion_ts >= '2024-01-01 03:00:00' OR bronze_ingestion_ts = '2024-01-01 01:00:00'")
    jobs.append_landing(wh, "store_sales", late)
    streams.run_until_caught_up(streams.start_sales_to_fact(wh))
    streams.run_until_caught_up(streams.start_rejected_sales(wh))
    streams.run_until_caught_up(streams.start_rejected_sales(wh))   # nothing new: no repeats
    cols = ["ss_item_sk", "ss_ticket_number", "ss_quantity", "ss_net_paid", "bronze_ingestion_ts"]
    got = sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).select(*cols).collect()))
    want = sorted(map(tuple, clean_fact(src).select(*cols).collect()))
    assert got == want
    quarantined = spark.read.parquet(wh.path("clean", "stream_sales_rejects"))
    assert quarantined.count() == rejected_sales(src).count() == 2


def test_stream_takes_many_small_files_at_once(spark):
    src = sales_df(spark, [sale(i % 3, i, 1 + i, "2.00", dt.datetime(2024, 1 + i % 6, 2), julian(dt.date(2023, 12, 1)))
                           for i in range(12)])
    facts, batches = [], []
    for size in (streams.MICRO_BATCH_BYTES, 1):
        wh = _warehouse(spark, "sizes")
        jobs.append_landing(wh, "store_sales", src)     # a file for each of six months
        query = streams.start_sales_to_fact(wh, size)
        streams.run_until_caught_up(query)
        batches.append(sum(p["numInputRows"] > 0 for p in query.recentProgress))
        facts.append(sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).drop(jobs.SILVER).collect())))
    assert batches == [1, 6] and facts[0] == facts[1] and len(facts[0]) == 12


def test_customer_stream_equals_batch_history(spark):
    wh = _warehouse(spark, "cstream")
    rows = [customer(1, "Ann", ts(1)), customer(2, "Bo", ts(1)), customer(1, "Ann ", ts(2)),
            customer(1, "Ann", ts(3)), customer(2, "Bo", ts(3)), customer(None, "X", ts(3))]
    src = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    for day in (1, 2, 3):
        jobs.land_delivered(wh, {"customer_dim": src}, ts(day + 1, 0))
        streams.run_until_caught_up(streams.start_customer_history(wh))
    streams.run_until_caught_up(streams.start_customer_history(wh))
    want = history_of(src, "c_customer_sk")
    got = spark.table(wh.name("clean", "customer_dim")).select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.filter("is_active").count() == 2
