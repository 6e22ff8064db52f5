"""Laws of the incremental jobs on small hand-made ledgers.

The ledgers below are made up for the tests: a few sales lines over three
daily deliveries with a correction, a re-dated sale, an identical re-send,
an invalid twin and a keyless row, plus matching items, dates and customers.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    CUSTOMER_SCHEMA,
    DATE_SCHEMA,
    ITEM_SCHEMA,
    customer,
    date_row,
    item,
    julian,
    sale,
    sales_df,
    ts,
)
from tillroll.operators.clean import clean_fact
from tillroll.plans import jobs
from tillroll.plans.maintenance import reattach_all
from tillroll.plans.marts import churn_list, current_date_lookup, date_history, item_history, monthly_category_totals
from tillroll.plans.marts import current_item_lookup, customer_history
from tillroll.session import new_warehouse_root
from tillroll.sources.tables import Warehouse, partition_files

D1, D2, D3 = dt.date(2023, 12, 1), dt.date(2023, 12, 2), dt.date(2023, 11, 15)
CONTENT = ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number", "ss_quantity",
           "ss_sales_price", "ss_net_paid"]


def _sales(spark):
    return sales_df(spark, [
        sale(1, 100, 2, "4.00", ts(1), julian(D1)),
        sale(1, 100, 2, "4.00", ts(1), julian(D1)),          # exact repeat in the delivery
        sale(2, 100, 1, None, ts(1), julian(D1)),             # NULL net paid
        sale(3, 101, 5, "9.00", ts(1), julian(D2), customer=8),
        sale(1, 100, 3, "6.00", ts(2), julian(D1)),           # correction
        sale(3, 101, 5, "9.00", ts(2), julian(D3), customer=8),  # re-dated to another partition
        sale(2, 100, 1, None, ts(3), julian(D1)),             # identical re-send
        sale(4, 102, 0, "1.00", ts(3), julian(D2)),           # invalid only
        sale(5, None, 1, "1.00", ts(3), julian(D2)),          # keyless
        sale(6, 103, 2, "2.00", ts(3), julian(D2), customer=9),
        sale(6, 103, 0, "0.00", ts(3), julian(D2), customer=9),  # invalid twin
    ])


def _sources(spark):
    items = spark.createDataFrame([item(1, "Toys", ts(1)), item(2, None, ts(1)), item(3, "Food", ts(1)),
                                   item(1, "Games", ts(3)), item(6, "Food ", ts(2))], ITEM_SCHEMA)
    dates = spark.createDataFrame([date_row(d, ts(1)) for d in (D1, D2, D3)], DATE_SCHEMA)
    custs = spark.createDataFrame([customer(7, "Ann", ts(1)), customer(8, "Bo", ts(1)),
                                   customer(9, "Cy", ts(2)), customer(10, "Di", ts(3))], CUSTOMER_SCHEMA)
    return {"store_sales": _sales(spark), "customer_dim": custs, "item_dim": items, "date_dim": dates}


def _warehouse(spark, label):
    wh = Warehouse(spark, new_warehouse_root(spark, label), prefix=f"t{uuid.uuid4().hex[:6]}_")
    wh.ensure_namespaces()
    return wh


def _rows(df, cols=CONTENT):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("splits", [[3], [1, 2, 3], [2, 3]])
def test_any_split_into_runs_equals_full_recompute(spark, splits):
    wh = _warehouse(spark, "split")
    src = {"store_sales": _sales(spark)}
    for day in splits:
        jobs.run_pipeline(wh, src, ts(day + 1, 0), dt.date(2024, 1, day), stages=("land", "fact"))
    fact = spark.table(wh.name(*jobs.FACT))
    assert _rows(fact) == _rows(clean_fact(_sales(spark)))
    assert fact.filter("ss_item_sk = 2").first().bronze_ingestion_ts == (ts(1) if splits[0] < 3 else ts(3))


def test_rerun_changes_nothing_and_redated_sale_leaves_partition(spark):
    wh = _warehouse(spark, "rerun")
    src = {"store_sales": _sales(spark)}
    jobs.run_pipeline(wh, src, ts(2, 0), dt.date(2024, 1, 1), stages=("land", "fact"))
    assert f"ss_sold_date_sk={julian(D2)}" in partition_files(spark, wh.path(*jobs.FACT))
    jobs.run_pipeline(wh, src, ts(4, 0), dt.date(2024, 1, 3), stages=("land", "fact"))
    before = _rows(spark.table(wh.name(*jobs.FACT)), CONTENT + ["bronze_ingestion_ts", "silver_ingestion_ts"])
    # Ticket 101 moved from D2 to D3, and no valid row is left on D2 but item 6's.
    dirs = partition_files(spark, wh.path(*jobs.FACT))
    assert f"ss_sold_date_sk={julian(D3)}" in dirs
    assert spark.table(wh.name(*jobs.FACT)).filter(f"ss_sold_date_sk = {julian(D2)}").count() == 1
    assert jobs.load_fact(wh) is False                      # nothing new: skipped
    jobs.run_pipeline(wh, src, ts(4, 0), dt.date(2024, 1, 3), stages=("land", "fact"))
    after = _rows(spark.table(wh.name(*jobs.FACT)), CONTENT + ["bronze_ingestion_ts", "silver_ingestion_ts"])
    assert before == after
    assert spark.table(wh.name("raw", "store_sales")).count() == _sales(spark).count()
    rejects = spark.table(wh.name(*jobs.REJECTS))
    assert rejects.count() == 3


def test_dimension_loads_equal_full_histories(spark):
    wh = _warehouse(spark, "dims")
    src = _sources(spark)
    for day in (1, 2, 3):
        jobs.run_pipeline(wh, src, ts(day + 1, 0), dt.date(2024, 1, day), stages=("land", "dimensions"))
    for name, hist in (("item_dim", item_history), ("customer_dim", customer_history), ("date_dim", date_history)):
        got = spark.table(wh.name("clean", name))
        want = hist(src[name])
        cols = want.columns
        assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        assert got.filter("is_active").groupBy(cols[0]).count().filter("count > 1").count() == 0


def test_daily_pipeline_marts_equal_recompute_and_rerun_is_stable(spark):
    wh = _warehouse(spark, "daily")
    src = _sources(spark)
    for day in (1, 2, 3):
        jobs.run_pipeline(wh, src, ts(day + 1, 0), dt.date(2024, 1, day))
    fact = clean_fact(src["store_sales"])
    want = monthly_category_totals(fact, current_date_lookup(date_history(src["date_dim"])),
                                   current_item_lookup(item_history(src["item_dim"])))
    mart = spark.table(wh.name(*jobs.MART)).select(*want.columns)
    assert sorted(map(tuple, mart.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    cur = customer_history(src["customer_dim"]).filter("is_active").select(
        "c_customer_sk", "c_first_name", "c_last_name", "c_email_address")
    churn_want = churn_list(cur, fact, current_date_lookup(date_history(src["date_dim"])), dt.date(2024, 1, 3))
    churn = sorted(map(tuple, spark.table(wh.name(*jobs.CHURN)).select(*churn_want.columns).collect()), key=str)
    assert churn == sorted(map(tuple, churn_want.collect()), key=str)
    before = sorted(map(tuple, spark.table(wh.name(*jobs.MART)).drop("gold_update_ts").collect()), key=str)
    jobs.run_pipeline(wh, src, ts(4, 0), dt.date(2024, 1, 3))
    jobs.run_pipeline(wh, src, ts(2, 0), dt.date(2024, 1, 1))     # replaying an old day changes nothing
    after = sorted(map(tuple, spark.table(wh.name(*jobs.MART)).drop("gold_update_ts").collect()), key=str)
    assert before == after
    assert sorted(map(tuple, spark.table(wh.name(*jobs.CHURN)).select(*churn_want.columns).collect()),
                  key=str) == churn


def test_reattach_after_catalog_loss_adds_nothing_twice(spark):
    wh = _warehouse(spark, "lost")
    src = _sources(spark)
    jobs.run_pipeline(wh, src, ts(4, 0), dt.date(2024, 1, 3))
    counts = {t.name: spark.table(f"{wh.db('raw')}.{t.name}").count() for t in spark.catalog.listTables(wh.db("raw"))}
    fact_rows = spark.table(wh.name(*jobs.FACT)).count()
    for layer in ("raw", "clean", "marts"):
        for t in spark.catalog.listTables(wh.db(layer)):
            spark.sql(f"DROP TABLE {wh.db(layer)}.{t.name}")
    found = reattach_all(wh)
    assert wh.name(*jobs.FACT) in found and wh.name(*jobs.MART) in found
    assert {n: spark.table(wh.name("raw", n)).count() for n in counts} == counts
    assert spark.table(wh.name(*jobs.FACT)).count() == fact_rows
    jobs.run_pipeline(wh, src, ts(4, 0), dt.date(2024, 1, 3))
    assert spark.table(wh.name(*jobs.FACT)).count() == fact_rows
    assert {n: spark.table(wh.name("raw", n)).count() for n in counts} == counts


def test_ingest_stamps_each_run_and_keeps_old_rows(spark):
    wh = _warehouse(spark, "ingest")
    src = {"store_sales": _sales(spark).drop("bronze_ingestion_ts")}
    jobs.ingest_tables(wh, src, dt.datetime(2027, 1, 1))
    spark.sql(f"DROP TABLE {wh.name('raw', 'store_sales')}")       # catalog entry lost between runs
    jobs.ingest_tables(wh, src, dt.datetime(2027, 1, 2))
    raw = spark.table(wh.name("raw", "store_sales"))
    assert raw.count() == 2 * src["store_sales"].count()
    assert sorted(r[0] for r in raw.groupBy("bronze_ingestion_ts").count().select("count").collect()) == [11, 11]
    assert raw.filter(F.col("ss_ticket_number").isNull()).count() == 2
