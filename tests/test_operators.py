"""Edge cases of the operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import CUSTOMER_SCHEMA, ITEM_SCHEMA, customer, item, sale, sales_df, ts
from tillroll.functions.rows import greatest_row
from tillroll.functions.rules import CHURNED, NEVER_ORDERED, recency_status, reject_reason
from tillroll.operators.aggregate import filter_lapsed, sum_by_group
from tillroll.operators.clean import clean_fact, enforce_types, typed_sales
from tillroll.operators.history import build_history, delivery_rows, merge_scd2, version_changes, versions_as_of
from tillroll.operators.incremental import FLOOR_TS, extract_incremental, watermark_value
from tillroll.operators.merge import merge_additive, merge_upsert


def test_greatest_row_ranks_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "z"), (1, 5, None), (1, 5, "a"), (2, None, None), (2, None, "x")],
                               "k int, a int, s string")
    got = sorted(tuple(r) for r in greatest_row(df, ["k"]).collect())
    assert got == [(1, 5, "a"), (2, None, "x")]


def test_typing_fails_on_overflow_and_can_null_instead(spark):
    df = spark.createDataFrame([(1, 2**31), (2, None)], "id int, ss_item_sk bigint")
    with pytest.raises(Exception, match="does not fit"):
        enforce_types(df, {"ss_item_sk": "int"}).collect()
    got = enforce_types(df, {"ss_item_sk": "int"}, on_error="null").orderBy("id").collect()
    assert [r.ss_item_sk for r in got] == [None, None]


def test_validation_rules_and_first_reject_reason(spark):
    rows = [
        sale(1, 1, 3, "5.00", ts(1)),                   # valid
        sale(1, 2, 3, None, ts(1), price="0.00"),        # zero price, NULL net paid: still valid
        sale(1, 3, 3, "1.00", ts(1), price="-1.00"),     # negative price: valid
        sale(1, 4, 0, "1.00", ts(1)),                    # bad quantity
        sale(1, 5, -1, "1.00", ts(1)),                   # bad quantity
        sale(1, 6, None, "1.00", ts(1)),                 # bad quantity
        sale(1, None, 2, "1.00", ts(1)),                 # null ticket
        sale(1, 7, 2, "1.00", ts(1), price=None),        # null price
        sale(1, 8, 2, "1.00", ts(1), date_sk=None, customer=None),  # date checked first
    ]
    df = sales_df(spark, rows)
    got = {r.ss_ticket_number: r.reason for r in df.select("ss_ticket_number", reject_reason().alias("reason")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "bad_quantity", 5: "bad_quantity", 6: "bad_quantity",
                   None: "null_ticket", 7: "null_price", 8: "null_date"}
    assert sorted(r.ss_ticket_number for r in clean_fact(df).collect()) == [1, 2, 3]


def test_invalid_twin_never_takes_the_key(spark):
    # The newer row is invalid (quantity 0); the valid one must survive.
    df = sales_df(spark, [sale(1, 1, 3, "3.00", ts(1)), sale(1, 1, 0, "0.00", ts(2))])
    assert [r.ss_quantity for r in clean_fact(df).collect()] == [3]


def test_newest_stamp_wins_then_greatest_row(spark):
    df = sales_df(spark, [sale(1, 1, 3, "3.00", ts(1)), sale(1, 1, 5, "5.00", ts(2)), sale(1, 1, 4, "9.00", ts(2))])
    r = clean_fact(df).collect()[0]
    assert (r.ss_quantity, r.ss_net_paid) == (5, Decimal("5.00"))


def test_watermark_floor_and_strict_extraction(spark):
    assert watermark_value(spark, None, "bronze_ingestion_ts") == FLOOR_TS
    empty = sales_df(spark, [])
    assert watermark_value(spark, empty, "bronze_ingestion_ts") == FLOOR_TS
    df = sales_df(spark, [sale(1, 1, 1, "1.00", ts(1)), sale(1, 2, 1, "1.00", ts(2))])
    assert watermark_value(spark, df, "bronze_ingestion_ts") == ts(2)
    # A row stamped exactly at the watermark is not extracted.
    assert [r.ss_ticket_number for r in extract_incremental(df, "bronze_ingestion_ts", ts(1)).collect()] == [2]


def _items(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def test_scd2_changed_absent_new_and_unchanged_keys(spark):
    first = delivery_rows(_items(spark, [item(1, "A", ts(1)), item(3, "C", ts(1))]), "i_item_sk")
    hist = build_history(first, "i_item_sk")
    batch = delivery_rows(_items(spark, [item(1, "B", ts(2)), item(2, "N", ts(2)), item(3, "C", ts(2))]),
                          "i_item_sk")
    nxt = merge_scd2(hist, batch, "i_item_sk")
    rows = {(r.i_item_sk, r.i_category): (r.is_active, r.valid_from, r.valid_to) for r in nxt.collect()}
    assert rows == {
        (1, "A"): (False, ts(1), ts(2)),   # changed key: closed where the new version starts
        (1, "B"): (True, ts(2), None),
        (2, "N"): (True, ts(2), None),     # new key: exactly one active row
        (3, "C"): (True, ts(1), None),     # unchanged re-send: no new version
    }
    every = merge_scd2(hist, batch, "i_item_sk", every_arrival=True)
    assert every.filter("i_item_sk = 3").count() == 2
    assert every.filter("is_active").groupBy("i_item_sk").count().filter("count > 1").count() == 0


def test_scd2_incremental_equals_full_history(spark):
    rows = [item(1, "A", ts(1)), item(1, "A", ts(1)), item(1, "a ", ts(2)), item(1, "A", ts(3)),
            item(2, None, ts(1)), item(2, None, ts(3)), item(None, "X", ts(2))]
    full = build_history(delivery_rows(_items(spark, rows), "i_item_sk"), "i_item_sk")
    inc = None
    for d in (1, 2, 3):
        part = delivery_rows(_items(spark, [r for r in rows if r[-1] == ts(d)]), "i_item_sk")
        inc = build_history(part, "i_item_sk") if inc is None else merge_scd2(inc, part, "i_item_sk")
    assert sorted(map(tuple, inc.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert full.filter("i_item_sk = 1").count() == 3
    assert full.filter("i_item_sk = 2").count() == 1          # NULL equals NULL: no change
    at = versions_as_of(full, ts(2))
    assert {r.i_item_sk: r.i_category for r in at.collect()} == {1: "a ", 2: None}


def test_version_changes_are_null_safe(spark):
    rows = [customer(1, "Ann", ts(1)), customer(1, None, ts(2)), customer(1, None, ts(3), email="x@example.com")]
    hist = build_history(delivery_rows(spark.createDataFrame(rows, CUSTOMER_SCHEMA), "c_customer_sk"),
                         "c_customer_sk")
    ch = version_changes(hist, "c_customer_sk", ["c_first_name", "c_email_address"])
    got = sorted((r.changed_at, r.attribute, r.old_value, r.new_value) for r in ch.collect())
    assert got == [(ts(2), "c_first_name", "Ann", None), (ts(3), "c_email_address", "c1@example.com", "x@example.com")]


def test_upsert_keeps_identical_resends(spark):
    target = spark.createDataFrame([(1, 10, "old"), (2, 20, "old")], "k int, v int, tag string")
    source = spark.createDataFrame([(1, 10, "new"), (2, 21, "new"), (3, 30, "new")], "k int, v int, tag string")
    got = sorted(tuple(r) for r in merge_upsert(target, source, ["k"], compare=["v"]).collect())
    assert got == [(1, 10, "old"), (2, 21, "new"), (3, 30, "new")]
    with pytest.raises(ValueError):
        merge_upsert(target, source.union(source), ["k"], check_unique=True)


def test_additive_merge_null_group_and_null_measure(spark):
    target = spark.createDataFrame([(None, Decimal("5.00"), 1)], "cat string, rev decimal(17,2), n bigint")
    delta = spark.createDataFrame([(None, Decimal("7.00"), 1), ("x", None, 1)], "cat string, rev decimal(17,2), n bigint")
    got = sorted(map(tuple, merge_additive(target, delta, ["cat"], {"rev": "sum", "n": "sum"}).collect()), key=str)
    assert got == sorted([(None, Decimal("12.00"), 2), ("x", None, 1)], key=str)
    retract = spark.createDataFrame([("x", None, -1)], "cat string, rev decimal(17,2), n bigint")
    gone = merge_additive(delta, retract, ["cat"], {"rev": "sum", "n": "sum"}, drop_when_zero="n")
    assert [r.cat for r in gone.collect()] == [None]


def test_sum_by_group_null_category_and_all_null_revenue(spark):
    df = spark.createDataFrame([(None, 1, Decimal("5.00")), (None, 2, Decimal("7.00")), ("a", 1, None)],
                               "cat string, q int, paid decimal(7,2)")
    got = {r.cat: (r.qty, r.rev) for r in sum_by_group(df, ["cat"], {"q": "qty", "paid": "rev"}).collect()}
    assert got == {None: (3, Decimal("12.00")), "a": (1, None)}


def test_churn_boundary_is_inclusive(spark):
    as_of = dt.date(2001, 8, 1)
    df = spark.createDataFrame([(1, dt.date(2001, 4, 4)), (2, dt.date(2001, 4, 3)), (3, None)], "c int, last date")
    got = {r.c: r.s for r in df.select("c", recency_status(F.datediff(F.lit(as_of), F.col("last"))).alias("s"))
           .collect()}
    assert got == {1: "Recent", 2: CHURNED, 3: NEVER_ORDERED}


def test_typed_sales_keeps_every_row(spark):
    df = sales_df(spark, [sale(1, 1, 1, "1.00", ts(1))] * 3 + [sale(None, None, None, None, ts(1))])
    assert typed_sales(df).count() == 4


def test_filter_lapsed_keeps_never_and_boundary_day(spark):
    df = spark.createDataFrame([(1, dt.date(2001, 4, 4)), (2, dt.date(2001, 4, 3)), (3, None)], "c int, last date")
    assert sorted(r.c for r in filter_lapsed(df, "last", dt.date(2001, 8, 1)).collect()) == [2, 3]
