"""Direct checks of the small building blocks."""

from __future__ import annotations

import datetime as dt

from tillroll.functions.rules import CHURNED, NEVER_ORDERED, churn_label, days_since
from tillroll.operators.clean import drop_null_keys, project_rename, stamp_audit
from tillroll.operators.history import open_versions
from tillroll.operators.joins import join_left_activity, join_lookup, join_star_current
from tillroll.operators.merge import union_by_name


def test_stamp_audit_gives_every_row_one_stamp(spark):
    df = spark.range(3).toDF("id")
    out = stamp_audit(df, "silver_ingestion_ts", dt.datetime(2024, 1, 2, 3, 4, 5))
    assert {r.silver_ingestion_ts for r in out.collect()} == {dt.datetime(2024, 1, 2, 3, 4, 5)}
    assert out.schema["silver_ingestion_ts"].dataType.simpleString() == "timestamp_ntz"
    now = stamp_audit(df, "t").select("t").distinct().count()
    assert now == 1


def test_drop_null_keys_and_project_rename(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k int, v string")
    assert sorted(r.k for r in drop_null_keys(df, ["k"]).collect()) == [1, 3]
    out = project_rename(df, {"v": "value", "k": "key"})
    assert out.columns == ["value", "key"]


def test_open_versions_and_union_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2, True)], "v string, k int, extra boolean")
    opened = open_versions(a, dt.datetime(2024, 1, 1))
    r = opened.first()
    assert (r.is_active, r.valid_from, r.valid_to) == (True, dt.datetime(2024, 1, 1), None)
    u = union_by_name(a, b)
    assert sorted((r.k, r.v, r.extra) for r in u.collect()) == [(1, "x", None), (2, "y", True)]


def test_star_join_uses_active_versions_and_drops_orphans(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, 99)], "id int, item int")
    items = spark.createDataFrame([(10, "old", False), (10, "new", True), (20, "only", True)],
                                  "i_item_sk int, cat string, is_active boolean")
    got = sorted((r.id, r.cat) for r in join_star_current(fact, [(items, "item", "i_item_sk")]).collect())
    assert got == [(1, "new"), (2, "only")]
    # The plain lookup matches every version, active or not.
    assert join_lookup(fact, items, "item", "i_item_sk").count() == 3


def test_left_activity_keeps_entities_without_activity(spark):
    people = spark.createDataFrame([(1,), (2,)], "c int")
    last = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "c int, last date")
    got = sorted((r.c, r.last) for r in join_left_activity(people, last, "c").collect())
    assert got == [(1, dt.date(2024, 1, 1)), (2, None)]


def test_churn_label_and_days_since(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 2),), (None,)], "d date")
    out = df.select(churn_label("d").alias("s"), days_since("d", dt.date(2025, 1, 1)).alias("n")).collect()
    assert sorted((r.s, r.n) for r in out) == sorted([(CHURNED, 30), (NEVER_ORDERED, None)], key=str)
