"""Property: applying deliveries in any split equals the one-pass history and fact."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import ITEM_SCHEMA, item, sale, sales_df, ts
from tillroll.operators.clean import clean_fact
from tillroll.operators.history import build_history, delivery_rows, merge_scd2
from tillroll.operators.merge import merge_upsert

CATEGORIES = st.sampled_from(["A", "B", "b", "B ", None])
ITEM_ROWS = st.lists(st.tuples(st.integers(1, 3), CATEGORIES, st.integers(1, 4)), min_size=1, max_size=10)
SALE_ROWS = st.lists(st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(-1, 3),
                               st.sampled_from(["1.00", "2.00", None]), st.integers(1, 4)), min_size=1, max_size=10)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ITEM_ROWS, cut=st.integers(1, 4))
def test_history_split_equals_one_pass(spark, rows, cut):
    data = [item(k, c, ts(d)) for k, c, d in rows]
    full = build_history(delivery_rows(spark.createDataFrame(data, ITEM_SCHEMA), "i_item_sk"), "i_item_sk")
    early = [r for r in data if r[-1] <= ts(cut)]
    late = [r for r in data if r[-1] > ts(cut)]
    hist = None
    for part in (early, late):
        if not part:
            continue
        rows_df = delivery_rows(spark.createDataFrame(part, ITEM_SCHEMA), "i_item_sk")
        hist = build_history(rows_df, "i_item_sk") if hist is None else merge_scd2(hist, rows_df, "i_item_sk")
    assert sorted(map(tuple, hist.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert hist.filter("is_active").groupBy("i_item_sk").count().filter("count > 1").count() == 0


@SETTINGS
@given(rows=SALE_ROWS, cut=st.integers(1, 4))
def test_fact_upsert_split_equals_one_pass(spark, rows, cut):
    data = [sale(i, t, q, p, ts(d)) for i, t, q, p, d in rows]
    full = clean_fact(sales_df(spark, data))
    early = clean_fact(sales_df(spark, [r for r in data if r[-1] <= ts(cut)]))
    late = clean_fact(sales_df(spark, [r for r in data if r[-1] > ts(cut)]))
    content = [c for c in full.columns if c != "bronze_ingestion_ts"]
    merged = merge_upsert(early, late, ["ss_item_sk", "ss_ticket_number"], compare=content)
    assert sorted(map(tuple, merged.select(*content).collect())) == sorted(map(tuple, full.select(*content).collect()))
