"""Every read-only query equals its DuckDB reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tillroll.plans import churn_history, dimension_reports as D, marts as M, reference_sql as R
from tillroll.plans import freshness, purchase_patterns as P, sales_reports as S

CASES = {
    "sales_high_watermark": (S.sales_high_watermark, R.SALES_HIGH_WATERMARK_SQL),
    "ledger_high_watermarks": (S.ledger_high_watermarks, R.LEDGER_HIGH_WATERMARKS_SQL),
    "sales_increment_after": (S.sales_increment_after, R.SALES_INCREMENT_AFTER_SQL),
    "typed_sales": (S.typed_sales_query, R.TYPED_SALES_SQL),
    "valid_sales": (S.valid_sales, R.VALID_SALES_SQL),
    "rejected_sales_quarantine": (S.rejected_sales_quarantine, R.REJECTED_SALES_QUARANTINE_SQL),
    "newest_sale_per_key": (S.newest_sale_per_key, R.NEWEST_SALE_PER_KEY_SQL),
    "late_arrival_report": (S.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    "sales_fact_as_of": (S.sales_fact_as_of, R.SALES_FACT_AS_OF_SQL),
    "sales_upsert_changes": (S.sales_upsert_changes, R.SALES_UPSERT_CHANGES_SQL),
    "delivery_audit": (S.delivery_audit, R.DELIVERY_AUDIT_SQL),
    "sales_corrections_log": (S.sales_corrections_log, R.SALES_CORRECTIONS_LOG_SQL),
    "same_delivery_key_conflicts": (S.same_delivery_key_conflicts, R.SAME_DELIVERY_KEY_CONFLICTS_SQL),
    "duplicate_delivery_report": (S.duplicate_delivery_report, R.DUPLICATE_DELIVERY_REPORT_SQL),
    "current_customers": (D.current_customers, R.CURRENT_CUSTOMERS_SQL),
    "current_items": (D.current_items, R.CURRENT_ITEMS_SQL),
    "current_dates": (D.current_dates, R.CURRENT_DATES_SQL),
    "customer_history_every_arrival": (D.customer_history_every_arrival, R.CUSTOMER_HISTORY_EVERY_ARRIVAL_SQL),
    "item_category_as_of": (D.item_category_as_of, R.ITEM_CATEGORY_AS_OF_SQL),
    "customer_profile_as_of": (D.customer_profile_as_of, R.CUSTOMER_PROFILE_AS_OF_SQL),
    "customer_attribute_changes": (D.customer_attribute_changes, R.CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    "item_category_changes": (D.item_category_changes, R.ITEM_CATEGORY_CHANGES_SQL),
    "dimension_version_summary": (D.dimension_version_summary, R.DIMENSION_VERSION_SUMMARY_SQL),
    "monthly_category_sales": (M.monthly_category_sales_recompute, R.MONTHLY_CATEGORY_SALES_SQL),
    "monthly_category_sales_as_of": (M.monthly_category_sales_as_of, R.MONTHLY_CATEGORY_SALES_AS_OF_SQL),
    "monthly_sales_category_at_sale_time": (M.monthly_sales_category_at_sale_time,
                                            R.MONTHLY_SALES_CATEGORY_AT_SALE_TIME_SQL),
    "customer_last_purchase": (M.customer_last_purchase, R.CUSTOMER_LAST_PURCHASE_SQL),
    "customer_lifetime_summary": (M.customer_lifetime_summary, R.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "customer_recency": (M.customer_recency, R.CUSTOMER_RECENCY_SQL),
    "customer_churn_120": (M.customer_churn_recompute, R.CUSTOMER_CHURN_120_SQL),
    "lapsed_customer_revenue": (M.lapsed_customer_revenue, R.LAPSED_CUSTOMER_REVENUE_SQL),
    "orphan_sales_report": (M.orphan_sales_report, R.ORPHAN_SALES_REPORT_SQL),
    "late_dimension_report": (M.late_dimension_report, R.LATE_DIMENSION_REPORT_SQL),
    "churn_by_month_start": (churn_history.churn_by_month_start, R.CHURN_BY_MONTH_START_SQL),
    "customer_cohort_retention": (P.customer_cohort_retention, R.CUSTOMER_COHORT_RETENTION_SQL),
    "items_bought_together": (P.items_bought_together, R.ITEMS_BOUGHT_TOGETHER_SQL),
    "sales_ledger_reconciliation": (P.sales_ledger_reconciliation, R.SALES_LEDGER_RECONCILIATION_SQL),
    "mart_freshness_report": (freshness.mart_freshness_report, R.MART_FRESHNESS_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_small(spark, small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small), duck(small), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duck(odd), sql)


def test_approximate_active_customers_within_five_percent(spark, odd):
    est = {(r[0], r[1]): r[2] for r in M.monthly_active_customers_approx(spark, odd).collect()}
    exact_sql = (f"WITH {R.FACT_CTES}, {R.DATE_HISTORY_CTE} SELECT d.d_year, d.d_moy, "
                 "count(DISTINCT f.ss_customer_sk) FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk "
                 "AND d.is_active GROUP BY 1, 2")
    exact = {(r[0], r[1]): r[2] for r in duck(odd).execute(exact_sql).fetchall()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)
