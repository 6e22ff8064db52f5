"""The job-backed queries over the small test tables equal their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tillroll.plans import maintenance, pipeline_queries as P, reference_sql as R, upkeep
from tillroll.streaming import jobs as streams

CASES = {
    "daily_refresh": (P.daily_refresh, R.DAILY_REFRESH_SQL),
    "monthly_sales_incremental": (P.monthly_sales_incremental, R.MONTHLY_SALES_INCREMENTAL_SQL),
    "load_item_history": (P.load_item_history, R.LOAD_ITEM_HISTORY_SQL),
    "ingest_raw_ledgers": (P.ingest_raw_ledgers, R.INGEST_RAW_LEDGERS_SQL),
    "reattach_lost_tables": (P.reattach_lost_tables, R.REATTACH_LOST_TABLES_SQL),
    "partition_fact_by_sale_date": (maintenance.partition_fact_by_sale_date, R.PARTITION_FACT_BY_SALE_DATE_SQL),
    "withdraw_faulty_landings": (upkeep.withdraw_faulty_landings, R.WITHDRAW_FAULTY_LANDINGS_SQL),
    "erase_customers": (upkeep.erase_listed_customers, R.ERASE_CUSTOMERS_SQL),
    "stream_monthly_category_sales": (streams.stream_monthly_category_sales, R.STREAM_MONTHLY_CATEGORY_SALES_SQL),
    "stream_sales_to_fact": (streams.stream_sales_to_fact, R.STREAM_SALES_TO_FACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_query_matches_reference(spark, small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small), duck(small), sql)


def test_loaded_fact_equals_recompute_apart_from_stamps(spark, odd):
    cols = [c for c in P.FACT_COLUMNS if c not in ("bronze_ingestion_ts", "silver_ingestion_ts")]
    got = P.load_sales_fact(spark, odd).select(*cols)
    assert_same(got, duck(odd), f"WITH {R.FACT_CTES} SELECT {', '.join(cols)} FROM fact")


def test_partition_file_report_counts_every_row(spark, small):
    report = maintenance.fact_partition_file_report(spark, small)
    assert report.filter("files < 1 OR bytes <= 0").count() == 0
    assert_same(report.select("ss_sold_date_sk", "row_count"), duck(small), R.PARTITION_FACT_BY_SALE_DATE_SQL)
