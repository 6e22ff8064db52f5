"""Queries that run the incremental jobs and return the tables they wrote.

Each builds a fresh warehouse inside the session's shared folder
(``spark.checkpoint.dir``), lands the given ledgers as the daily landing runs
would, runs the jobs, and returns the written table read back through the
catalog.  There is one run for each ``PERIOD`` of landing days; any split into
runs gives the same tables, and ``period="day"`` replays every day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import STAMP
from tillroll.plans import jobs
from tillroll.session import new_warehouse_root
from tillroll.sources.tables import Warehouse

PERIOD = "year"
CHURN_AS_OF = dt.date(2025, 1, 1)
INGEST_RUNS = (dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 2))

FACT_COLUMNS = [
    "ss_sold_date_sk", "ss_sold_time_sk", "ss_item_sk", "ss_customer_sk", "ss_store_sk", "ss_promo_sk",
    "ss_ticket_number", "ss_quantity", "ss_wholesale_cost", "ss_list_price", "ss_sales_price",
    "ss_ext_discount_amt", "ss_ext_sales_price", "ss_ext_tax", "ss_coupon_amt", "ss_net_paid",
    "ss_net_paid_inc_tax", "ss_net_profit", STAMP, "silver_ingestion_ts",
]
MART_COLUMNS = ["sales_year", "sales_month", "product_category", "total_quantity_sold", "total_revenue"]
CHURN_COLUMNS = ["customer_id", "first_name", "last_name", "email", "last_order_date", "churn_status"]


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse in a fresh folder with namespaces of its own."""
    wh = Warehouse(spark, new_warehouse_root(spark, label), prefix=f"{label}_{uuid.uuid4().hex[:8]}_")
    wh.ensure_namespaces()
    return wh


def load_sales_fact(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """The clean fact after loading every sales delivery run by run."""
    wh = new_warehouse(spark, "fact")
    jobs.replay(wh, jobs.ledger_sources(spark, folder, ["store_sales"]), period, stages=("land", "fact"))
    return spark.table(wh.name(*jobs.FACT)).select(*FACT_COLUMNS)


def _history(spark: SparkSession, folder: str, name: str, period: str) -> DataFrame:
    wh = new_warehouse(spark, name.replace("_dim", ""))
    jobs.replay(wh, jobs.ledger_sources(spark, folder, [name]), period, stages=("land", "dimensions"),
                dimensions=[name])
    return spark.table(wh.name("clean", name))


def load_customer_history(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Type-2 customer history after every delivery, loaded run by run."""
    return _history(spark, folder, "customer_dim", period).select(
        "c_customer_sk", "c_customer_id", "c_current_addr_sk", "c_first_name", "c_last_name",
        "c_preferred_cust_flag", "c_birth_year", "c_birth_country", "c_email_address", STAMP,
        "is_active", "valid_from", "valid_to")


def load_item_history(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Type-2 item history after every delivery, loaded run by run."""
    return _history(spark, folder, "item_dim", period).select(
        "i_item_sk", "i_item_id", "i_rec_start_date", "i_item_desc", "i_current_price", "i_wholesale_cost",
        "i_brand_id", "i_brand", "i_class", "i_category_id", "i_category", "i_manufact_id", "i_size", "i_color",
        "i_units", "i_product_name", STAMP, "is_active", "valid_from", "valid_to")


def load_date_history(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Type-2 calendar history after every delivery, loaded run by run."""
    return _history(spark, folder, "date_dim", period).select(
        "d_date_sk", "d_date_id", "d_date", "d_year", "d_moy", "d_dom", "d_qoy", "d_week_seq", "d_day_name",
        "d_quarter_name", "d_holiday", "d_weekend", STAMP, "is_active", "valid_from", "valid_to")


def monthly_sales_incremental(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """The monthly category mart maintained run by run from rewritten fact partitions."""
    wh = new_warehouse(spark, "mart")
    jobs.replay(wh, jobs.ledger_sources(spark, folder, ["store_sales", "item_dim", "date_dim"]), period,
                stages=("land", "fact", "dimensions", "sales_mart"), dimensions=["item_dim", "date_dim"])
    return spark.table(wh.name(*jobs.MART)).select(*MART_COLUMNS)


def customer_churn_120(spark: SparkSession, folder: str, as_of: dt.date = CHURN_AS_OF,
                       period: str = PERIOD) -> DataFrame:
    """Load everything, then rebuild the churn mart as of ``as_of``."""
    wh = new_warehouse(spark, "churn")
    jobs.replay(wh, jobs.ledger_sources(spark, folder), period,
                stages=("land", "fact", "dimensions"), dimensions=["customer_dim", "date_dim"])
    jobs.rebuild_churn(wh, as_of)
    return spark.table(wh.name(*jobs.CHURN)).select(*CHURN_COLUMNS)


def daily_refresh(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Replay the daily refresh over the landing days; the churn list of the last day."""
    wh = new_warehouse(spark, "daily")
    jobs.replay(wh, jobs.ledger_sources(spark, folder), period)
    return spark.table(wh.name(*jobs.CHURN)).select(*CHURN_COLUMNS)


def ingest_raw_ledgers(spark: SparkSession, folder: str, runs=INGEST_RUNS) -> DataFrame:
    """Two landing runs of every ledger into empty raw ledgers; the sales ledger after both."""
    wh = new_warehouse(spark, "raw")
    sources = jobs.ledger_sources(spark, folder)
    for ts in runs:
        jobs.ingest_tables(wh, sources, ts)
    return jobs.raw_table(wh, "store_sales")


def reattach_lost_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ledgers, drop their catalog entries, re-register them; rows per ledger."""
    from tillroll.plans.maintenance import reattach_all
    wh = new_warehouse(spark, "lost")
    sources = jobs.ledger_sources(spark, folder)
    jobs.land_delivered(wh, sources, dt.datetime(9999, 1, 1))
    for name in sources:
        spark.sql(f"DROP TABLE IF EXISTS {wh.name('raw', name)}")
    reattach_all(wh)
    parts = [spark.table(wh.name("raw", n)).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for n in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
