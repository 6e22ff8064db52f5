"""Business marts and customer reports over the clean fact and current dimensions.

These are full recomputes from the ledgers; ``tillroll.plans.jobs`` maintains
the published marts incrementally and must agree with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rules import CHURNED, days_since, recency_status
from tillroll.operators.aggregate import last_activity, sum_by_group
from tillroll.operators.clean import SALE_KEYS, STAMP, clean_fact, ts_literal, valid_typed_sales
from tillroll.operators.history import filter_current
from tillroll.operators.joins import join_left_activity
from tillroll.plans.dimension_reports import history_as_of_ledgers, history_of
from tillroll.sources.ledgers import read_ledger

CHURN_AS_OF = dt.date(2025, 1, 1)
MART_AS_OF = dt.datetime(2024, 1, 1)
CHURN_DAYS = 120

MART_MEASURES = {"ss_quantity": "total_quantity_sold", "ss_net_paid": "total_revenue"}


class Ledgers:
    """The four ledgers of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def sales(self) -> DataFrame:
        return read_ledger(self.spark, self.folder, "store_sales")

    @property
    def customers(self) -> DataFrame:
        return read_ledger(self.spark, self.folder, "customer_dim")

    @property
    def items(self) -> DataFrame:
        return read_ledger(self.spark, self.folder, "item_dim")

    @property
    def dates(self) -> DataFrame:
        return read_ledger(self.spark, self.folder, "date_dim")


# --- shared building blocks ------------------------------------------------------

def current_date_lookup(date_history: DataFrame) -> DataFrame:
    """Active calendar versions, projected to what the marts need."""
    cur = filter_current(date_history).select("d_date_sk", "d_date", "d_year", "d_moy")
    return cur


def current_item_lookup(item_history: DataFrame) -> DataFrame:
    """Active item versions: key and category."""
    return filter_current(item_history).select("i_item_sk", "i_category")


def date_history(ledger: DataFrame) -> DataFrame:
    return history_of(ledger, "d_date_sk")


def item_history(ledger: DataFrame) -> DataFrame:
    return history_of(ledger, "i_item_sk")


def customer_history(ledger: DataFrame) -> DataFrame:
    return history_of(ledger, "c_customer_sk")


def dated(fact: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the calendar columns of each fact row's date key."""
    return fact.join(dates, fact["ss_sold_date_sk"] == dates["d_date_sk"], how).drop("d_date_sk")


def monthly_category_totals(fact: DataFrame, dates: DataFrame, items: DataFrame) -> DataFrame:
    """Sum quantity and revenue per (year, month, category) over dated, itemised rows."""
    joined = dated(fact, dates).join(items, F.col("ss_item_sk") == F.col("i_item_sk"), "inner")
    out = sum_by_group(joined, ["d_year", "d_moy", "i_category"], MART_MEASURES)
    return out.select(F.col("d_year").alias("sales_year"), F.col("d_moy").alias("sales_month"),
                      F.col("i_category").alias("product_category"), "total_quantity_sold", "total_revenue")


def last_purchases(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Latest dated purchase and number of dated lines per customer."""
    return dated(fact.select("ss_customer_sk", "ss_sold_date_sk"), dates.select("d_date_sk", "d_date")) \
        .groupBy("ss_customer_sk").agg(F.max("d_date").alias("last_order_date"),
                                       F.count(F.lit(1)).alias("order_lines"))


def recency(customers_current: DataFrame, fact: DataFrame, dates: DataFrame, as_of: dt.date) -> DataFrame:
    """Every active customer with last purchase (or NULL), days since it, and status."""
    last = last_activity(dated(fact.select("ss_customer_sk", "ss_sold_date_sk"),
                               dates.select("d_date_sk", "d_date")), "ss_customer_sk", "d_date")
    j = join_left_activity(customers_current, last.withColumnRenamed("ss_customer_sk", "c_customer_sk"),
                           "c_customer_sk")
    return j.withColumn("days_since", days_since("last_order_date", as_of)) \
            .withColumn("status", recency_status("days_since", CHURN_DAYS))


def churn_list(customers_current: DataFrame, fact: DataFrame, dates: DataFrame, as_of: dt.date) -> DataFrame:
    """Active customers who never bought, or whose last purchase is at least 120 days old."""
    r = recency(customers_current, fact, dates, as_of).filter(F.col("status") != "Recent")
    return r.select(F.col("c_customer_sk").alias("customer_id"), F.col("c_first_name").alias("first_name"),
                    F.col("c_last_name").alias("last_name"), F.col("c_email_address").alias("email"),
                    "last_order_date", F.col("status").alias("churn_status"))


# --- registered queries ------------------------------------------------------------

def monthly_category_sales_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units and revenue per category over the whole clean fact (full recompute)."""
    L = Ledgers(spark, folder)
    return monthly_category_totals(clean_fact(L.sales), current_date_lookup(date_history(L.dates)),
                                   current_item_lookup(item_history(L.items)))


def monthly_category_sales_as_of(spark: SparkSession, folder: str, at: dt.datetime = MART_AS_OF) -> DataFrame:
    """The monthly mart a full recompute would have shown at ``at``, from rows landed by then."""
    L = Ledgers(spark, folder)
    fact = clean_fact(L.sales.filter(F.col(STAMP) <= ts_literal(at)))
    dates = (history_as_of_ledgers(L.dates, "d_date_sk", at)
                               .select("d_date_sk", "d_date", "d_year", "d_moy"))
    items = history_as_of_ledgers(L.items, "i_item_sk", at).select("i_item_sk", "i_category")
    return monthly_category_totals(fact, dates, items)


def monthly_sales_category_at_sale_time(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals by the category the item had at midnight of the sale date."""
    L = Ledgers(spark, folder)
    fact = dated(clean_fact(L.sales), current_date_lookup(date_history(L.dates)))
    versions = (item_history(L.items).select(
        F.col("i_item_sk"), "i_category", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")))
    midnight = F.col("d_date").cast("timestamp_ntz")
    cond = ((fact["ss_item_sk"] == versions["i_item_sk"]) & (versions["_from"] <= midnight)
            & (versions["_to"].isNull() | (versions["_to"] > midnight)))
    joined = fact.join(versions, cond, "inner")
    out = sum_by_group(joined, ["d_year", "d_moy", "i_category"], MART_MEASURES)
    return out.select(F.col("d_year").alias("sales_year"), F.col("d_moy").alias("sales_month"),
                      F.col("i_category").alias("product_category"), "total_quantity_sold", "total_revenue")


def monthly_active_customers_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month (relative sd ``rsd``)."""
    L = Ledgers(spark, folder)
    fact = dated(clean_fact(L.sales).select("ss_customer_sk", "ss_sold_date_sk"),
                 current_date_lookup(date_history(L.dates)))
    return fact.groupBy(F.col("d_year").alias("sales_year"), F.col("d_moy").alias("sales_month")).agg(
        F.approx_count_distinct("ss_customer_sk", rsd).alias("active_customers"))


def customer_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Latest purchase date and dated line count of every customer in the clean fact."""
    L = Ledgers(spark, folder)
    return last_purchases(clean_fact(L.sales), current_date_lookup(date_history(L.dates)))


def customer_lifetime_totals(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Receipts, units, revenue, first and last dated purchase per customer.

    Aggregates per (customer, ticket) first, so distinct receipts need no
    global distinct and a hot customer is combined map-side.
    """
    d = dated(fact.select("ss_customer_sk", "ss_ticket_number", "ss_sold_date_sk", "ss_quantity", "ss_net_paid"),
              dates.select("d_date_sk", "d_date"), "left")
    per_ticket = d.groupBy("ss_customer_sk", "ss_ticket_number").agg(
        F.sum("ss_quantity").alias("_u"), F.sum("ss_net_paid").alias("_r"),
        F.min("d_date").alias("_f"), F.max("d_date").alias("_l"))
    return per_ticket.groupBy("ss_customer_sk").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("_u").cast("bigint").alias("units"),
        F.sum("_r").cast("decimal(17,2)").alias("revenue"),
        F.min("_f").alias("first_order_date"), F.max("_l").alias("last_order_date"))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value per customer of the clean fact."""
    L = Ledgers(spark, folder)
    return customer_lifetime_totals(clean_fact(L.sales), current_date_lookup(date_history(L.dates)))


def _current_customers(L: Ledgers) -> DataFrame:
    return filter_current(customer_history(L.customers)).select(
        "c_customer_sk", "c_first_name", "c_last_name", "c_email_address")


def customer_recency(spark: SparkSession, folder: str, as_of: dt.date = CHURN_AS_OF) -> DataFrame:
    """Recency status of every active customer, buyers and non-buyers alike."""
    L = Ledgers(spark, folder)
    r = recency(_current_customers(L), clean_fact(L.sales), current_date_lookup(date_history(L.dates)), as_of)
    return r.select(F.col("c_customer_sk").alias("customer_id"), "last_order_date", "days_since", "status")


def customer_churn_recompute(spark: SparkSession, folder: str, as_of: dt.date = CHURN_AS_OF) -> DataFrame:
    """The 120-day churn list as a full recompute from the ledgers."""
    L = Ledgers(spark, folder)
    return churn_list(_current_customers(L), clean_fact(L.sales), current_date_lookup(date_history(L.dates)), as_of)


def lapsed_customer_revenue(spark: SparkSession, folder: str, as_of: dt.date = CHURN_AS_OF) -> DataFrame:
    """Lifetime revenue and units of each churned (not never-ordered) customer."""
    L = Ledgers(spark, folder)
    fact = clean_fact(L.sales)
    dates = current_date_lookup(date_history(L.dates))
    churned = churn_list(_current_customers(L), fact, dates, as_of).filter(F.col("churn_status") == CHURNED)
    totals = fact.groupBy(F.col("ss_customer_sk").alias("customer_id")).agg(
        F.sum("ss_net_paid").cast("decimal(17,2)").alias("lifetime_revenue"),
        F.sum("ss_quantity").cast("bigint").alias("lifetime_units"))
    return churned.select("customer_id", "last_order_date").join(totals, "customer_id", "left")


def _ever_keys(ledger: DataFrame, key: str) -> DataFrame:
    return ledger.select(F.col(key).cast("int").alias(key)).filter(F.col(key).isNotNull()).distinct()


def orphan_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales whose date, item or customer key matches no dimension key."""
    L = Ledgers(spark, folder)
    fact = clean_fact(L.sales).select(*SALE_KEYS, "ss_sold_date_sk", "ss_customer_sk")
    d = _ever_keys(L.dates, "d_date_sk").withColumn("_d", F.lit(True))
    i = _ever_keys(L.items, "i_item_sk").withColumn("_i", F.lit(True))
    c = _ever_keys(L.customers, "c_customer_sk").withColumn("_c", F.lit(True))
    j = (fact.join(d, fact["ss_sold_date_sk"] == d["d_date_sk"], "left")
         .join(i, fact["ss_item_sk"] == i["i_item_sk"], "left")
         .join(c, fact["ss_customer_sk"] == c["c_customer_sk"], "left"))
    out = j.select(*SALE_KEYS, "ss_sold_date_sk", "ss_customer_sk",
                   F.col("_d").isNull().alias("missing_date"), F.col("_i").isNull().alias("missing_item"),
                   F.col("_c").isNull().alias("missing_customer"))
    return out.filter(F.col("missing_date") | F.col("missing_item") | F.col("missing_customer"))


def late_dimension_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales that landed before their item or customer record first arrived."""
    L = Ledgers(spark, folder)
    valid = valid_typed_sales(L.sales)
    cols = valid.columns
    rest = [c for c in cols if c != STAMP]
    per_key = valid.groupBy(*SALE_KEYS).agg(
        F.max(F.struct(F.col(STAMP), *[F.col(c) for c in rest])).alias("_row"),
        F.min(STAMP).alias("first_sale_arrival"))
    fact = per_key.select(*SALE_KEYS, F.col("_row.ss_customer_sk").alias("ss_customer_sk"), "first_sale_arrival")
    items = (L.items.filter(F.col("i_item_sk").isNotNull()).groupBy(
        F.col("i_item_sk").cast("int").alias("_ik")).agg(F.min(STAMP).alias("item_first_arrival")))
    custs = L.customers.filter(F.col("c_customer_sk").isNotNull()).groupBy(
        F.col("c_customer_sk").cast("int").alias("_ck")).agg(F.min(STAMP).alias("customer_first_arrival"))
    j = (fact.join(items, fact["ss_item_sk"] == items["_ik"], "left")
         .join(custs, fact["ss_customer_sk"] == custs["_ck"], "left"))
    late = (F.col("item_first_arrival").isNull() | (F.col("item_first_arrival") > F.col("first_sale_arrival"))
            | F.col("customer_first_arrival").isNull()
            | (F.col("customer_first_arrival") > F.col("first_sale_arrival")))
    return j.filter(late).select(*SALE_KEYS, "ss_customer_sk", "first_sale_arrival", "item_first_arrival",
                                 "customer_first_arrival")
