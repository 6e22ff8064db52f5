"""Churn counts at the start of each month, as the warehouse knew them then.

Replaying the pipeline once per month would rescan the fact for every month.
Instead every clean-fact version (the latest valid row of a key as of some
delivery) and every calendar version is turned into the range of month starts
at which it was the current one, so one pass over the ledger answers all
months:

* a version stamped ``s`` and superseded at ``n`` is current for month starts
  ``m`` with ``s < m <= n`` (rows stamped before midnight of ``m`` are known);
* a sale counts at ``m`` with the date of the calendar version current at ``m``;
* ranges are pre-aggregated per (customer, range) before being expanded into
  months, so the expansion is bounded by customers x months, not by sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.clean import SALE_KEYS, STAMP, valid_typed_sales
from tillroll.plans.marts import CHURN_DAYS, Ledgers, date_history
from tillroll.plans.sales_reports import delivery_key_rows

FIRST_MONTH = dt.date(2022, 2, 1)
LAST_MONTH = dt.date(2025, 1, 1)


def _first_month_after(ts: Column) -> Column:
    """The earliest month start strictly after ``ts``."""
    return F.add_months(F.trunc(F.to_date(ts), "month"), 1)


def _last_month_until(ts: Column) -> Column:
    """The latest month start at or before ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def month_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month start from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
                                 .alias("as_of"))


def churn_by_month_start(spark: SparkSession, folder: str, first: dt.date = FIRST_MONTH,
                         last: dt.date = LAST_MONTH, days: int = CHURN_DAYS) -> DataFrame:
    """Never-ordered, churned and recent customer counts at each month start."""
    L = Ledgers(spark, folder)
    lo_bound, hi_bound = F.lit(first), F.lit(last)

    # Clean-fact versions and the months each was current.
    reduced = delivery_key_rows(valid_typed_sales(L.sales)).select(*SALE_KEYS, STAMP, "ss_sold_date_sk",
                                                                   "ss_customer_sk")
    w = Window.partitionBy(*SALE_KEYS).orderBy(STAMP)
    versions = reduced.withColumn("_next", F.lead(STAMP).over(w)).select(
        "ss_customer_sk", "ss_sold_date_sk",
        F.greatest(_first_month_after(F.col(STAMP)), lo_bound).alias("_lo"),
        F.least(F.coalesce(_last_month_until(F.col("_next")), hi_bound), hi_bound).alias("_hi"),
    ).filter(F.col("_lo") <= F.col("_hi")).distinct()

    # Calendar versions and the months each was current.
    cal = (date_history(L.dates).select(
        "d_date_sk", "d_date",
        _first_month_after(F.col("valid_from")).alias("_dlo"),
        F.coalesce(_last_month_until(F.col("valid_to")), hi_bound).alias("_dhi")))
    j = versions.join(cal, versions["ss_sold_date_sk"] == cal["d_date_sk"], "inner").select(
        "ss_customer_sk", "d_date",
        F.greatest("_lo", "_dlo").alias("_lo"), F.least("_hi", "_dhi").alias("_hi"),
    ).filter(F.col("_lo") <= F.col("_hi"))
    ranges = j.groupBy("ss_customer_sk", "_lo", "_hi").agg(F.max("d_date").alias("_d"))
    last_order = ranges.select(
        "ss_customer_sk", "_d",
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("as_of"),
    ).groupBy("ss_customer_sk", "as_of").agg(F.max("_d").alias("last_order_date"))

    # Customers known at each month start: first delivered strictly before it.
    known = L.customers.filter(F.col("c_customer_sk").isNotNull()).groupBy(
        F.col("c_customer_sk").cast("int").alias("c_customer_sk")).agg(F.min(STAMP).alias("_first"))
    known = known.select("c_customer_sk",
                         F.greatest(_first_month_after(F.col("_first")), lo_bound).alias("_from")
                         ).filter(F.col("_from") <= hi_bound)

    buyers = last_order.join(known, last_order["ss_customer_sk"] == known["c_customer_sk"], "inner") \
        .filter(F.col("as_of") >= F.col("_from"))
    churned = F.datediff(F.col("as_of"), F.col("last_order_date")) >= days
    per_month = buyers.groupBy("as_of").agg(
        F.sum(churned.cast("bigint")).alias("churned"),
        F.sum((~churned).cast("bigint")).alias("recent"))

    arrivals = known.groupBy(F.col("_from").alias("as_of")).agg(F.count(F.lit(1)).alias("_new"))
    spine = month_spine(spark, first, last)
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alive = spine.join(arrivals, "as_of", "left").select(
        "as_of", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running).alias("_alive"))
    out = alive.join(per_month, "as_of", "left").select(
        "as_of", F.coalesce("churned", F.lit(0)).alias("churned"), F.coalesce("recent", F.lit(0)).alias("recent"),
        "_alive")
    return out.select(
        "as_of",
        (F.col("_alive") - F.col("churned") - F.col("recent")).cast("bigint").alias("never_ordered"),
        F.col("churned").cast("bigint").alias("churned"),
        F.col("recent").cast("bigint").alias("recent"))
