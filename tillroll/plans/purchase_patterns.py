"""How customers come back, what is bought together, and where every landed sales row went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import is_valid_sale
from tillroll.operators.clean import STAMP, clean_fact
from tillroll.plans.marts import Ledgers, current_date_lookup, date_history, dated

COMPANIONS = 10


def cohort_retention(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who bought again, and for how much.

    Sales are summed per customer and month first, so a customer's window holds
    one row a month however much they buy.
    """
    month = F.trunc("d_date", "MM").alias("month")
    monthly = dated(fact, dates).groupBy("ss_customer_sk", month).agg(F.sum("ss_net_paid").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("ss_customer_sk"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.cast("int").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(17,2)").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "revenue")


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention over the whole clean fact, dated by the current calendar."""
    L = Ledgers(spark, folder)
    return cohort_retention(clean_fact(L.sales), current_date_lookup(date_history(L.dates)))


def companions(fact: DataFrame, top: int = COMPANIONS) -> DataFrame:
    """Each item's ``top`` companions by the number of receipts that hold both.

    The fact has one row per item and receipt. Each pair is counted once, the
    smaller key first, and turned round only after counting.
    """
    lines = fact.select("ss_ticket_number", "ss_item_sk")
    baskets = lines.select(F.count_distinct("ss_ticket_number")).scalar()
    pairs = (lines.withColumnRenamed("ss_item_sk", "a").join(lines.withColumnRenamed("ss_item_sk", "b"), "ss_ticket_number")
             .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets_together")))
    both = (pairs.select(F.col("a").alias("item_sk"), F.col("b").alias("companion_sk"), "baskets_together")
            .union(pairs.select("b", "a", "baskets_together")))
    rank = F.row_number().over(Window.partitionBy("item_sk").orderBy(F.desc("baskets_together"), "companion_sk"))
    best = both.withColumn("companion_rank", rank).where(F.col("companion_rank") <= top)
    sold = lines.groupBy("ss_item_sk").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("baskets_together") / F.col("item_n")
    return (best.join(sold.select(F.col("ss_item_sk").alias("item_sk"), F.col("n").alias("item_n")), "item_sk")
            .join(sold.select(F.col("ss_item_sk").alias("companion_sk"), F.col("n").alias("companion_n")), "companion_sk")
            .select("item_sk", "companion_sk", "companion_rank", "baskets_together", share.alias("share"),
                    (share / (F.col("companion_n") / baskets)).alias("lift")))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent companions of every item in the clean fact."""
    return companions(clean_fact(Ledgers(spark, folder).sales))


def sales_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows, units and revenue by landing month and by what became of the rows.

    Rows are rejected, superseded by another row of their sale, kept but
    unmatched by an item or a date, or published in the monthly mart. Superseded
    rows are what is left of the valid ones without those kept, so no landed row
    has to be marked.
    """
    L = Ledgers(spark, folder)
    month = F.trunc(F.col(STAMP).cast("date"), "MM").alias("landed_month")
    measures = [F.count(F.lit(1)).alias("row_count"), F.sum("ss_quantity").alias("units"),
                F.sum("ss_net_paid").alias("revenue"), F.count("ss_net_paid").alias("paid_rows")]
    landed = L.sales.groupBy(month, F.when(is_valid_sale(), "superseded").otherwise("rejected").alias("fate")).agg(*measures)
    items = L.items.select(F.col("i_item_sk").alias("ss_item_sk"), F.lit(True).alias("has_item")).distinct()
    dates = L.dates.select(F.col("d_date_sk").alias("ss_sold_date_sk"), F.lit(True).alias("has_date")).distinct()
    matched = F.when(F.col("has_item") & F.col("has_date"), "published").otherwise("unmatched")
    kept = (clean_fact(L.sales).join(items, "ss_item_sk", "left").join(dates, "ss_sold_date_sk", "left")
            .groupBy(month, matched.alias("fate")).agg(*measures))
    less = kept.select("landed_month", F.lit("superseded").alias("fate"),
                       *[(-F.col(c)).alias(c) for c in ("row_count", "units", "revenue", "paid_rows")])
    return (landed.union(kept).union(less).groupBy("landed_month", "fate")
            .agg(*[F.sum(c).alias(c) for c in ("row_count", "units", "revenue", "paid_rows")]).where("row_count > 0")
            .select("landed_month", "fate", "row_count", "units",
                    F.when(F.col("paid_rows") > 0, F.col("revenue")).cast("decimal(17,2)").alias("revenue")))
