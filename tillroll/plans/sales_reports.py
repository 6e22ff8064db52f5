"""Reports over the raw sales ledger and the clean fact derived from it.

All of these are full recomputes over the whole ledger.  Sequential
"delivery by delivery" definitions are evaluated as per-key windows over
the ledger reduced to one row per (key, delivery), so every key's window is
bounded by the number of deliveries.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.rows import greatest_row
from tillroll.functions.rules import is_valid_sale, lateness_bucket, reject_reason
from tillroll.operators.clean import (
    SALE_KEYS,
    STAMP,
    clean_fact,
    dedup_by_key,
    ts_literal,
    typed_sales,
    valid_typed_sales,
)
from tillroll.operators.incremental import extract_incremental, high_watermark
from tillroll.sources.ledgers import LEDGERS, read_ledger

FACT_OUT = ["ss_item_sk", "ss_ticket_number", "ss_sold_date_sk", "ss_customer_sk",
            "ss_quantity", "ss_sales_price", "ss_net_paid"]
TYPED_OUT = ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number",
             "ss_quantity", "ss_sales_price", "ss_net_paid", STAMP]

# Whole rows that a task compares at a time.
ROWS_PER_TASK = 250_000

UPSERT_WATERMARK = dt.datetime(2024, 6, 30)
FACT_AS_OF = dt.datetime(2024, 1, 1)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "store_sales")


def _content(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != STAMP]


def delivery_key_rows(valid: DataFrame) -> DataFrame:
    """Valid typed rows reduced to one per (item, ticket, delivery): the greatest."""
    return greatest_row(valid, SALE_KEYS + [STAMP])


def with_previous_content(reduced: DataFrame) -> DataFrame:
    """Add ``_prev``: the key's content in its previous delivery (the clean state before)."""
    content = _content(reduced)
    w = Window.partitionBy(*SALE_KEYS).orderBy(STAMP)
    return reduced.withColumn("_cur", F.struct(*content)).withColumn("_prev", F.lag("_cur").over(w))


# --- single-pass ledger queries -------------------------------------------------

def sales_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest arrival stamp of the sales ledger, 1900-01-01 when nothing has arrived."""
    try:
        sales = _sales(spark, folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        sales = None
    return high_watermark(spark, sales, STAMP)


def ledger_high_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, latest stamp and number of deliveries of each raw ledger."""
    parts = []
    for name in LEDGERS:
        df = read_ledger(spark, folder, name)
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.max(STAMP), ts_literal("1900-01-01 00:00:00")).alias("high_watermark"),
            F.count_distinct(F.col(STAMP)).alias("deliveries"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_increment_after(spark: SparkSession, folder: str, watermark: dt.datetime = UPSERT_WATERMARK) -> DataFrame:
    """Every sales row stamped strictly after ``watermark``, unchanged."""
    return extract_incremental(_sales(spark, folder), STAMP, watermark)


def typed_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with keys, quantity and money in clean types; fails on overflow."""
    return typed_sales(_sales(spark, folder)).select(*TYPED_OUT)


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows that pass validation, before de-duplication, repeats kept."""
    return valid_typed_sales(_sales(spark, folder)).select(*TYPED_OUT)


def rejected_sales(ledger: DataFrame) -> DataFrame:
    """Every row the clean layer rejects, with the first rule it breaks; source types kept."""
    return (ledger.filter(~is_valid_sale())
            .select("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number",
                    "ss_quantity", "ss_sales_price", "ss_net_paid", STAMP,
                    reject_reason().alias("reject_reason")))


def rejected_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of the sales ledger (see ``rejected_sales``)."""
    return rejected_sales(_sales(spark, folder))


def newest_sale_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per (item, ticket), NULL a value: newest arrival, then greatest row."""
    raw = _sales(spark, folder)
    return dedup_by_key(raw, SALE_KEYS, prefer=[STAMP]).select(
        "ss_item_sk", "ss_ticket_number", "ss_sold_date_sk", "ss_customer_sk",
        "ss_quantity", "ss_sales_price", "ss_net_paid", STAMP)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by arrival date and by days between sale (a Julian day key) and arrival."""
    s = _sales(spark, folder).filter(F.col("ss_sold_date_sk").isNotNull())
    arrival = F.to_date(F.col(STAMP))
    lag = (F.datediff(arrival, F.lit("1970-01-01").cast("date")).cast("bigint") + F.lit(2440588)
           - F.col("ss_sold_date_sk"))
    return (s.select(arrival.alias("arrival_date"), lag.alias("lag_days"))
            .groupBy("arrival_date", lateness_bucket("lag_days").alias("lateness"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lag_days").cast("bigint").alias("max_lag_days")))


# --- clean fact and its time travel ----------------------------------------------

def sales_fact_as_of(spark: SparkSession, folder: str, at: dt.datetime = FACT_AS_OF) -> DataFrame:
    """The clean fact as it stood at ``at``: only rows landed by then count."""
    s = _sales(spark, folder).filter(F.col(STAMP) <= ts_literal(at))
    return clean_fact(s).select(*FACT_OUT)


def sales_upsert_changes(spark: SparkSession, folder: str, watermark: dt.datetime = UPSERT_WATERMARK) -> DataFrame:
    """Classify each key of the batch after ``watermark`` against the fact before it."""
    s = _sales(spark, folder)
    target = clean_fact(s.filter(F.col(STAMP) <= ts_literal(watermark)))
    batch = clean_fact(extract_incremental(s, STAMP, watermark))
    content = _content(batch)
    t = target.select(*SALE_KEYS, F.struct(*content).alias("_t"))
    j = batch.select(*SALE_KEYS, F.struct(*content).alias("_b")).join(t, SALE_KEYS, "left")
    change = (F.when(F.col("_t").isNull(), F.lit("insert"))
              .when(F.col("_t") != F.col("_b"), F.lit("update"))
              .otherwise(F.lit("unchanged")))
    return j.select(*SALE_KEYS, change.alias("change"))


# --- delivery-sequence reports ---------------------------------------------------

def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows, distinct rows, valid rows, and new / changed / unchanged keys."""
    typed = typed_sales(_sales(spark, folder))
    distinct = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct.groupBy(STAMP).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(is_valid_sale(), F.col("_n")).otherwise(0)).alias("valid_rows"),
    )
    reduced = delivery_key_rows(distinct.filter(is_valid_sale()).drop("_n"))
    seq = with_previous_content(reduced)
    kind = (F.when(F.col("_prev").isNull(), F.lit("new"))
            .when(F.col("_prev") != F.col("_cur"), F.lit("changed"))
            .otherwise(F.lit("unchanged")))
    keys = seq.groupBy(STAMP).agg(
        F.sum(F.when(kind == "new", 1).otherwise(0)).alias("new_keys"),
        F.sum(F.when(kind == "changed", 1).otherwise(0)).alias("changed_keys"),
        F.sum(F.when(kind == "unchanged", 1).otherwise(0)).alias("unchanged_keys"),
    )
    out = counts.join(keys, STAMP, "left")
    return out.select(
        STAMP, F.col("rows").cast("bigint"), "distinct_rows", F.col("valid_rows").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_keys", "changed_keys", "unchanged_keys")],
    )


def sales_corrections_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale whose valid content changed after first load: first and final figures."""
    reduced = delivery_key_rows(valid_typed_sales(_sales(spark, folder)))
    seq = with_previous_content(reduced).withColumn(
        "_chg", F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_cur")))
    out = seq.groupBy(*SALE_KEYS).agg(
        F.sum(F.col("_chg").cast("bigint")).alias("changes"),
        F.min(STAMP).alias("first_loaded"),
        F.max(F.when(F.col("_chg"), F.col(STAMP))).alias("last_changed"),
        F.min_by("ss_quantity", STAMP).alias("first_quantity"),
        F.max_by("ss_quantity", STAMP).alias("final_quantity"),
        F.min_by("ss_net_paid", STAMP).alias("first_net_paid"),
        F.max_by("ss_net_paid", STAMP).alias("final_net_paid"),
    )
    return out.filter(F.col("changes") > 0)


def same_delivery_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys one delivery states with two or more different valid contents."""
    valid = valid_typed_sales(_sales(spark, folder))
    cols = valid.columns
    distinct = valid.groupBy(*cols).agg(F.lit(1).alias("_one")).drop("_one")
    out = distinct.groupBy(STAMP, *SALE_KEYS).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.struct(*cols)).alias("_kept"),
    ).filter(F.col("distinct_rows") >= 2)
    return out.select(STAMP, *SALE_KEYS, "distinct_rows",
                      F.col("_kept.ss_quantity").alias("kept_quantity"),
                      F.col("_kept.ss_net_paid").alias("kept_net_paid"))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: repeats inside it, and rows re-sending content landed earlier."""
    raw = _sales(spark, folder)
    content = _content(raw)
    # Equal contents meet in one of many small tasks, where all further steps happen.
    tasks = math.ceil(raw.count() / ROWS_PER_TASK) or 1
    per = raw.repartition(tasks, *content).groupBy(*content, STAMP).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*content)
    per = per.withColumn("_first", F.min(STAMP).over(w))
    return per.groupBy(STAMP).agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats_within"),
        F.sum(F.when(F.col(STAMP) > F.col("_first"), F.col("_n")).otherwise(0)).alias("resent_rows"),
    ).select(STAMP, F.col("rows").cast("bigint"), F.col("repeats_within").cast("bigint"),
             F.col("resent_rows").cast("bigint"),
             (F.col("rows") - F.col("resent_rows")).cast("bigint").alias("fresh_rows"))
