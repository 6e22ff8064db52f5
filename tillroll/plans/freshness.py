"""How far each published table reaches, next to what its ledgers have received."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import STAMP, ts_literal
from tillroll.operators.incremental import FLOOR_TS
from tillroll.plans import jobs
from tillroll.plans.pipeline_queries import new_warehouse
from tillroll.sources.ledgers import LEDGERS
from tillroll.sources.tables import Warehouse, read_watermark

PUBLISHED_UNTIL = dt.datetime(2025, 1, 1)

# Published table, ledger, and where the table's load commits how far it read that ledger.
COMMITS = [
    ("sales_fact", "store_sales", jobs.FACT),
    ("customer_history", "customer_dim", ("clean", "customer_dim")),
    ("item_history", "item_dim", ("clean", "item_dim")),
    ("date_history", "date_dim", ("clean", "date_dim")),
    *[(jobs.MART[1], n, (jobs.MART[0], f"{jobs.MART[1]}/{n}")) for n in ("store_sales", "item_dim", "date_dim")],
    *[(jobs.CHURN[1], n, (jobs.CHURN[0], f"{jobs.CHURN[1]}/{n}")) for n in jobs.CHURN_INPUTS],
]


def freshness(wh: Warehouse) -> DataFrame:
    """Per published table and ledger: the committed watermark, the newest arrival, and deliveries still to load."""
    rows = [(table, ledger, read_watermark(wh, *at) or FLOOR_TS) for table, ledger, at in COMMITS]
    committed = wh.spark.createDataFrame(rows, "table_name string, ledger string, committed_watermark timestamp_ntz")
    landed = {n: jobs.raw_table(wh, n) for n in LEDGERS}
    stamps = [df.select(F.lit(n).alias("ledger"), STAMP).distinct() for n, df in landed.items() if df is not None]
    if not stamps:
        return committed.select("*", ts_literal(FLOOR_TS).alias("newest_arrival"), F.lit(0).cast("long").alias("pending_deliveries"))
    return (committed.join(reduce(DataFrame.union, stamps), "ledger", "left")
            .groupBy("table_name", "ledger", "committed_watermark")
            .agg(F.coalesce(F.max(STAMP), ts_literal(FLOOR_TS)).alias("newest_arrival"),
                 F.count_if(F.col(STAMP) > F.col("committed_watermark")).alias("pending_deliveries")))


def mart_freshness_report(spark: SparkSession, folder: str, until: dt.datetime = PUBLISHED_UNTIL) -> DataFrame:
    """Load and publish what arrived before ``until``, land the rest, and report how far each table is behind."""
    wh = new_warehouse(spark, "freshness")
    sources = jobs.ledger_sources(spark, folder)
    jobs.run_pipeline(wh, sources, until, until.date())
    jobs.land_delivered(wh, sources, dt.datetime(9999, 1, 1))
    return freshness(wh)
