"""Table maintenance: reattachment, compaction, Z-order and partition reports."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.layout import partition_file_stats, zorder_cluster
from tillroll.plans import jobs
from tillroll.plans.pipeline_queries import PERIOD, new_warehouse
from tillroll.sources import fs
from tillroll.sources.tables import LAYERS, READ_BYTES, Warehouse, partition_files, reattach_table, replace_table

FACT_OUT = ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number", "ss_quantity",
            "ss_sales_price", "ss_net_paid"]


def reattach_all(wh: Warehouse) -> list[str]:
    """Re-register every table directory of every layer that the catalog lost.

    Partitioned tables get their partitions recovered; registered tables are
    only refreshed.  Returns the names of the tables found.
    """
    wh.ensure_namespaces()
    found = []
    for layer in LAYERS:
        for table in fs.list_dirs(wh.spark, f"{wh.root.rstrip('/')}/{layer}"):
            reattach_table(wh.spark, wh.name(layer, table), wh.path(layer, table))
            found.append(wh.name(layer, table))
    return found


def zorder_table(wh: Warehouse, layer: str, table: str, cols, by: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite a partitioned table clustered on ``cols`` inside each ``by`` partition.

    Readers of a partition see its old files or its new ones, never a mix. A partition that
    lies in one file which a task reads whole is sorted there; only others are shuffled.
    """
    t = reattach_table(wh.spark, wh.name(layer, table), wh.path(layer, table))
    files = partition_files(wh.spark, wh.path(layer, table))
    whole = [unquote(d.split("=", 1)[1]) for d, (n, size) in files.items() if n == 1 and size <= READ_BYTES]
    in_place = F.col(by).cast("string").isin(whole)
    clustered = zorder_cluster(t, cols, [by], rows_per_file=rows_per_file, in_place=in_place)
    return replace_table(wh, clustered, layer, table, [by], rows_per_file, sized=False)


def _loaded_fact(spark: SparkSession, folder: str, label: str, period: str) -> Warehouse:
    wh = new_warehouse(spark, label)
    jobs.replay(wh, jobs.ledger_sources(spark, folder, ["store_sales"]), period, stages=("land", "fact"))
    return wh


def weekly_zorder_maintenance(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Load the fact, cluster it by item and customer inside each date; the fact read back."""
    wh = _loaded_fact(spark, folder, "zorder", period)
    zorder_table(wh, *jobs.FACT, ["ss_item_sk", "ss_customer_sk"], jobs.DATE_COL)
    return spark.table(wh.name(*jobs.FACT)).select(*FACT_OUT)


def partition_fact_by_sale_date(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Load the fact split by sale date; row count per partition read back with its schema."""
    wh = _loaded_fact(spark, folder, "parts", period)
    return spark.table(wh.name(*jobs.FACT)).groupBy(jobs.DATE_COL).agg(F.count(F.lit(1)).alias("row_count"))


def fact_partition_file_report(spark: SparkSession, folder: str, period: str = PERIOD) -> DataFrame:
    """Load the fact run by run; files, bytes and rows per sale-date partition.

    The numbers an operator watches to decide when compaction is due.
    Computed on the executors from the scan's file metadata.
    """
    wh = _loaded_fact(spark, folder, "files", period)
    stats = partition_file_stats(spark.table(wh.name(*jobs.FACT)), jobs.DATE_COL)
    return stats.select(jobs.DATE_COL, F.col("files").cast("bigint"), F.col("bytes").cast("bigint"),
                        F.col("row_count").cast("bigint"))
