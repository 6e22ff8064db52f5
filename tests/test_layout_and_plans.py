"""Physical checks: compaction, Z-order, pushed-down watermarks and JVM-only plans."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import julian, sale, sales_df, ts
from tillroll.operators import layout
from tillroll.operators.clean import STAMP, clean_fact
from tillroll.operators.incremental import extract_incremental
from tillroll.operators.layout import compact_files, partition_file_stats, zorder_cluster
from tillroll.plans import churn_history, dimension_reports, jobs, maintenance, marts, sales_reports
from tillroll.plans.maintenance import zorder_table
from tillroll.session import new_warehouse_root
from tillroll.sources import tables
from tillroll.sources.tables import Warehouse, create_table, replace_partitions


def _warehouse(spark, label):
    wh = Warehouse(spark, new_warehouse_root(spark, label), prefix=f"t{uuid.uuid4().hex[:6]}_")
    wh.ensure_namespaces()
    return wh


def _many_sales(spark, n=4000, days=4):
    # Made-up sales: n lines spread over a few sale dates, items and customers.
    rows = [sale(i % 97 + 1, i, 1 + i % 5, f"{1 + i % 50}.00", ts(1), julian(dt.date(2023, 12, 1 + i % days)),
                 customer=i % 131 + 1) for i in range(n)]
    return clean_fact(sales_df(spark, rows))


def _files(spark, wh):
    return {r[0]: r[1] for r in partition_file_stats(spark.table(wh.name(*jobs.FACT)), jobs.DATE_COL)
            .select(jobs.DATE_COL, "files").collect()}


def test_compaction_rewrites_only_fragmented_partitions(spark):
    wh = _warehouse(spark, "compact")
    fact = _many_sales(spark)
    # Three partitions written by many tasks (fragmented), one by a single task.
    frag = fact.filter(F.col(jobs.DATE_COL) != julian(dt.date(2023, 12, 4))).repartition(8)
    create_table(wh, frag, *jobs.FACT, [jobs.DATE_COL], sized=False)
    whole = fact.filter(F.col(jobs.DATE_COL) == julian(dt.date(2023, 12, 4))).coalesce(1)
    replace_partitions(wh, whole, *jobs.FACT, jobs.DATE_COL, [julian(dt.date(2023, 12, 4))], sized=False)
    before_rows = sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect()))
    before = _files(spark, wh)
    untouched = julian(dt.date(2023, 12, 4))
    files_untouched = {r[0] for r in spark.table(wh.name(*jobs.FACT)).filter(F.col(jobs.DATE_COL) == untouched)
                       .select("_metadata.file_path").distinct().collect()}
    rewritten = compact_files(wh, *jobs.FACT, jobs.DATE_COL, target_bytes=64 * 1024 * 1024)
    assert untouched not in rewritten and len(rewritten) == 3
    after = _files(spark, wh)
    assert all(after[p] < before[p] for p in rewritten)
    assert {r[0] for r in spark.table(wh.name(*jobs.FACT)).filter(F.col(jobs.DATE_COL) == untouched)
            .select("_metadata.file_path").distinct().collect()} == files_untouched
    assert sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect())) == before_rows
    assert compact_files(wh, *jobs.FACT, jobs.DATE_COL, target_bytes=64 * 1024 * 1024) == []


def test_compaction_gives_each_file_a_task(spark, monkeypatch):
    wh, written = _warehouse(spark, "tasks"), []
    create_table(wh, _many_sales(spark, n=600, days=25).repartition(3), *jobs.FACT, [jobs.DATE_COL], sized=False)
    monkeypatch.setattr(layout, "replace_partitions", lambda wh_, rows, *args, **kwargs: written.append(rows))
    assert len(compact_files(wh, *jobs.FACT, jobs.DATE_COL)) == 25
    dates = written[0].groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(jobs.DATE_COL).alias("dates"))
    assert written[0].count() == 600 and {r.dates for r in dates.collect()} == {1}


def test_tables_are_written_again_in_small_pieces(spark, tmp_path, monkeypatch):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    _many_sales(spark, n=3000, days=1).coalesce(1).write.option("parquet.block.size", 8192).parquet(f"{tmp_path}/one")
    monkeypatch.setattr(tables, "READ_BYTES", 4096)
    tables.write_sized(spark.read.parquet(f"{tmp_path}/one"), f"{tmp_path}/again", sized=False)
    again = spark.read.parquet(f"{tmp_path}/again")
    assert again.count() == 3000 and len(again.inputFiles()) > 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def test_appended_rows_are_read_in_small_pieces(spark, monkeypatch):
    wh, sizes = _warehouse(spark, "append"), []
    monkeypatch.setattr(tables, "READ_BYTES", 4096)
    batch = _many_sales(spark, n=20, days=1)
    hint = type(batch).hint

    def watched(df, *args):
        sizes.append(int(spark.conf.get("spark.sql.files.maxPartitionBytes")))
        return hint(df, *args)

    tables.append_batch(wh, batch, "raw", "store_sales")
    monkeypatch.setattr(type(batch), "hint", watched)
    assert tables.append_batch(wh, batch, "raw", "store_sales").count() == 40 and sizes == [4096]


def test_all_writes_of_a_table_pack_its_files_tightly(spark):
    wh = _warehouse(spark, "packed")
    rows = _many_sales(spark, 40)
    create_table(wh, rows, "clean", "packed", [jobs.DATE_COL])
    tables.append_batch(wh, rows, "clean", "packed", [jobs.DATE_COL])
    replace_partitions(wh, rows, "clean", "packed", jobs.DATE_COL, [julian(dt.date(2023, 12, 4))])
    files = [f for folder in tables.copies(spark, wh.path("clean", "packed")) for f in Path(folder.removeprefix("file:")).rglob("*.parquet")]
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}
    assert len(files) == 12 and codecs == {"ZSTD"}


def test_repeat_report_compares_few_rows_in_a_task(spark, small, monkeypatch):
    want = sorted(map(tuple, sales_reports.duplicate_delivery_report(spark, small).collect()))
    monkeypatch.setattr(sales_reports, "ROWS_PER_TASK", 500)
    report = sales_reports.duplicate_delivery_report(spark, small)
    tasks = -(-spark.read.parquet(f"{small}/store_sales.parquet").count() // 500)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning(ss_sold_date_sk") == 1
    assert sorted(map(tuple, report.collect())) == want


def test_zorder_keeps_rows_and_narrows_files(spark):
    wh = _warehouse(spark, "zorder")
    fact = _many_sales(spark, n=6000, days=2)
    # Start from the layout a load leaves: files sorted by item, each spanning all customers.
    create_table(wh, fact.coalesce(4), *jobs.FACT, [jobs.DATE_COL], rows_per_file=300, sized=False)
    rows = sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect()))

    def worst_spread():
        """The larger of the two columns' average per-file range, as a share of the column's range."""
        t = spark.table(wh.name(*jobs.FACT)).select("ss_item_sk", "ss_customer_sk", "_metadata.file_path")
        full = t.agg(*[(F.max(c) - F.min(c)).alias(c) for c in ("ss_item_sk", "ss_customer_sk")]).first()
        per_file = t.groupBy("file_path").agg(*[(F.max(c) - F.min(c)).alias(c)
                                                for c in ("ss_item_sk", "ss_customer_sk")])
        avg = per_file.agg(*[F.avg(c).alias(c) for c in ("ss_item_sk", "ss_customer_sk")]).first()
        return max(avg[c] / full[c] for c in ("ss_item_sk", "ss_customer_sk"))

    before = worst_spread()
    zorder_table(wh, *jobs.FACT, ["ss_item_sk", "ss_customer_sk"], jobs.DATE_COL, rows_per_file=300)
    assert sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect())) == rows
    after = worst_spread()
    assert before > 0.9 and after < 0.75 * before
    zorder_table(wh, *jobs.FACT, ["ss_item_sk", "ss_customer_sk"], jobs.DATE_COL, rows_per_file=300)
    assert sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect())) == rows


def test_zorder_sorts_partitions_of_one_file_without_a_shuffle(spark, monkeypatch):
    wh, stay = _warehouse(spark, "inplace"), set()
    create_table(wh, _many_sales(spark, n=1200, days=3).coalesce(1), *jobs.FACT, [jobs.DATE_COL], sized=False)
    # One date in several files, which have to be clustered together.
    split, last = julian(dt.date(2023, 12, 4)), julian(dt.date(2023, 12, 3))
    more = spark.table(wh.name(*jobs.FACT)).filter(F.col(jobs.DATE_COL) == last).withColumn(jobs.DATE_COL, F.lit(split))
    replace_partitions(wh, more.repartition(4), *jobs.FACT, jobs.DATE_COL, [split], sized=False)
    rows = sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect()))
    cluster = layout.zorder_cluster

    def watched(df, *args, in_place, **kwargs):
        stay.update(d for d, in df.filter(in_place).select(jobs.DATE_COL).distinct().collect())
        return cluster(df, *args, in_place=in_place, **kwargs)

    monkeypatch.setattr(maintenance, "zorder_cluster", watched)
    zorder_table(wh, *jobs.FACT, ["ss_item_sk", "ss_customer_sk"], jobs.DATE_COL)
    assert stay == {julian(dt.date(2023, 12, d)) for d in (1, 2, 3)}
    assert sorted(map(tuple, spark.table(wh.name(*jobs.FACT)).collect())) == rows
    assert set(_files(spark, wh).values()) == {1}
    # Inside a file, neighbours are close in both columns.
    for date in (split, last):
        t = spark.table(wh.name(*jobs.FACT)).filter(F.col(jobs.DATE_COL) == date).select("ss_item_sk", "ss_customer_sk").toPandas()
        near = t.diff().abs().mean()
        assert near["ss_item_sk"] < 97 / 6 and near["ss_customer_sk"] < 131 / 6


def test_zorder_cluster_sorts_within_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 10).alias("a"), (F.col("id") % 7).alias("b"), "id")
    out = zorder_cluster(df, ["a", "b"], rows_per_file=100)
    assert out.count() == 1000 and out.rdd.getNumPartitions() == 10


def test_watermark_filter_reaches_the_scan(spark, small):
    s = spark.read.parquet(f"{small}/store_sales.parquet")
    plan = extract_incremental(s, STAMP, dt.datetime(2024, 6, 30))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(bronze_ingestion_ts" in plan


def test_queries_have_no_python_udfs_and_prune_columns(spark, small):
    plans = [
        marts.monthly_category_sales_recompute(spark, small),
        marts.customer_recency(spark, small),
        churn_history.churn_by_month_start(spark, small),
        sales_reports.delivery_audit(spark, small),
        dimension_reports.customer_attribute_changes(spark, small),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    mart_plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    # The customer ledger is not read by the monthly mart, and the fact scan reads no unused column.
    assert "customer_dim" not in mart_plan
    assert all("c_email_address" not in part.split("\n")[0] for part in mart_plan.split("ReadSchema")[1:])
