"""Withdraw landings, erase customers, compact ledgers and free the storage of replaced copies.

Raw ledgers are only ever appended to, except here. A withdrawal first repairs the layers that
depend on a ledger and rewrites the ledger last, so a job that was stopped still finds what
it has to repair and is simply run again. Only months of a ledger that hold affected rows are
written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import SALE_KEYS, STAMP, clean_fact, ts_literal
from tillroll.operators.history import build_history, delivery_rows, filter_current
from tillroll.operators.incremental import FLOOR_TS
from tillroll.operators.layout import TARGET_FILE_BYTES, compact_files
from tillroll.plans import jobs
from tillroll.plans.pipeline_queries import CHURN_AS_OF, MART_COLUMNS, new_warehouse
from tillroll.session import shared_dir
from tillroll.sources import fs
from tillroll.sources.ledgers import DIMENSION_KEYS, LEDGERS
from tillroll.sources.tables import Warehouse, expire_replaced, read_watermark, reattach_table, replace_partitions, replace_table

ALL_DAYS = dt.datetime(9999, 1, 1)
# Most sale keys that are sent to every task, some 20 MB.
BROADCAST_KEYS = 1_000_000
CUSTOMER_COPIES = (("marts", "customer_churn_120", "customer_id"), ("clean", "stream_customer_rows", "c_customer_sk"),
                   ("clean", "customer_dim", "c_customer_sk"))

PUBLISHED = {"sales_fact": jobs.FACT, "customer_history": ("clean", "customer_dim"), "item_history": ("clean", "item_dim"),
             "date_history": ("clean", "date_dim"), "monthly_category_sales": jobs.MART, "customer_churn_120": jobs.CHURN}


# --- ledgers -------------------------------------------------------------------------------

def read_by_all_streams(wh: Warehouse, name: str) -> dt.datetime:
    """Up to which arrival every stream that was ever started has read the ledger ``name``."""
    folder = f"{wh.root.rstrip('/')}/raw/_watermarks/{name}"
    return min((read_watermark(wh, "raw", f"{name}/{s}") for s in fs.list_dirs(wh.spark, folder)), default=ALL_DAYS)


def _rewrite_ledger(wh: Warehouse, name: str, leaves: DataFrame | Column, on: str | None = None) -> None:
    """Take rows out of a ledger: those that meet the condition ``leaves``, or whose ``on`` is in it."""
    ledger = reattach_table(wh.spark, wh.name("raw", name), wh.path("raw", name))
    if ledger is None:
        return
    gone = ledger.filter(leaves) if on is None else ledger.join(leaves, on, "left_semi")
    months = [r[0] for r in gone.select(jobs.LANDED).distinct().collect()]
    if not months:
        return
    if read_by_all_streams(wh, name) < jobs.landed_watermark(wh, name):
        raise RuntimeError(f"a stream has not read all of {name} yet; let it catch up first")
    rows = ledger.filter(F.col(jobs.LANDED).isin(months))
    stays = rows.filter(~leaves) if on is None else rows.join(leaves, on, "left_anti")
    replace_partitions(wh, stays, "raw", name, jobs.LANDED, months)


def compact_ledgers(wh: Warehouse, names: Sequence[str] = LEDGERS, target_bytes: int = TARGET_FILE_BYTES) -> dict[str, list[int]]:
    """Rewrite the months of each ledger that lie in more files than they need; returns those months.

    Rows do not change. Months that a stream has yet to read stay as they are: a stream passes
    over rewritten rows only up to where it has read.
    """
    done = {}
    for name in names:
        if reattach_table(wh.spark, wh.name("raw", name), wh.path("raw", name)) is None:
            continue
        only = None
        if (position := read_by_all_streams(wh, name)) < jobs.landed_watermark(wh, name):
            months = wh.spark.table(wh.name("raw", name)).select(jobs.LANDED).distinct().collect()
            only = [m for m, in months if m < position.year * 100 + position.month]
        done[name] = compact_files(wh, "raw", name, jobs.LANDED, target_bytes, only)
    return done


# --- withdrawal ----------------------------------------------------------------------------

def withdraw_landings(wh: Warehouse, start: dt.datetime, end: dt.datetime) -> None:
    """Bring every layer to what it would hold had no row stamped from ``start`` to before ``end`` arrived.

    Sales fall back to their newest remaining valid row or disappear, dimension versions
    that a withdrawn row opened give way to their predecessors, and both marts are published
    again. Watermarks stay, so the next refresh neither skips nor repeats rows.
    """
    faulty = (F.col(STAMP) >= ts_literal(start)) & (F.col(STAMP) < ts_literal(end))
    _withdraw_sales(wh, faulty)
    for name in DIMENSION_KEYS:
        _withdraw_versions(wh, name, faulty)
    for name in LEDGERS:
        _rewrite_ledger(wh, name, faulty)
    jobs.refresh_sales_mart(wh, publish=True)
    if (published := read_watermark(wh, *jobs.CHURN)) is not None:
        jobs.rebuild_churn(wh, published.date())


def _withdraw_sales(wh: Warehouse, faulty: Column) -> None:
    """Recompute the fact's sales that a faulty row speaks of, and take faulty rows out of the quarantine."""
    ledger, fact = jobs.raw_table(wh, "store_sales"), reattach_table(wh.spark, wh.name(*jobs.FACT), wh.path(*jobs.FACT))
    if ledger is None or fact is None:
        return
    shared_dir(wh.spark)
    loaded = read_watermark(wh, *jobs.FACT) or FLOOR_TS
    keys = ledger.filter(faulty).select(*SALE_KEYS).dropna().distinct().checkpoint()
    low, high = keys.agg(F.min("ss_ticket_number"), F.max("ss_ticket_number")).first()
    if low is None:
        return
    # Receipt numbers grow with time, so their range keeps most row groups unread.
    in_range = F.col("ss_ticket_number").between(low, high)
    left = ledger.filter(~faulty & in_range & (F.col(STAMP) <= ts_literal(loaded)))
    # Few sales were delivered at other times too. They are found by their keys alone, so that
    # whole rows of the ledger and the fact stay where they are.
    known = left.select(*SALE_KEYS).join(keys, SALE_KEYS, "left_semi").distinct().checkpoint()
    known = known.withColumn("_known", F.lit(True))
    if known.count() <= BROADCAST_KEYS:
        known = F.broadcast(known)
    wanted = clean_fact(left.join(known, SALE_KEYS, "left_semi").select(*left.columns))
    wanted = wanted.withColumn(jobs.SILVER, ts_literal(loaded)).select(*fact.columns).checkpoint()
    # All other sales of the period have a faulty stamp in the fact as well.
    current = (fact.filter(in_range).join(known, SALE_KEYS, "left")
               .filter(faulty | F.col("_known")).select(*fact.columns).checkpoint())
    a, b = current.drop(jobs.SILVER), wanted.drop(jobs.SILVER)
    dates = a.exceptAll(b).select(jobs.DATE_COL).union(b.exceptAll(a).select(jobs.DATE_COL)).distinct()
    touched = sorted(r[0] for r in dates.collect())
    if touched:
        on_dates = F.col(jobs.DATE_COL).isin(touched)
        rows = fact.filter(on_dates).join(keys, SALE_KEYS, "left_anti").select(*fact.columns).unionByName(wanted.filter(on_dates))
        jobs.log_rewritten_partitions(wh, touched)
        replace_partitions(wh, rows, *jobs.FACT, jobs.DATE_COL, touched)
        jobs.log_rewritten_partitions(wh, touched)
    rejects = reattach_table(wh.spark, wh.name(*jobs.REJECTS), wh.path(*jobs.REJECTS))
    if rejects is not None:
        loads = [r[0] for r in rejects.filter(faulty).select("loaded_after").distinct().collect()]
        if loads:
            replace_partitions(wh, rejects.filter(F.col("loaded_after").isin(loads) & ~faulty), *jobs.REJECTS, "loaded_after", loads)


def _withdraw_versions(wh: Warehouse, name: str, faulty: Column) -> None:
    """Rebuild the versions of every key that a faulty row speaks of."""
    key, ledger, history = DIMENSION_KEYS[name], jobs.raw_table(wh, name), jobs.history_table(wh, name)
    if ledger is None or history is None:
        return
    loaded = read_watermark(wh, "clean", name) or FLOOR_TS
    keys = ledger.filter(faulty).select(F.col(key).cast("int").alias(key)).dropna().distinct().checkpoint()
    if keys.isEmpty():
        return
    left = ledger.filter(~faulty & (F.col(STAMP) <= ts_literal(loaded)))
    rebuilt = build_history(delivery_rows(left.join(keys, key, "left_semi").select(*left.columns), key), key)
    kept = history.join(keys, key, "left_anti").select(*history.columns)
    replace_table(wh, kept.unionByName(rebuilt.select(*history.columns)), "clean", name)


# --- erasure -------------------------------------------------------------------------------

def erase_customers(wh: Warehouse, customers: DataFrame) -> dict[str, int]:
    """Erase ``customers`` (c_customer_sk) from every layer that holds personal data.

    Their sales keep the bare key and stay in all totals. Replaced copies of the rewritten tables
    are removed as far as ``wh`` wrote them; returns the bytes left in copies of other runs by table, which the
    retention rules of the storage have to remove. The history comes last, so a list taken from it is still whole after a stop.
    """
    shared_dir(wh.spark)
    asked = customers.select(F.col("c_customer_sk").cast("int").alias("c_customer_sk")).dropna().distinct().checkpoint()
    _rewrite_ledger(wh, "customer_dim", asked, "c_customer_sk")
    for layer, table, key in CUSTOMER_COPIES:
        rows = reattach_table(wh.spark, wh.name(layer, table), wh.path(layer, table))
        if rows is None:
            continue
        mine = asked.withColumnRenamed("c_customer_sk", key)
        if not rows.join(mine, key, "left_semi").isEmpty():
            by = [c.name for c in wh.spark.catalog.listColumns(wh.name(layer, table)) if c.isPartition]
            replace_table(wh, rows.join(mine, key, "left_anti").select(*rows.columns), layer, table, by)
    tables = [("raw", "customer_dim"), *[(layer, table) for layer, table, _ in CUSTOMER_COPIES]]
    return {f"{layer}.{table}": expire_replaced(wh, layer, table, dt.timedelta(0))["remaining_bytes"] for layer, table in tables}


# --- expiry --------------------------------------------------------------------------------

def free_replaced(wh: Warehouse, older_than: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Remove replaced copies of all published tables; rows, bytes removed and bytes remaining of each."""
    freed = []
    for label, (layer, table) in PUBLISHED.items():
        rows = reattach_table(wh.spark, wh.name(layer, table), wh.path(layer, table))
        if rows is not None:
            freed.append((label, rows.count(), *expire_replaced(wh, layer, table, older_than).values()))
    return wh.spark.createDataFrame(freed, "table_name string, row_count bigint, removed_bytes bigint, remaining_bytes bigint")


# --- queries over the given ledgers --------------------------------------------------------

def loaded_warehouse(spark: SparkSession, folder: str, label: str, names: Sequence[str] = LEDGERS) -> Warehouse:
    """A new warehouse with all deliveries of ``folder`` landed, loaded and published."""
    wh = new_warehouse(spark, label)
    jobs.run_pipeline(wh, jobs.ledger_sources(spark, folder, names), ALL_DAYS, CHURN_AS_OF,
                      dimensions=[n for n in names if n in DIMENSION_KEYS])
    return wh


def withdraw_faulty_landings(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2024, 6, 1),
                             end: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Load everything, withdraw what landed in June 2024; the monthly mart afterwards."""
    wh = loaded_warehouse(spark, folder, "withdraw")
    withdraw_landings(wh, start, end)
    return spark.table(wh.name(*jobs.MART)).select(*MART_COLUMNS)


def erase_listed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, erase the customers without an e-mail address; the customer history afterwards."""
    wh = loaded_warehouse(spark, folder, "erase", ["store_sales", "customer_dim", "date_dim"])
    erase_customers(wh, filter_current(jobs.history_table(wh, "customer_dim")).filter("c_email_address IS NULL"))
    return jobs.history_table(wh, "customer_dim").drop(STAMP)
