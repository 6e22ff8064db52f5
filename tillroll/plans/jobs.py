"""The incremental pipeline: land, load the clean layer, maintain the marts.

One run of ``run_pipeline`` is the daily refresh: land the raw rows of the
run, load the clean fact and the three dimension histories from rows newer
than their committed watermarks, then refresh the monthly sales mart and
rebuild the churn list.  Each step reads only what is new, writes only what
it touched, and commits its watermark last, so a failed run is simply run
again.

Clean fact
    Partitioned by ``ss_sold_date_sk``.  A run reduces its increment to the
    latest valid row per key, finds keys that are new or whose content
    changed, and rewrites only the date partitions holding those rows (their
    new date and, for re-dated sales, their old one).  ``silver_ingestion_ts``
    is the time the row's partition was last rewritten.

Monthly sales mart
    Maintained through ``sales_by_date_item``, a small table of sums per
    (date key, item) -- bounded by calendar x items, not by sales volume.
    Date partitions the fact load logged as rewritten since the mart's
    watermark are re-aggregated whole (corrections and moved sales need no retraction logic), and the
    published mart is regrouped from it against the current calendar and
    item versions, so it always equals a full recompute.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import SALE_KEYS, STAMP, stamp_audit, ts_literal, valid_typed_sales
from tillroll.operators.history import build_history, delivery_rows, filter_current, merge_scd2, rewind_history
from tillroll.operators.incremental import FLOOR_TS, extract_incremental, skip_if_empty
from tillroll.operators.layout import compact_files
from tillroll.operators.upsert import locate_newest, merge_partitions
from tillroll.plans.marts import churn_list
from tillroll.plans.sales_reports import rejected_sales
from tillroll.session import shared_dir
from tillroll.sources.ledgers import DIMENSION_KEYS, LEDGERS, read_ledger
from tillroll.sources.tables import (
    Warehouse,
    append_batch,
    commit_watermark,
    create_table,
    live_folders,
    read_watermark,
    reattach_table,
    replace_partitions,
    replace_table,
    table_present,
)

DATE_COL = "ss_sold_date_sk"
# Raw ledgers are split by the month that rows arrived in, as 202406 for June 2024.
LANDED = "landed_month"
SILVER = "silver_ingestion_ts"
FACT = ("clean", "store_sales")
REJECTS = ("clean", "store_sales_rejects")
PARTITION_LOG = ("clean", "store_sales_partition_log")
BASE = ("marts", "sales_by_date_item")
# Days whose sums are written together.
DATE_BLOCK = 30
# Most blocks of 64 receipt numbers that are sent to every task, some 30 MB.
BROADCAST_BLOCKS = 1_000_000
MART = ("marts", "monthly_category_sales")
CHURN = ("marts", "customer_churn_120")
CHURN_INPUTS = ("store_sales", "customer_dim", "date_dim")


# --- raw layer ---------------------------------------------------------------------

def ingest_tables(wh: Warehouse, sources: Mapping[str, DataFrame], ts: dt.datetime | None = None) -> None:
    """Land each source, whole and stamped with the run time, in its append-only raw ledger."""
    wh.ensure_namespaces()
    for name, df in sources.items():
        append_landing(wh, name, stamp_audit(df, STAMP, ts))


def append_landing(wh: Warehouse, name: str, batch: DataFrame) -> None:
    """Append stamped rows to the raw ledger ``name``."""
    month = (F.year(STAMP) * 100 + F.month(STAMP)).cast("int")
    append_batch(wh, batch.withColumn(LANDED, month), "raw", name, [LANDED])


def raw_table(wh: Warehouse, name: str, after: dt.datetime = FLOOR_TS) -> DataFrame | None:
    """The raw ledger ``name`` as delivered, without months that ended before ``after``."""
    ledger = reattach_table(wh.spark, wh.name("raw", name), wh.path("raw", name))
    if ledger is None:
        return None
    return ledger.filter(F.col(LANDED).isNull() | (F.col(LANDED) >= after.year * 100 + after.month)).drop(LANDED)


def land_delivered(wh: Warehouse, sources: Mapping[str, DataFrame], until: dt.datetime) -> dict[str, bool]:
    """Append delivered rows (stamps kept) newer than the ledger's content and before ``until``.

    Deliveries arrive in stamp order, so "newer than what the ledger holds"
    makes re-running a landing a no-op instead of a duplicate.
    """
    wh.ensure_namespaces()
    landed = {}
    for name, src in sources.items():
        floor = landed_watermark(wh, name)
        batch = src.filter((F.col(STAMP) > ts_literal(floor)) & (F.col(STAMP) < ts_literal(until)))
        if skip_if_empty(batch):
            landed[name] = False
            continue
        hi = batch.agg(F.max(STAMP)).first()[0]
        append_landing(wh, name, batch)
        commit_watermark(wh, "raw", name, hi)
        landed[name] = True
    return landed


def landed_watermark(wh: Warehouse, name: str) -> dt.datetime:
    """The newest arrival stamp a raw ledger holds.

    Starts from the committed marker and looks only for rows newer than it
    (rows appended by a run that stopped before committing).  That filter is
    pushed into the Parquet scan, so older row groups are skipped by their
    statistics instead of the whole ledger being read.
    """
    marker = read_watermark(wh, "raw", name) or FLOOR_TS
    current = raw_table(wh, name, marker)
    if current is None:
        return FLOOR_TS
    newer = current.filter(F.col(STAMP) > ts_literal(marker)).agg(F.max(STAMP)).first()[0]
    return newer or marker


# --- clean layer -----------------------------------------------------------------------

def _fact_table(wh: Warehouse) -> DataFrame | None:
    return reattach_table(wh.spark, wh.name(*FACT), wh.path(*FACT))


def quarantine_rejects(wh: Warehouse, increment: DataFrame, watermark: dt.datetime) -> None:
    """Keep the increment's rejected rows in their own table.

    The table is partitioned by ``loaded_after``, the watermark (epoch
    microseconds) the increment was read after, so re-running an increment
    replaces its own partition instead of repeating rows.
    """
    after = int((watermark - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    rej = rejected_sales(increment).withColumn("loaded_after", F.lit(after).cast("bigint"))
    if not table_present(wh.spark, wh.path(*REJECTS)):
        create_table(wh, rej, *REJECTS, ["loaded_after"])
        return
    replace_partitions(wh, rej, *REJECTS, "loaded_after", [after])


def load_fact(wh: Warehouse, raw: DataFrame | None = None, quarantine: bool = True) -> list | bool:
    """Load new sales rows into the clean fact; returns False when nothing was new,
    else the date partitions written.

    Typed, validated, reduced to the newest valid row per (item, ticket),
    compared with the fact: new keys are inserted, changed rows replaced and
    identical re-sends left as they were.  Only touched date partitions are
    rewritten, and a sale moved to another date leaves its old partition.
    """
    spark = wh.spark
    wm = read_watermark(wh, *FACT) or FLOOR_TS
    raw = raw if raw is not None else raw_table(wh, "store_sales", wm)
    inc = extract_incremental(raw, STAMP, wm)
    if skip_if_empty(inc):
        return False
    hi = inc.agg(F.max(STAMP)).first()[0]
    if quarantine:
        quarantine_rejects(wh, inc, wm)
    rows = valid_typed_sales(inc)
    target = _fact_table(wh)
    if target is None and wm != FLOOR_TS:
        raise RuntimeError(f"{wh.name(*FACT)} has a watermark but no files; restore it before loading")
    if target is None:
        create_fact(wh, rows, hi)
        commit_watermark(wh, *FACT, hi)
        return _fact_partitions(wh)
    touched = apply_fact_batch(wh, target, rows, hi)
    commit_watermark(wh, *FACT, hi)
    return touched


def log_rewritten_partitions(wh: Warehouse, dates) -> None:
    """Record which fact partitions a run rewrote (or emptied), for the marts to refresh.

    Readers of the log re-aggregate whole partitions, so recording a
    partition twice, or one whose replacement then failed, only costs a re-read.
    Entries carry the time of logging, so a later one is newer than any mart
    refreshed before it, whatever data the run was for.
    """
    if not dates:
        return
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(int(d), at) for d in sorted(set(dates))]
    df = wh.spark.createDataFrame(rows, f"{DATE_COL} int, rewritten_at timestamp_ntz")
    append_batch(wh, df, *PARTITION_LOG)


def create_fact(wh: Warehouse, rows: DataFrame, run_ts: dt.datetime) -> None:
    """First load of the clean fact from valid typed rows, with every written partition logged."""
    shared_dir(wh.spark)
    located = locate_newest(rows, SALE_KEYS, DATE_COL, STAMP).checkpoint()
    fact = merge_partitions(rows, located, SALE_KEYS, DATE_COL, STAMP).drop("_changed")
    create_table(wh, fact.withColumn(SILVER, ts_literal(run_ts)), *FACT, [DATE_COL], sized=False)
    log_rewritten_partitions(wh, _fact_partitions(wh))


def on_tickets_of(target: DataFrame, rows: DataFrame) -> DataFrame | None:
    """The fact rows whose receipt also occurs in the batch ``rows``; None for an empty batch.

    Receipt numbers grow with sale time and the fact is split by sale date, so their range, pushed
    into the Parquet scan, skips most row groups. Late sales widen the range. The batch's receipts
    are therefore sent to every task as well, 64 numbers in a row of one bit each, so that
    other fact rows are dropped where they are read.
    """
    ticket = F.col("ss_ticket_number")
    block, bit = F.shiftright(ticket, 6), ticket.bitwiseAND(F.lit(63))
    tickets = rows.groupBy(block.alias("_block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_tickets")).checkpoint()
    lo, hi, blocks = tickets.agg(F.min("_block"), F.max("_block"), F.count("_block")).first()
    if not blocks:
        return None
    in_range = target.filter(ticket.between(lo * 64, hi * 64 + 63))
    if blocks > BROADCAST_BLOCKS:
        return in_range
    return (in_range.join(F.broadcast(tickets), block == F.col("_block"))
            .filter(F.getbit("_tickets", bit) == 1).select(*target.columns))


def apply_fact_batch(wh: Warehouse, target: DataFrame, rows: DataFrame, run_ts: dt.datetime,
                     newest_wins: bool = False) -> list:
    """Upsert valid typed rows into the fact by rewriting touched partitions.

    The newest row of a key wins. By default a row that differs from the fact's only in its
    stamp leaves it as it was; with ``newest_wins`` it replaces that one too.
    Returns the rewritten date keys.
    """
    shared_dir(wh.spark)
    same_tickets = on_tickets_of(target, rows)
    if same_tickets is None:
        return []
    located = locate_newest(rows, SALE_KEYS, DATE_COL, STAMP, same_tickets).checkpoint()

    def merged(dates: list) -> DataFrame:
        on_dates = F.col(DATE_COL).isin(dates)
        return merge_partitions(rows.filter(on_dates), located.filter(on_dates), SALE_KEYS, DATE_COL, STAMP,
                                target.filter(on_dates), keep_stamps=not newest_wins)

    dates = dict(located.groupBy(DATE_COL).agg(F.max("_touched")).collect())
    touched = [d for d, sure in dates.items() if sure]
    # Dates on which only known sales arrived again: has any of them changed?
    if repeated := [d for d, sure in dates.items() if not sure]:
        touched += [d for d, in merged(repeated).filter("_changed").select(DATE_COL).distinct().collect()]
    if not touched:
        return []
    touched.sort()
    new_parts = merged(touched).drop("_changed").withColumn(SILVER, ts_literal(run_ts))
    # Logged before the switch (a crash then costs a harmless re-read) and after it
    # (so a mart refreshed in between still sees the new contents).
    log_rewritten_partitions(wh, touched)
    replace_partitions(wh, new_parts, *FACT, DATE_COL, touched, sized=False)
    log_rewritten_partitions(wh, touched)
    return touched


def load_dimension(wh: Warehouse, name: str, raw: DataFrame | None = None, every_arrival: bool = False) -> bool:
    """Apply new deliveries of a dimension ledger to its type-2 history."""
    key = DIMENSION_KEYS[name]
    target = history_table(wh, name)
    wm = read_watermark(wh, "clean", name) or FLOOR_TS
    raw = raw if raw is not None else raw_table(wh, name, wm)
    inc = extract_incremental(raw, STAMP, wm)
    if skip_if_empty(inc):
        return False
    hi = inc.agg(F.max(STAMP)).first()[0]
    rows = delivery_rows(inc, key)
    if target is None:
        if wm != FLOOR_TS:
            raise RuntimeError(f"{wh.name('clean', name)} has a watermark but no files; restore it before loading")
        create_table(wh, build_history(rows, key, every_arrival=every_arrival), "clean", name)
    else:
        # A run that stopped before its watermark may have merged these deliveries already.
        merged = merge_scd2(rewind_history(target, wm), rows, key, every_arrival=every_arrival)
        replace_table(wh, merged, "clean", name)
    commit_watermark(wh, "clean", name, hi)
    return True


def history_table(wh: Warehouse, name: str) -> DataFrame | None:
    return reattach_table(wh.spark, wh.name("clean", name), wh.path("clean", name))


# --- marts -----------------------------------------------------------------------------

def _fact_partitions(wh: Warehouse) -> list[int]:
    return [int(d.split("=", 1)[1]) for d in live_folders(wh.spark, wh.path(*FACT)) if d]


def refresh_sales_mart(wh: Warehouse, run_ts: dt.datetime | None = None, publish: bool = False) -> DataFrame | None:
    """Bring ``sales_by_date_item`` up to date and republish the monthly mart.

    Only blocks of dates that hold a changed one are written again. ``publish`` republishes
    the mart even if no watermark of its inputs moved.
    """
    spark = wh.spark
    fact = _fact_table(wh)
    if fact is None:
        return None
    # Read before the log, which then holds every partition loaded up to here.
    loaded = read_watermark(wh, *FACT) or FLOOR_TS
    wm = read_watermark(wh, *BASE) or FLOOR_TS
    log = reattach_table(spark, wh.name(*PARTITION_LOG), wh.path(*PARTITION_LOG))
    if log is None:
        # A fact loaded without a partition log: treat every partition as rewritten now.
        log_rewritten_partitions(wh, _fact_partitions(wh))
        log = reattach_table(spark, wh.name(*PARTITION_LOG), wh.path(*PARTITION_LOG))
    fresh = log.filter(F.col("rewritten_at") > ts_literal(wm)).agg(
        F.max("rewritten_at").alias("hi"), F.collect_set(DATE_COL).alias("dates")).first()
    base_path = wh.path(*BASE)
    if fresh["hi"] is not None:
        changed = sorted(fresh["dates"])
        sums = fact.filter(F.col(DATE_COL).isin(changed)).groupBy(DATE_COL, "ss_item_sk").agg(
            F.sum("ss_quantity").alias("quantity"), F.sum("ss_net_paid").cast("decimal(17,2)").alias("revenue"),
            F.count(F.lit(1)).alias("lines")).withColumn("date_block", F.floor(F.col(DATE_COL) / DATE_BLOCK).cast("int"))
        if table_present(spark, base_path):
            blocks = sorted({d // DATE_BLOCK for d in changed})
            old = reattach_table(spark, wh.name(*BASE), base_path)
            kept = old.filter(F.col("date_block").isin(blocks) & ~F.col(DATE_COL).isin(changed))
            replace_partitions(wh, kept.select(*sums.columns).unionByName(sums), *BASE, "date_block", blocks)
        else:
            create_table(wh, sums, *BASE, ["date_block"])
        commit_watermark(wh, *BASE, fresh["hi"])
        source_hi = fresh["hi"]
    else:
        source_hi = wm
    base = reattach_table(spark, wh.name(*BASE), base_path)
    dates = history_table(wh, "date_dim")
    items = history_table(wh, "item_dim")
    if base is None or dates is None or items is None:
        return None
    # Republish only when the sums or a dimension the mart joins moved since the last publish.
    inputs = {BASE[1]: source_hi, FACT[1]: loaded, **{n: read_watermark(wh, "clean", n) or FLOOR_TS for n in ("date_dim", "item_dim")}}
    published = {n: read_watermark(wh, MART[0], f"{MART[1]}/{n}") for n in inputs}
    if not publish and inputs == published and table_present(spark, wh.path(*MART)):
        return reattach_table(spark, wh.name(*MART), wh.path(*MART))
    d = filter_current(dates).select("d_date_sk", "d_year", "d_moy")
    i = filter_current(items).select("i_item_sk", "i_category")
    mart = (base.join(d, base[DATE_COL] == d["d_date_sk"], "inner")
            .join(i, base["ss_item_sk"] == i["i_item_sk"], "inner")
            .groupBy(F.col("d_year").alias("sales_year"), F.col("d_moy").alias("sales_month"),
                     F.col("i_category").alias("product_category"))
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                 F.sum("revenue").cast("decimal(17,2)").alias("total_revenue"))
            .withColumn("gold_update_ts", ts_literal(run_ts))
            .withColumn("source_max_ts", ts_literal(source_hi)))
    out = replace_table(wh, mart, *MART, ["sales_year", "sales_month"])
    for name, at in inputs.items():
        commit_watermark(wh, MART[0], f"{MART[1]}/{name}", at)
    return out


def rebuild_churn(wh: Warehouse, as_of: dt.date) -> DataFrame | None:
    """Replace the churn list whole with the state as of ``as_of``.

    Runs even when nothing new arrived.  A run for a date before the last
    published one leaves the list alone, so replaying an old day changes nothing.
    """
    last = read_watermark(wh, *CHURN)
    if last is not None and as_of < last.date():
        return reattach_table(wh.spark, wh.name(*CHURN), wh.path(*CHURN))
    inputs = {n: read_watermark(wh, "clean", n) or FLOOR_TS for n in CHURN_INPUTS}
    fact, custs, dates = _fact_table(wh), history_table(wh, "customer_dim"), history_table(wh, "date_dim")
    if custs is None or dates is None:
        return None
    if fact is None:
        fact = wh.spark.createDataFrame([], "ss_customer_sk int, ss_sold_date_sk int")
    current = filter_current(custs).select("c_customer_sk", "c_first_name", "c_last_name", "c_email_address")
    cal = filter_current(dates).select("d_date_sk", "d_date")
    out = replace_table(wh, churn_list(current, fact, cal, as_of), *CHURN, ["churn_status"])
    for name, at in inputs.items():
        commit_watermark(wh, CHURN[0], f"{CHURN[1]}/{name}", at)
    commit_watermark(wh, *CHURN, dt.datetime.combine(as_of, dt.time()))
    return out


# --- whole runs ------------------------------------------------------------------------

STAGES = ("land", "fact", "compact", "dimensions", "sales_mart", "churn")


def run_pipeline(wh: Warehouse, sources: Mapping[str, DataFrame], until: dt.datetime, as_of: dt.date,
                 stages: Sequence[str] = STAGES, dimensions: Sequence[str] = tuple(DIMENSION_KEYS)) -> None:
    """One refresh: land rows delivered before ``until``, load, then rebuild the marts."""
    if "land" in stages:
        land_delivered(wh, sources, until)
    if "fact" in stages and raw_table(wh, "store_sales") is not None:
        written = load_fact(wh)
        if "compact" in stages and written:
            compact_files(wh, *FACT, DATE_COL, only=written)
    if "dimensions" in stages:
        for name in dimensions:
            if raw_table(wh, name) is not None:
                load_dimension(wh, name)
    if "sales_mart" in stages:
        refresh_sales_mart(wh, dt.datetime.combine(as_of, dt.time()))
    if "churn" in stages:
        rebuild_churn(wh, as_of)


def landing_days(sources: Mapping[str, DataFrame]) -> list[dt.date]:
    """Distinct calendar dates of the arrival stamps across the sources (a short list)."""
    out = None
    for df in sources.values():
        d = df.select(F.to_date(STAMP).alias("d")).filter(F.col("d").isNotNull())
        out = d if out is None else out.union(d)
    return sorted(r[0] for r in out.distinct().collect())


PERIODS = {"day": lambda d: d, "month": lambda d: (d.year, d.month), "year": lambda d: d.year}


def replay(wh: Warehouse, sources: Mapping[str, DataFrame], period: str = "day",
           stages: Sequence[str] = STAGES, dimensions: Sequence[str] = tuple(DIMENSION_KEYS)) -> dt.date:
    """Replay the landing days in order, one pipeline run per ``period``; returns the last day.

    A period is a calendar ``day``, ``month`` or ``year``; its run comes after its
    last landing day.  Any split into runs gives the same tables.
    """
    last_days = {PERIODS[period](day): day for day in landing_days(sources)}
    for day in last_days.values():
        run_pipeline(wh, sources, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), day, stages, dimensions)
    return day


def ledger_sources(spark: SparkSession, folder: str, names: Sequence[str] = LEDGERS) -> dict[str, DataFrame]:
    """The delivered ledgers of ``folder`` as landing sources."""
    return {n: read_ledger(spark, folder, n) for n in names}

