"""Streaming loads from raw ledger directories.

The raw ledgers are append-only Parquet directories, so Spark's file source
reads them as streams: each landing run adds files, and the stream's
checkpoint records which files were processed.  Every micro-batch is merged
with an operation that is idempotent for that batch, so a batch re-run
after a failure, or a restart from the checkpoint, never repeats or loses
rows:

* rejected rows go to the file sink, whose commit log makes appends exactly-once;
* sales are upserted with "newest arrival wins" (stamp, then columns), which
  is order-independent, so late or re-played rows cannot undo newer ones;
* customer micro-batches are staged by batch id, and the history of the
  keys they touch is recomputed from all staged rows of those keys, so a
  delivery split across micro-batches is still one delivery.

A micro-batch takes as many files as fit ``MICRO_BATCH_BYTES``. Each one rewrites the dates it
touches and publishes what depends on them, so a stream that catches up on many small files
does that once for all of them, not once for each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.rules import is_valid_sale, reject_reason
from tillroll.operators.clean import STAMP, ts_literal, valid_typed_sales
from tillroll.operators.history import build_history, delivery_rows
from tillroll.operators.incremental import FLOOR_TS
from tillroll.plans import jobs
from tillroll.sources.ledgers import DIMENSION_KEYS
from tillroll.sources.tables import (
    Warehouse,
    commit_watermark,
    create_table,
    live_folders,
    read_watermark,
    replace_partitions,
    replace_table,
    table_present,
)

MICRO_BATCH_BYTES = 2 * 1024**3
REJECT_COLUMNS = ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number", "ss_quantity",
                  "ss_sales_price", STAMP]


def read_ledger_stream(wh: Warehouse, name: str, stream: str, micro_batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Rows of the raw ledger ``name`` that ``stream`` has not read yet, as a stream of its files.

    Spark remembers which files a stream has read. Files that maintenance rewrote are new
    to it, so their rows up to the stream's position are passed over.
    """
    schema = jobs.raw_table(wh, name).schema
    base = f"{wh.root.rstrip('/')}/raw/"
    folders = [f.removeprefix(base) for f in live_folders(wh.spark, wh.path("raw", name)).values()]
    position = read_watermark(wh, "raw", f"{name}/{stream}")
    if position is None:
        # Known from its start, so that maintenance leaves alone what it has yet to read.
        position = FLOOR_TS
        commit_watermark(wh, "raw", f"{name}/{stream}", position)
    return (wh.spark.readStream.schema(schema).option("maxBytesPerTrigger", micro_batch_bytes)
            .option("recursiveFileLookup", True).parquet(f"{base}{{{','.join(folders)}}}")
            .filter(~F.contains(F.col("_metadata.file_path"), F.lit("/_versions/")) | (F.col(STAMP) > ts_literal(position))))


def _with_position(wh: Warehouse, name: str, stream: str, newest: dt.datetime, query: StreamingQuery) -> StreamingQuery:
    """``query``, whose position moves to ``newest`` once it has caught up."""
    query.caught_up = lambda: commit_watermark(wh, "raw", f"{name}/{stream}", newest)
    return query


def checkpoint_dir(wh: Warehouse, stream: str) -> str:
    return f"{wh.root.rstrip('/')}/_streams/{stream}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now stream has processed everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    query.caught_up()


def start_rejected_sales(wh: Warehouse, micro_batch_bytes: int = MICRO_BATCH_BYTES) -> StreamingQuery:
    """Append every rejected sales row, with its first broken rule, to the quarantine table."""
    newest = jobs.landed_watermark(wh, "store_sales")
    src = read_ledger_stream(wh, "store_sales", "rejected_sales", micro_batch_bytes)
    rejects = src.filter(~is_valid_sale()).select(*REJECT_COLUMNS, reject_reason().alias("reject_reason"))
    query = (rejects.writeStream.format("parquet").outputMode("append")
             .option("path", wh.path("clean", "stream_sales_rejects"))
             .option("checkpointLocation", checkpoint_dir(wh, "rejected_sales"))
             .trigger(availableNow=True).start())
    return _with_position(wh, "store_sales", "rejected_sales", newest, query)


def _upsert_sales_batch(wh: Warehouse, batch: DataFrame, batch_id: int, then=None) -> None:
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fresh = valid_typed_sales(batch)
    if fresh.isEmpty():
        return
    target = jobs._fact_table(wh)
    if target is None:
        jobs.create_fact(wh, fresh, run_ts)
    else:
        jobs.apply_fact_batch(wh, target, fresh, run_ts, newest_wins=True)
    if then is not None:
        then(run_ts)


def start_sales_to_fact(wh: Warehouse, micro_batch_bytes: int = MICRO_BATCH_BYTES, then=None) -> StreamingQuery:
    """Upsert each micro-batch of the sales ledger into the clean fact, newest arrival winning.

    Rejected rows of the batch are written to the quarantine under their
    batch id, so re-running a batch replaces rather than repeats them.
    """
    newest = jobs.landed_watermark(wh, "store_sales")
    src = read_ledger_stream(wh, "store_sales", "sales_to_fact", micro_batch_bytes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rej = batch.filter(~is_valid_sale()).select(*REJECT_COLUMNS, reject_reason().alias("reject_reason"),
                                                    F.lit(batch_id).cast("bigint").alias("batch_id"))
        if not table_present(wh.spark, wh.path("clean", "stream_fact_rejects")):
            create_table(wh, rej, "clean", "stream_fact_rejects", ["batch_id"])
        else:
            replace_partitions(wh, rej, "clean", "stream_fact_rejects", "batch_id", [batch_id])
        _upsert_sales_batch(wh, batch, batch_id, then)

    query = (src.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir(wh, "sales_to_fact"))
             .trigger(availableNow=True).start())
    return _with_position(wh, "store_sales", "sales_to_fact", newest, query)


def start_monthly_category_sales(wh: Warehouse, micro_batch_bytes: int = MICRO_BATCH_BYTES) -> StreamingQuery:
    """Keep the fact current from the sales stream and republish the mart after each micro-batch."""
    return start_sales_to_fact(wh, micro_batch_bytes,
                               then=lambda run_ts: jobs.refresh_sales_mart(wh, run_ts))


def start_customer_history(wh: Warehouse, micro_batch_bytes: int = MICRO_BATCH_BYTES) -> StreamingQuery:
    """Merge each micro-batch of the customer ledger into the type-2 customer history."""
    name, key = "customer_dim", DIMENSION_KEYS["customer_dim"]
    newest = jobs.landed_watermark(wh, name)
    src = read_ledger_stream(wh, name, "customer_history", micro_batch_bytes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if not table_present(wh.spark, wh.path("clean", "stream_customer_rows")):
            create_table(wh, rows, "clean", "stream_customer_rows", ["batch_id"])
        else:
            replace_partitions(wh, rows, "clean", "stream_customer_rows", "batch_id", [batch_id])
        staged = wh.spark.table(wh.name("clean", "stream_customer_rows")).drop("batch_id")
        keys = (batch.select(F.col(key).cast("int").alias(key)).filter(F.col(key).isNotNull())
                                  .distinct())
        touched = staged.join(keys, staged[key].cast("int") == keys[key], "left_semi")
        versions = build_history(delivery_rows(touched, key), key)
        hist = jobs.history_table(wh, name)
        if hist is None:
            create_table(wh, versions, "clean", name)
            return
        kept = hist.join(keys, key, "left_anti")
        replace_table(wh, kept.unionByName(versions.select(*hist.columns)), "clean", name)

    query = (src.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir(wh, "customer_history"))
             .trigger(availableNow=True).start())
    return _with_position(wh, name, "customer_history", newest, query)


# --- queries over the given ledgers -------------------------------------------------------

def _landed(spark: SparkSession, folder: str, names, label: str, period: str) -> Warehouse:
    from tillroll.plans.pipeline_queries import new_warehouse
    wh = new_warehouse(spark, label)
    jobs.replay(wh, jobs.ledger_sources(spark, folder, names), period, stages=("land",))
    return wh


def stream_rejected_sales(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Stream the landed sales ledger into the quarantine; the quarantine read back."""
    wh = _landed(spark, folder, ["store_sales"], "srej", period)
    run_until_caught_up(start_rejected_sales(wh))
    return spark.read.parquet(wh.path("clean", "stream_sales_rejects")).select(*REJECT_COLUMNS, "reject_reason")


def stream_sales_to_fact(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Stream the landed sales ledger into the clean fact; the fact read back."""
    wh = _landed(spark, folder, ["store_sales"], "sfact", period)
    run_until_caught_up(start_sales_to_fact(wh))
    return spark.table(wh.name(*jobs.FACT)).select(
        "ss_item_sk", "ss_ticket_number", "ss_sold_date_sk", "ss_customer_sk", "ss_quantity", "ss_sales_price",
        "ss_net_paid", STAMP)


def stream_monthly_category_sales(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Stream sales into the fact and keep the monthly mart current; the mart read back."""
    wh = _landed(spark, folder, ["store_sales", "item_dim", "date_dim"], "smart", period)
    for name in ("item_dim", "date_dim"):
        jobs.load_dimension(wh, name)
    run_until_caught_up(start_monthly_category_sales(wh))
    return spark.table(wh.name(*jobs.MART)).select(
        "sales_year", "sales_month", "product_category", "total_quantity_sold", "total_revenue")


def stream_customer_history(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Stream the landed customer ledger into the type-2 history; all versions read back."""
    wh = _landed(spark, folder, ["customer_dim"], "scust", period)
    run_until_caught_up(start_customer_history(wh))
    return spark.table(wh.name("clean", "customer_dim")).select(
        "c_customer_sk", "c_first_name", "c_last_name", "c_email_address", "is_active", "valid_from", "valid_to")
