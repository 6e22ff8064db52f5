"""The four raw arrival ledgers a landing run delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGERS = ("store_sales", "customer_dim", "item_dim", "date_dim")

# Business key of each dimension ledger.
DIMENSION_KEYS = {
    "customer_dim": "c_customer_sk",
    "item_dim": "i_item_sk",
    "date_dim": "d_date_sk",
}


def ledger_path(folder: str, name: str) -> str:
    """Path of a ledger extract inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one ledger extract (a Parquet file or directory) from ``folder``."""
    return spark.read.parquet(ledger_path(folder, name))
