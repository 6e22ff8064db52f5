"""Type-2 histories of the dimension ledgers and the reports built on them.

Histories here are full recomputes from the whole ledger; the incremental
loader (``tillroll.plans.jobs``) produces the same versions run by run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import STAMP, ts_literal
from tillroll.operators.history import (
    build_history,
    delivery_rows,
    filter_current,
    version_changes,
    versions_as_of,
)
from tillroll.sources.ledgers import DIMENSION_KEYS, read_ledger

ITEM_AS_OF = dt.datetime(2023, 1, 1)
CUSTOMER_AS_OF = dt.datetime(2024, 1, 1)


def history_of(ledger: DataFrame, key: str, every_arrival: bool = False) -> DataFrame:
    """Change-tracked (or every-arrival) history of one dimension ledger."""
    return build_history(delivery_rows(ledger, key), key, every_arrival=every_arrival)


def dimension_history(spark: SparkSession, folder: str, name: str, every_arrival: bool = False) -> DataFrame:
    """History of the dimension ledger ``name`` in ``folder``."""
    return history_of(read_ledger(spark, folder, name), DIMENSION_KEYS[name], every_arrival)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active version of every customer, with the time it has held since."""
    h = filter_current(dimension_history(spark, folder, "customer_dim"))
    return h.select("c_customer_sk", "c_customer_id", "c_first_name", "c_last_name", "c_preferred_cust_flag",
                    "c_birth_year", "c_birth_country", "c_email_address", "valid_from")


def current_items(spark: SparkSession, folder: str) -> DataFrame:
    """Active version of every item."""
    h = filter_current(dimension_history(spark, folder, "item_dim"))
    return h.select("i_item_sk", "i_item_id", "i_current_price", "i_brand", "i_class", "i_category", "valid_from")


def current_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Active version of every calendar day, corrections applied."""
    h = filter_current(dimension_history(spark, folder, "date_dim"))
    return h.select("d_date_sk", "d_date", "d_year", "d_moy", "d_dom", "d_holiday", "d_weekend")


def customer_history_every_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history without change detection: each delivery of a key opens a version."""
    h = dimension_history(spark, folder, "customer_dim", every_arrival=True)
    return h.select("c_customer_sk", "c_first_name", "c_last_name", "c_email_address",
                    "is_active", "valid_from", "valid_to")


def item_category_as_of(spark: SparkSession, folder: str, at: dt.datetime = ITEM_AS_OF) -> DataFrame:
    """Category and price of every item as the item history held them at ``at``."""
    h = versions_as_of(dimension_history(spark, folder, "item_dim"), at)
    return h.select("i_item_sk", "i_category", "i_current_price", "valid_from")


def customer_profile_as_of(spark: SparkSession, folder: str, at: dt.datetime = CUSTOMER_AS_OF) -> DataFrame:
    """Each customer's record as the customer history held it at ``at``."""
    h = versions_as_of(dimension_history(spark, folder, "customer_dim"), at)
    return h.select("c_customer_sk", "c_first_name", "c_last_name", "c_email_address",
                    "c_preferred_cust_flag", "valid_from")


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attribute that differs between consecutive customer versions."""
    h = dimension_history(spark, folder, "customer_dim")
    attrs = [c for c in read_ledger(spark, folder, "customer_dim").columns if c not in ("c_customer_sk", STAMP)]
    return version_changes(h, "c_customer_sk", attrs)


def item_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of an item's category, with old and new category and when."""
    h = dimension_history(spark, folder, "item_dim")
    ch = version_changes(h, "i_item_sk", ["i_category"])
    return ch.select("i_item_sk", "changed_at", F.col("old_value").alias("old_category"),
                     F.col("new_value").alias("new_category"))


def dimension_version_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension and key: number of versions, first and current validity start."""
    parts = []
    for name, key in DIMENSION_KEYS.items():
        h = dimension_history(spark, folder, name)
        parts.append(h.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("valid_from").alias("first_valid_from"),
            F.max(F.when(F.col("is_active"), F.col("valid_from"))).alias("current_valid_from"),
        ).select(F.lit(name).alias("table_name"), "key_value", "versions", "first_valid_from", "current_valid_from"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_as_of_ledgers(ledger: DataFrame, key: str, at: dt.datetime) -> DataFrame:
    """Versions active at ``at`` of the history built only from rows landed by then."""
    landed = ledger.filter(F.col(STAMP) <= ts_literal(at))
    return filter_current(history_of(landed, key))
