"""Typing, validation, stamping and de-duplication of raw rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rows import greatest_row
from tillroll.functions.rules import is_valid_sale

STAMP = "bronze_ingestion_ts"
SALE_KEYS = ["ss_item_sk", "ss_ticket_number"]

# Clean types of the sales fact: keys and quantity narrow to int, money to decimal(7,2).
SALE_TYPES = {
    "ss_sold_date_sk": "int",
    "ss_item_sk": "int",
    "ss_customer_sk": "int",
    "ss_ticket_number": "int",
    "ss_quantity": "int",
    "ss_sales_price": "decimal(7,2)",
    "ss_net_paid": "decimal(7,2)",
}


def ts_literal(ts: dt.datetime | str | None) -> Column:
    """A timestamp_ntz literal (typed, so comparisons reach the Parquet scan).

    Built from ISO text, so neither the Python process's nor the session's
    time zone can shift the wall-clock value.
    """
    if ts is None:
        return F.current_timestamp().cast("timestamp_ntz")
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_audit(df: DataFrame, col: str, ts: dt.datetime | str | None = None) -> DataFrame:
    """Stamp every row of a batch with one processing time (``now`` when omitted)."""
    return df.withColumn(col, ts_literal(ts))


def enforce_types(df: DataFrame, types: Mapping[str, str], on_error: str = "fail") -> DataFrame:
    """Cast the named columns in place.

    ``on_error='fail'`` raises when a non-NULL value does not fit its new type;
    ``'null'`` turns it into NULL.  Independent of the session's ANSI mode.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    casts = {}
    for name, typ in types.items():
        if name not in df.columns:
            continue
        src = F.col(name)
        tried = src.try_cast(typ)
        if on_error == "null":
            casts[name] = tried
        else:
            casts[name] = F.when(
                src.isNotNull() & tried.isNull(),
                F.raise_error(F.concat(F.lit(f"{name} does not fit {typ}: "), src.cast("string"))).cast(typ),
            ).otherwise(tried)
    return df.withColumns(casts)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep sales rows that pass the clean-layer rules (see ``is_valid_sale``)."""
    return df.filter(is_valid_sale())


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(how="any", subset=list(cols))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s keys, renamed to its values, in mapping order."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest on ``prefer`` (e.g. the arrival stamp),
    then column by column in table order, NULL lowest.

    NULL key values form a group of their own, as in ``dropDuplicates``.
    Deterministic, unlike ``dropDuplicates``, and partially aggregated before
    the shuffle so exact repeats collapse map-side.
    """
    return greatest_row(df, keys, prefer=prefer)


def typed_sales(ledger: DataFrame, on_error: str = "fail") -> DataFrame:
    """The sales ledger with keys, quantity and money in their clean types."""
    return enforce_types(ledger, SALE_TYPES, on_error)


def valid_typed_sales(ledger: DataFrame) -> DataFrame:
    """Typed sales rows that pass validation, every occurrence kept."""
    return filter_valid_rows(typed_sales(ledger))


def clean_fact(ledger: DataFrame) -> DataFrame:
    """The clean fact as a full recompute of a sales ledger (or a slice of it).

    Per (item, ticket) the valid row with the latest arrival stamp wins; rows
    of that stamp are ranked column by column in table order, NULL lowest.
    Validation runs before de-duplication, so an invalid row can never take a
    key away from a valid one.
    """
    return dedup_by_key(valid_typed_sales(ledger), SALE_KEYS, prefer=[STAMP])
