"""Builders for small hand-made ledgers used by the edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

SALES_SCHEMA = (
    "ss_sold_date_sk bigint, ss_sold_time_sk bigint, ss_item_sk bigint, ss_customer_sk bigint, "
    "ss_store_sk bigint, ss_promo_sk bigint, ss_ticket_number bigint, ss_quantity int, "
    "ss_wholesale_cost decimal(7,2), ss_list_price decimal(7,2), ss_sales_price decimal(7,2), "
    "ss_ext_discount_amt decimal(7,2), ss_ext_sales_price decimal(7,2), ss_ext_tax decimal(7,2), "
    "ss_coupon_amt decimal(7,2), ss_net_paid decimal(7,2), ss_net_paid_inc_tax decimal(7,2), "
    "ss_net_profit decimal(7,2), bronze_ingestion_ts timestamp_ntz")

ITEM_SCHEMA = (
    "i_item_sk bigint, i_item_id string, i_rec_start_date date, i_item_desc string, "
    "i_current_price decimal(7,2), i_wholesale_cost decimal(7,2), i_brand_id bigint, i_brand string, "
    "i_class string, i_category_id bigint, i_category string, i_manufact_id bigint, i_size string, "
    "i_color string, i_units string, i_product_name string, bronze_ingestion_ts timestamp_ntz")

DATE_SCHEMA = (
    "d_date_sk bigint, d_date_id string, d_date date, d_year int, d_moy int, d_dom int, d_qoy int, "
    "d_week_seq int, d_day_name string, d_quarter_name string, d_holiday string, d_weekend string, "
    "bronze_ingestion_ts timestamp_ntz")

CUSTOMER_SCHEMA = (
    "c_customer_sk bigint, c_customer_id string, c_current_addr_sk bigint, c_first_name string, "
    "c_last_name string, c_preferred_cust_flag string, c_birth_year int, c_birth_country string, "
    "c_email_address string, bronze_ingestion_ts timestamp_ntz")


def ts(day: int, hour: int = 2) -> dt.datetime:
    """A landing stamp on day ``day`` of January 2024."""
    return dt.datetime(2024, 1, day, hour)


def julian(d: dt.date) -> int:
    """Julian day number of a date, the sale date key."""
    return (d - dt.date(1970, 1, 1)).days + 2440588


def sale(item, ticket, qty, paid, stamp, date_sk=2460311, customer=7, price="1.00"):
    """One made-up sales line; unused money columns are zero."""
    z = Decimal("0.00")
    return (date_sk, 3600, item, customer, 1, None, ticket, qty, z, z,
            None if price is None else Decimal(price), z, z, z, z,
            None if paid is None else Decimal(paid), z, z, stamp)


def sales_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, SALES_SCHEMA)


def item(key, category, stamp, price="9.99"):
    """One made-up item record."""
    return (key, f"I{key}", dt.date(2020, 1, 1), "desc", Decimal(price), Decimal("1.00"), 1, "brand", "class",
            1, category, 1, "M", "red", "Each", "thing", stamp)


def date_row(d: dt.date, stamp, holiday="N"):
    """One calendar record for date ``d``."""
    return (julian(d), f"D{julian(d)}", d, d.year, d.month, d.day, (d.month - 1) // 3 + 1, 1,
            d.strftime("%A"), f"{d.year}Q{(d.month - 1) // 3 + 1}", holiday, "N", stamp)


def customer(key, first, stamp, email=None):
    """One made-up customer record (names and e-mails are invented for the tests)."""
    return (key, f"C{key}", 1, first, "Doe", "Y", 1980, "NOWHERE", email or f"c{key}@example.com", stamp)
