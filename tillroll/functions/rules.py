"""Business rules of the clean layer and the marts, as Spark columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Churn mart labels, as published to dashboards.
NEVER_ORDERED = "Never Ordered"
CHURNED = "Churned (>120 Days)"
RECENT = "Recent"

# Key columns that must be present for a sale to enter the clean fact,
# in the order the rejection reasons are checked.
SALE_KEY_RULES = [
    ("ss_sold_date_sk", "null_date"),
    ("ss_customer_sk", "null_customer"),
    ("ss_item_sk", "null_item"),
    ("ss_ticket_number", "null_ticket"),
]


def is_valid_sale() -> Column:
    """Keys present, quantity above zero, unit price present.

    Zero or negative prices and a missing net paid are allowed.  The result is
    never NULL, so ``filter(~is_valid_sale())`` selects exactly the rejects.
    """
    cond = F.col("ss_quantity").isNotNull() & (F.col("ss_quantity") > 0) & F.col("ss_sales_price").isNotNull()
    for c, _ in SALE_KEY_RULES:
        cond = cond & F.col(c).isNotNull()
    return cond


def reject_reason() -> Column:
    """The first clean-layer rule a sales row breaks, or NULL for a valid row."""
    expr = None
    for c, reason in SALE_KEY_RULES:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    expr = expr.when(F.col("ss_quantity").isNull() | (F.col("ss_quantity") <= 0), F.lit("bad_quantity"))
    expr = expr.when(F.col("ss_sales_price").isNull(), F.lit("null_price"))
    return expr


def _as_of_col(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))).cast("date")


def days_since(date_col: str | Column, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole days from ``date_col`` to ``as_of`` (today when omitted); NULL in, NULL out."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.datediff(_as_of_col(as_of), c)


def churn_label(last_col: str | Column) -> Column:
    """'Never Ordered' for a NULL last order date, otherwise the churned label."""
    c = F.col(last_col) if isinstance(last_col, str) else last_col
    return F.when(c.isNull(), F.lit(NEVER_ORDERED)).otherwise(F.lit(CHURNED))


def recency_status(days: str | Column, threshold: int = 120) -> Column:
    """Never ordered, churned (``days >= threshold``; the boundary day counts) or recent."""
    d = F.col(days) if isinstance(days, str) else days
    return (F.when(d.isNull(), F.lit(NEVER_ORDERED))
            .when(d >= threshold, F.lit(CHURNED))
            .otherwise(F.lit(RECENT)))


def is_lapsed(last_col: str | Column, as_of: dt.date | str | Column | None = None, days: int = 120) -> Column:
    """No purchase at all, or the last one at least ``days`` before ``as_of`` (the boundary day counts)."""
    c = F.col(last_col) if isinstance(last_col, str) else last_col
    return c.isNull() | (days_since(c, as_of) >= days)


def lateness_bucket(lag_days: str | Column) -> Column:
    """Bucket the days between sale and arrival for the late-arrival report."""
    d = F.col(lag_days) if isinstance(lag_days, str) else lag_days
    return (F.when(d < 0, F.lit("early"))
            .when(d <= 1, F.lit("0-1"))
            .when(d <= 7, F.lit("2-7"))
            .when(d <= 30, F.lit("8-30"))
            .when(d <= 120, F.lit("31-120"))
            .otherwise(F.lit("over 120")))
