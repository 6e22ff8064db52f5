"""Column-level helpers: row ordering, typing, validation rules and labels."""

from tillroll.functions.rows import content_equal, greatest_row, to_int_strict
from tillroll.functions.rules import (
    CHURNED,
    NEVER_ORDERED,
    RECENT,
    churn_label,
    days_since,
    is_lapsed,
    is_valid_sale,
    lateness_bucket,
    reject_reason,
    recency_status,
)

__all__ = [
    "CHURNED",
    "NEVER_ORDERED",
    "RECENT",
    "churn_label",
    "content_equal",
    "days_since",
    "is_lapsed",
    "greatest_row",
    "is_valid_sale",
    "lateness_bucket",
    "recency_status",
    "reject_reason",
    "to_int_strict",
]
