"""Grouped aggregates of the marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import is_lapsed


def sum_by_group(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Sum ``measures`` (source column -> output name) per group.

    NULL keys form a group, NULL measures are skipped, and a sum is NULL only
    when every input is.  Spark aggregates partially before the shuffle, so a
    hot group costs one row per map task.
    """
    return df.groupBy(*keys).agg(*[F.sum(F.col(c)).alias(n) for c, n in measures.items()])


def last_activity(df: DataFrame, key: str, date_col: str, name: str = "last_order_date") -> DataFrame:
    """Latest ``date_col`` per ``key``."""
    return df.groupBy(key).agg(F.max(F.col(date_col)).alias(name))


def filter_lapsed(df: DataFrame, last_col: str, as_of: dt.date | str | None = None, days: int = 120) -> DataFrame:
    """Rows whose ``last_col`` is NULL or at least ``days`` old at ``as_of`` (today when omitted)."""
    return df.filter(is_lapsed(last_col, as_of, days))
