"""High watermarks and incremental extraction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import ts_literal

# Watermark of a table that does not exist yet, is empty, or has no stamp.
FLOOR_TS = dt.datetime(1900, 1, 1)


def high_watermark(spark: SparkSession, target: DataFrame | None, col: str) -> DataFrame:
    """One row, ``high_watermark``: the greatest ``col`` (NULLs ignored), or the floor.

    ``target=None`` stands for a table that does not exist.  Read errors other
    than a missing table are the caller's to raise; they are never turned into
    the floor here.
    """
    floor = ts_literal(FLOOR_TS)
    if target is None:
        return spark.range(1).select(floor.alias("high_watermark"))
    return target.agg(F.coalesce(F.max(F.col(col)).cast("timestamp_ntz"), floor).alias("high_watermark"))


def watermark_value(spark: SparkSession, target: DataFrame | None, col: str) -> dt.datetime:
    """The high watermark as a Python datetime (one scalar reaches the driver)."""
    return high_watermark(spark, target, col).first()[0]


def extract_incremental(source: DataFrame, col: str, watermark: dt.datetime | str) -> DataFrame:
    """Rows stamped strictly after ``watermark``; NULL stamps are never selected.

    The bound is a typed literal so the filter is pushed into the Parquet scan
    and row groups entirely at or before the watermark are skipped.
    """
    return source.filter(F.col(col) > ts_literal(watermark))


def skip_if_empty(increment: DataFrame) -> bool:
    """True when there is nothing to load (a one-row probe, not a count)."""
    return increment.isEmpty()
