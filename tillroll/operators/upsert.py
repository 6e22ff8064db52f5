"""Upserts into a table that is split by a column which an update may change.

Whole rows are moved once, to the task that writes their partition. Where a key's newest row
lies is found beforehand from keys, partition values and stamps alone: rows that a newer one
in another partition replaces are marked there, and the marks travel with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A partition value with more rows than this is dealt to several tasks, each writing one file.
ROWS_PER_TASK = 5_000_000
# Smaller values share tasks of about this many rows, which are sorted in memory and keep all cores busy.
ROWS_AT_ONCE = 500_000


def locate_newest(rows: DataFrame, keys: Sequence[str], part: str, stamp: str, held: DataFrame | None = None) -> DataFrame:
    """What a batch means for each value of ``part``, in few rows: ``part``, ``keys``, ``_touched``, ``_rows``.

    ``keys`` are filled where a row is replaced by a newer one under another value, else NULL.
    ``_touched`` tells that a key of ``held``, the table's rows, comes to or leaves this value,
    ``_rows`` how many rows of the batch that concerns. Per key the newest row wins, the greater ``part`` on equal stamps.
    """
    cols = [*keys, part, stamp]
    seen = rows.select(*cols, F.lit(False).alias("_held"))
    if held is not None:
        seen = seen.unionByName(held.select(*cols, F.lit(True).alias("_held")))
    w = Window.partitionBy(*keys)
    if held is not None:
        seen = seen.withColumn("_sent", F.bool_or(~F.col("_held")).over(w)).filter("_sent")
    seen = (seen.withColumn("_at", F.max(F.struct(stamp, part)).over(w)[part])
            .withColumn("_was", F.max(F.when(F.col("_held"), F.col(part))).over(w)))
    stale = F.col(part) != F.col("_at")
    touched = F.when(stale, F.col("_held")).otherwise(F.col("_was").isNull() | (F.col("_was") != F.col("_at")))
    marked = seen.select(part, *[F.when(stale, F.col(k)).alias(k) for k in keys], touched.alias("_touched"), "_held")
    return marked.groupBy(part, *keys, "_touched").agg(F.count_if(~F.col("_held")).alias("_rows"))


def merge_partitions(rows: DataFrame, located: DataFrame, keys: Sequence[str], part: str, stamp: str,
                     held: DataFrame | None = None, keep_stamps: bool = True) -> DataFrame:
    """``held`` with ``rows`` merged in, one row per key, and ``_changed``: whether a row differs from the held one.

    The newest row of a key wins, on equal stamps the greatest, column by column with NULL
    lowest. With ``keep_stamps`` a row that only repeats the held one leaves it as it was, stamp
    included. The result is dealt out by ``part``, so that it can be written as it comes.
    """
    content = [c for c in rows.columns if c not in (*keys, part, stamp)]
    both, counts = rows.withColumn("_held", F.lit(False)), located.select(part, "_rows")
    if held is not None:
        both = both.unionByName(held.select(*rows.columns).withColumn("_held", F.lit(True)))
        counts = counts.union(held.groupBy(part).count())
    sizes = dict(counts.groupBy(part).agg(F.sum("_rows")).collect())
    gone = located.filter(F.col(keys[0]).isNotNull()).select(part, *keys, F.lit(True).alias("_gone"))
    both = both.withColumn("_gone", F.lit(False)).unionByName(gone, allowMissingColumns=True)
    by = [part]
    if large := [F.lit(x) for value, n in sizes.items() if n > ROWS_PER_TASK for x in (value, math.ceil(n / ROWS_PER_TASK))]:
        tasks = F.coalesce(F.try_element_at(F.create_map(*large), F.col(part)), F.lit(1))
        both = both.withColumn("_task", F.pmod(F.xxhash64(*keys), tasks))
        by.append("_task")
    row = F.struct(F.col(stamp).alias("at"), F.struct(*content).alias("row"))
    tasks = max(math.ceil(sum(sizes.values()) / ROWS_AT_ONCE), rows.sparkSession.sparkContext.defaultParallelism)
    merged = both.repartition(tasks, *by).groupBy(*by, *keys).agg(
        F.max(F.when(~F.col("_gone"), row)).alias("_new"), F.max(F.when(F.col("_held"), row)).alias("_old"),
        F.max("_gone").alias("_gone")).filter(~F.col("_gone"))
    same = F.coalesce(F.col("_new.row") == F.col("_old.row"), F.lit(False))
    if not keep_stamps:
        same = same & (F.col("_new.at") == F.col("_old.at"))
    values = {c: F.col(f"_new.row.{c}") for c in content} | {stamp: F.when(same, F.col("_old.at")).otherwise(F.col("_new.at"))}
    return merged.select(*[values.get(c, F.col(c)).alias(c) for c in rows.columns], (~same).alias("_changed"))
