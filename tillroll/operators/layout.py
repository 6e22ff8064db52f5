"""Physical layout jobs: file statistics, compaction and Z-order clustering.

None of these changes a table's rows; they only change how rows are spread
over files, so filters can skip more row groups and readers open fewer files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import Warehouse, partition_files, reattach_table, replace_partitions

# Files are compacted towards this size.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def partition_file_stats(table: DataFrame, col: str) -> DataFrame:
    """Files and bytes per partition value, from the scan's ``_metadata`` column.

    Aggregated per file first, which collapses map-side, so only one row per
    file is shuffled and only one row per partition value is returned.
    """
    per_file = table.select(col, F.col("_metadata.file_path").alias("_f"),
                            F.col("_metadata.file_size").alias("_s")).groupBy(col, "_f").agg(
        F.max("_s").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy(col).agg(F.count(F.lit(1)).alias("files"), F.sum("_s").alias("bytes"),
                                     F.sum("_n").alias("row_count"))


def fragmented_partitions(spark: SparkSession, path: str, col: str, target_bytes: int, only=None) -> dict[str, int]:
    """Partition values of ``col`` with more files than their size needs at ``target_bytes``, and how many it needs.

    Decided from a listing of the partition directories (only those of the
    values in ``only`` when given), without reading data.
    """
    out = {}
    names = None if only is None else [f"{col}={v}" for v in only]
    for name, (files, size) in partition_files(spark, path, names).items():
        key, _, value = name.partition("=")
        needed = max(1, math.ceil(size / target_bytes))
        if key == col and files > needed:
            out[value] = needed
    return dict(sorted(out.items()))


def compact_files(wh: Warehouse, layer: str, table: str, col: str, target_bytes: int = TARGET_FILE_BYTES,
                  only=None) -> list:
    """Rewrite fragmented partitions of ``col`` into few files; others keep theirs.

    ``only`` restricts the check to some partition values (those a run just
    wrote).  Returns the partition values rewritten.  Rows do not change.
    """
    t = reattach_table(wh.spark, wh.name(layer, table), wh.path(layer, table))
    if t is None:
        return []
    dtype = t.schema[col].dataType
    frag = fragmented_partitions(wh.spark, wh.path(layer, table), col, target_bytes, only)
    if frag:
        values = [int(v) if dtype.typeName() in ("integer", "long", "short") else v for v in frag]
        # Every file gets a task of its own, so a task holds no more than one file's rows.
        first = [0, *accumulate(frag.values())]
        files = wh.spark.createDataFrame([*zip(values, first, frag.values())], f"{col} {dtype.simpleString()}, _first int, _files int")
        task = F.col("_first") + F.pmod(F.xxhash64(*t.columns), F.col("_files"))
        rows = (t.filter(F.col(col).isin(values)).join(F.broadcast(files), col)
                .repartitionById(first[-1], task.cast("int")).select(*t.columns))
        replace_partitions(wh, rows, layer, table, col, values, sized=False)
        return values
    return []


def _scaled(c: Column, lo, hi, bits: int) -> Column:
    top = (1 << bits) - 1
    span = max(float(hi) - float(lo), 1.0) if lo is not None and hi is not None else 1.0
    base = float(lo) if lo is not None else 0.0
    v = F.floor((c.cast("double") - F.lit(base)) * F.lit(top / span)).cast("long")
    return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(F.least(F.greatest(v, F.lit(0)), F.lit(top)))


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 16) -> Column:
    """A Z-order (Morton) value interleaving ``bits`` bits of each column.

    Each column is scaled to ``[0, 2**bits)`` over its observed range
    (equal-width buckets; NULL goes to bucket 0), then bit ``b`` of column
    ``j`` lands at position ``b * len(cols) + j``.  Built from ``bit_get`` and
    ``shiftleft`` so it stays inside generated code.
    """
    bounds = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    scaled = [_scaled(F.col(c), bounds[f"lo{i}"], bounds[f"hi{i}"], bits) for i, c in enumerate(cols)]
    n = len(cols)
    terms = [F.shiftleft(F.bit_get(s, F.lit(b)).cast("long"), b * n + j)
             for b in range(bits) for j, s in enumerate(scaled)]
    z = terms[0]
    for t in terms[1:]:
        z = z.bitwiseOR(t)
    return z


def zorder_cluster(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), bits: int = 16,
                   rows_per_file: int = 1_000_000, in_place: Column | None = None) -> DataFrame:
    """Order rows so each output file covers a narrow range of every column in ``cols``.

    Rows are range-partitioned on (``by``, z-value) and sorted within each
    task, so files written from it -- split by ``by`` and capped at
    ``rows_per_file`` rows -- hold contiguous stretches of the Z curve.
    Rows that meet ``in_place`` are only sorted, in the tasks that hold them: that is
    enough where one task holds all rows of a value of ``by``.
    """
    keyed = df.withColumn("_z", zorder_key(df, cols, bits))
    moved = keyed if in_place is None else keyed.filter(~F.coalesce(in_place, F.lit(False)))
    n = max(1, math.ceil(moved.count() / rows_per_file))
    out = moved.repartitionByRange(n, *[F.col(c) for c in by], F.col("_z"))
    if in_place is not None:
        out = out.union(keyed.filter(in_place))
    return out.sortWithinPartitions(*by, "_z").drop("_z")
