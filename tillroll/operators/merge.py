"""Merges over immutable DataFrames: each returns the next table contents.

Parquet tables have no MERGE statement, so a merge is a pure function
``(target, batch) -> next target`` built from joins and unions; the table
layer then writes only the partitions it touched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if ``df`` holds two rows with the same key (NULL equal to NULL)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError(f"batch is not unique on {list(keys)}")


def changed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Source rows whose key is new, or whose ``compare`` columns differ from the target's."""
    tcols = [F.col(c).alias(f"_t_{c}") for c in compare]
    t = target.select(*keys, F.lit(True).alias("_t_hit"), *tcols)
    joined = source.join(t, list(keys), "left")
    differs = F.struct(*[F.col(c) for c in compare]) != F.struct(*[F.col(f"_t_{c}") for c in compare])
    return joined.filter(F.col("_t_hit").isNull() | differs).select(*source.columns)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 compare: Sequence[str] | None = None, check_unique: bool = False) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest.

    With ``compare``, a source row equal to its target row on those columns
    (NULL-safe) leaves the target row as it was, stamps included.
    """
    if check_unique:
        assert_unique(source, keys)
    upserts = source if compare is None else changed_rows(target, source, keys, compare)
    kept = target.join(upserts.select(*keys), list(keys), "left_anti")
    return kept.unionByName(upserts.select(*target.columns))


def merge_additive(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                   measures: Mapping[str, str], stamp: str | None = None,
                   drop_when_zero: str | None = None) -> DataFrame:
    """Add a batch of partial sums to a running total, inserting new groups.

    ``measures`` maps a column to its aggregate (``sum`` or ``max``).  NULL group
    keys match each other, NULL measures are skipped, and results are cast back
    to the target's types.  ``drop_when_zero`` names a row-count measure: groups
    whose count falls to zero (all rows retracted) disappear.
    """
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    aggs = [fns[fn](F.col(c)).cast(target.schema[c].dataType).alias(c) for c, fn in measures.items()]
    if stamp is not None:
        aggs.append(F.max(F.col(stamp)).alias(stamp))
    out = target.unionByName(delta.select(*target.columns)).groupBy(*keys).agg(*aggs)
    if drop_when_zero is not None:
        out = out.filter(F.col(drop_when_zero) != 0)
    return out.select(*target.columns)
