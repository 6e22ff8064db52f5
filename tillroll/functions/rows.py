"""Whole-row helpers built from Spark struct expressions.

Spark orders structs field by field with NULL lowest, and compares them for
equality with NULL equal to NULL.  That gives two building blocks that stay
inside whole-stage code generation:

* ``max(struct(c1, c2, ...))`` picks the greatest row of a group compared
  column by column, and it aggregates partially before the shuffle, so a key
  repeated a million times still moves only one row per map task.
* ``struct(a...) == struct(b...)`` is an exact, NULL-safe content comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def greatest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                 prefer: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the greatest row compared on ``prefer`` then ``order``.

    ``order`` defaults to all columns in table order.  NULL sorts lowest.  The
    result keeps the input's columns and column order.
    """
    cols = list(df.columns)
    order = list(order) if order is not None else cols
    ranking = list(prefer) + [c for c in order if c not in prefer]
    # Alias the ranking fields uniquely; unranked columns ride along at the end.
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(ranking)]
    rest = [c for c in cols if c not in ranking]
    fields += [F.col(c).alias(f"_p{i}") for i, c in enumerate(rest)]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"))
    out = []
    for c in cols:
        if c in ranking:
            out.append(F.col(f"_row._o{ranking.index(c)}").alias(c))
        else:
            out.append(F.col(f"_row._p{rest.index(c)}").alias(c))
    return picked.select(*out)


def content_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Exact, NULL-safe equality of two column lists (NULL equals NULL)."""
    return F.struct(*left) == F.struct(*right)


def to_int_strict(c: Column | str, name: str | None = None) -> Column:
    """Cast to 32-bit int, failing the job when a non-NULL value does not fit.

    The check is explicit so the result does not depend on the session's ANSI
    setting; NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    label = name or (c if isinstance(c, str) else "value")
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when((col < F.lit(INT_MIN)) | (col > F.lit(INT_MAX)),
              F.raise_error(F.concat(F.lit(f"{label} does not fit int: "), col.cast("string"))).cast("int"))
        .otherwise(col.cast("int"))
    )
