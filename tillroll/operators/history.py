"""Type-2 (versioned) dimension histories.

A delivery is the set of ledger rows sharing one arrival stamp.  Applying
deliveries one at a time in stamp order -- compare each key's row with the
key's active version, close and open on a change -- is a sequential process,
but its result is a per-key window computation: reduce every delivery to one
row per key, compare each row with the key's previous delivery row (that is
exactly the active version at that moment), keep the rows that differ, and
let each kept row's ``valid_to`` be the next kept row's ``valid_from``.

After the per-(key, delivery) reduction a key holds at most one row per
delivery, so a hot key costs at most "number of deliveries" rows in its
window partition, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rows import greatest_row, to_int_strict
from tillroll.operators.clean import STAMP, ts_literal

VERSION_COLS = ["is_active", "valid_from", "valid_to"]


def delivery_rows(ledger: DataFrame, key: str, stamp: str = STAMP) -> DataFrame:
    """One row per (key, delivery).

    The key is cast to int (failing on overflow), keyless rows are dropped,
    exact repeats collapse, and of several different rows the greatest,
    compared column by column in table order with NULL lowest, is used.
    """
    typed = ledger.withColumn(key, to_int_strict(key)).filter(F.col(key).isNotNull())
    return greatest_row(typed, [key, stamp])


def _tracked(cols: Sequence[str], key: str, stamp: str, track: Sequence[str] | None) -> list[str]:
    if track is not None:
        return list(track)
    return [c for c in cols if c not in (key, stamp) and c not in VERSION_COLS and c != "silver_ingestion_ts"]


def _sequence_to_versions(seq: DataFrame, key: str, at: str, track: Sequence[str], every_arrival: bool) -> DataFrame:
    """Keep the rows of each key's sequence that change its content; link intervals."""
    w = Window.partitionBy(key).orderBy(at)
    if not every_arrival:
        cur = F.struct(*[F.col(c) for c in track])
        prev = F.lag(cur).over(w)
        seq = seq.withColumn("_changed", prev.isNull() | (prev != cur)).filter("_changed").drop("_changed")
    return seq.withColumn("_next", F.lead(at).over(w))


def build_history(deliveries: DataFrame, key: str, stamp: str = STAMP, track: Sequence[str] | None = None,
                  every_arrival: bool = False) -> DataFrame:
    """All versions after applying ``deliveries`` (from ``delivery_rows``) in stamp order.

    With change tracking (default) a key gets a new version only when one of
    ``track`` (default: every column but the key and the stamp) differs from
    its active version, NULL equal to NULL.  ``every_arrival=True`` opens a
    version on every delivery of a key, changed or not.
    """
    cols = deliveries.columns
    tracked = _tracked(cols, key, stamp, track)
    seq = _sequence_to_versions(deliveries, key, stamp, tracked, every_arrival)
    return seq.select(
        *cols,
        F.col("_next").isNull().alias("is_active"),
        F.col(stamp).alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )


def merge_scd2(target: DataFrame, deliveries: DataFrame, key: str, stamp: str = STAMP,
               track: Sequence[str] | None = None, every_arrival: bool = False) -> DataFrame:
    """Next history: apply newer ``deliveries`` to an existing ``target`` history.

    Every delivery must be newer than the target's versions.  Only the active
    row of a key that changes is touched (``is_active`` false, ``valid_to``
    set); closed versions and keys absent from the batch stay as they are.
    A new key gets exactly one active row.
    """
    cols = [c for c in target.columns if c not in VERSION_COLS]
    extra = [c for c in cols if c not in deliveries.columns]
    tracked = _tracked(cols, key, stamp, track)
    closed = target.filter(~F.col("is_active"))
    prior = target.filter(F.col("is_active")).select(
        *cols, F.col("valid_from").alias("_at"), F.lit(True).alias("_prior"))
    incoming = deliveries.select(
        *cols if not extra else [F.col(c) if c in deliveries.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
                                 for c in cols],
        F.col(stamp).alias("_at"), F.lit(False).alias("_prior"))
    seq = _sequence_to_versions(prior.unionByName(incoming), key, "_at", tracked, every_arrival)
    versions = seq.select(
        *cols,
        F.col("_next").isNull().alias("is_active"),
        F.col("_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )
    return closed.select(*cols, *VERSION_COLS).unionByName(versions)


def rewind_history(history: DataFrame, to: dt.datetime | str) -> DataFrame:
    """The history as it was after the deliveries up to ``to``: later versions gone, those they closed open again."""
    ended = F.coalesce(F.col("valid_to") <= ts_literal(to), F.lit(False))
    return history.filter(F.col("valid_from") <= ts_literal(to)).withColumns(
        {"is_active": ~ended, "valid_to": F.when(ended, F.col("valid_to"))})


def open_versions(df: DataFrame, ts: dt.datetime | str | None) -> DataFrame:
    """Make rows open versions: active, valid from ``ts``, no end."""
    return df.withColumns({
        "is_active": F.lit(True),
        "valid_from": ts_literal(ts),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
    })


def filter_current(history: DataFrame) -> DataFrame:
    """The active version of each key."""
    return history.filter(F.col("is_active"))


def versions_as_of(history: DataFrame, at: dt.datetime | str | Column) -> DataFrame:
    """Versions valid at ``at``: ``valid_from <= at < valid_to`` (half-open; open end)."""
    t = at if isinstance(at, Column) else ts_literal(at)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def version_changes(history: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per attribute that differs between consecutive versions of a key.

    Columns: key, ``changed_at`` (the newer version's ``valid_from``),
    ``attribute``, ``old_value``, ``new_value`` (as text; NULL kept).  A key's
    first version produces nothing.  Comparison is exact and NULL-safe.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    pairs = history.select(
        key, "valid_from",
        *[F.lag(F.col(a)).over(w).alias(f"_old_{i}") for i, a in enumerate(attrs)],
        *[F.col(a).alias(f"_new_{i}") for i, a in enumerate(attrs)],
        F.lag(F.col("valid_from")).over(w).alias("_prev_from"),
    ).filter(F.col("_prev_from").isNotNull())
    cells = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"_old_{i}").cast("string").alias("old_value"),
            F.col(f"_new_{i}").cast("string").alias("new_value"),
            (~F.col(f"_old_{i}").eqNullSafe(F.col(f"_new_{i}"))).alias("_diff"),
        )
        for i, a in enumerate(attrs)
    ])
    return (pairs.select(key, F.col("valid_from").alias("changed_at"), F.explode(cells).alias("_c"))
            .filter("_c._diff")
            .select(key, "changed_at", "_c.attribute", "_c.old_value", "_c.new_value"))
