"""Star joins against dimension versions.

No side is marked for broadcast: adaptive execution chooses by the bytes it measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.operators.history import filter_current

def join_star_current(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]],
                      already_current: bool = False) -> DataFrame:
    """Inner-join the fact to the active version of each ``(dim, fk, pk)``.

    Facts without an active match drop out.
    """
    out = fact
    for dim, fk, pk in dims:
        cur = dim if already_current else filter_current(dim)
        out = out.join(cur, out[fk] == cur[pk], "inner")
    return out


def join_lookup(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Inner join resolving a key against whatever versions ``dim`` holds."""
    return fact.join(dim, fact[fk] == dim[pk], "inner")


def join_left_activity(entities: DataFrame, activity: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Attach activity to entities, keeping entities that have none."""
    return entities.join(activity, on, "left")
