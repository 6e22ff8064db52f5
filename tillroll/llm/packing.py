"""Pack documents into training sequences of several permitted lengths.

Pieces are placed largest first, each into the open sequence that it fills best. If
none has room, a new one is opened at the length whose cost per token promises to be
least, judged by what the pieces still to come could fill. In the end every sequence
shrinks to the smallest permitted length that holds its contents.

Pieces are dealt at random into groups of about ``GROUP_PIECES``, packed side by
side: with so many pieces in each, their sizes are spread as in the whole.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import n_words, saved

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# A sequence costs its length, as much again for attention at ATTENTION tokens, and a fixed part.
ATTENTION = 65_536
OVERHEAD = 32
GROUP_PIECES = 4000


def sequence_cost(capacity: int) -> float:
    """What training on one sequence of this length costs, in tokens."""
    return OVERHEAD + capacity + capacity ** 2 / ATTENTION


def pack(sizes: list[int], capacities: tuple[int, ...] = CAPACITIES, cost=sequence_cost) -> list[tuple[int, int]]:
    """(sequence, capacity) for each of ``sizes``, none above the largest capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rising = [sizes[i] for i in reversed(order)]
    room: list[tuple[int, int]] = []
    used, place = [], [0] * len(sizes)
    for done, i in enumerate(order, 1):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            left = len(order) - done
            free = min((c for c in capacities if c >= size), key=lambda c: (cost(c) / _fill(size, c, rising, left), c))
            sequence = len(used)
            used.append(0)
        place[i] = sequence
        used[sequence] += size
        if free > size:
            insort(room, (free - size, sequence))
    return [(s, capacities[bisect_left(capacities, used[s])]) for s in place]


def _fill(size: int, capacity: int, rising: list[int], left: int) -> int:
    """Tokens that a sequence would hold if the largest fitting ones of the ``left`` smallest pieces joined ``size``."""
    filled = size
    while left and (left := bisect_right(rising, capacity - filled, 0, left)):
        left -= 1
        filled += rising[left]
    return max(1, filled)


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, cost=sequence_cost) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to sequences.

    A document's size is its number of words and an end mark, so null and empty
    texts have size 1. Documents above the largest capacity are cut into pieces of
    that size and a rest; nothing is dropped, and repeated rows are packed one by
    one. Returns a row for each piece: group and sequence, which name a sequence
    together, its capacity, the offset of the piece in it, doc_id, and the start and
    size of the piece in its document.
    """
    longest = max(capacities)
    size = n_words(F.col("text")) + 1
    pieces = (docs.select(F.col("doc_id").cast("long"), size.alias("n"))
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(longest))))
              .select("doc_id", "start", F.least(F.lit(longest), F.col("n") - F.col("start")).alias("size")))
    # Equal pieces are counted and numbered, so that many of them are spread over the groups, alike in every run.
    pieces = saved(pieces.groupBy("doc_id", "start", "size").agg(F.count(F.lit(1)).alias("copies")), "pieces")
    groups = math.ceil((pieces.agg(F.sum("copies")).first()[0] or 0) / GROUP_PIECES) or 1
    pieces = pieces.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    spread = F.xxhash64("doc_id", "start", "size", "copy")
    pieces = pieces.select("doc_id", "start", "size", F.pmod(spread, F.lit(groups)).cast("int").alias("group"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "doc_id", "start"], ascending=[False, True, True])
        packed = pack(pdf["size"].tolist(), capacities, cost)
        pdf["sequence"], pdf["capacity"] = zip(*packed)
        pdf["offset"] = pdf.groupby("sequence")["size"].cumsum() - pdf["size"]
        return pdf[["group", "sequence", "capacity", "offset", "doc_id", "start", "size"]]

    return pieces.groupBy("group").applyInPandas(
        run, "group int, sequence int, capacity int, offset long, doc_id long, start long, size long")
