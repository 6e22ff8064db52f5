"""Document fingerprints: a hash tree over sections, paragraphs and pieces of sentences.

Every text becomes a tree. Its leaves are pieces of at most ``PIECE`` characters
that end with their sentence, a paragraph (line) is the hash of its leaves, a
section the hash of its paragraphs, the root the hash of its sections. Equal roots
mean equal texts. Where roots differ, equal branches are skipped and the differing
ones locate the edit.

A fingerprint is text: the root in hex, then ``/`` and a section each; a section
has its paragraphs joined by ``.``, and each leaf takes four characters.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 40
PIECES = re.compile(rf"[^.!?]{{1,{PIECE}}}[.!?]*|[.!?]+")
SECTION_PARAGRAPHS = 8


def _hash(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    sections, nodes, shown = [], [], []
    written = []

    def close() -> None:
        sections.append(_hash(b"".join(nodes)))
        written.append(".".join(shown))
        nodes.clear()
        shown.clear()

    for line in (text or "").split("\n"):
        leaves = [_hash(p.encode("utf-8", "surrogatepass")) for p in PIECES.findall(line)]
        nodes.append(_hash(b"".join(leaves)))
        shown.append(urlsafe_b64encode(b"".join(leaf[:3] for leaf in leaves)).decode())
        # The lines themselves say where a section ends, so an edit moves no later border.
        if not leaves or nodes[-1][0] % SECTION_PARAGRAPHS == 0:
            close()
    if nodes:
        close()
    return "/".join([_hash(b"".join(sections)).hex(), *written])


def _leaves(paragraph: str) -> list[str]:
    return [paragraph[i:i + 4] for i in range(0, len(paragraph), 4)]


def leaf_counts(print_: str) -> Counter:
    """How often each leaf occurs in a fingerprint."""
    return Counter(leaf for s in print_.split("/")[1:] for p in s.split(".") for leaf in _leaves(p))


def likeness(a: Counter, b: Counter) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1; two without leaves are alike."""
    total = sum(a.values()) + sum(b.values())
    return 2 * sum((a & b).values()) / total if total else 1.0


def edited_leaves(old: str, new: str) -> list[tuple[int, int, int]]:
    """(section, paragraph, leaf) of the leaves of ``new`` that ``old`` lacks, skipping branches they share."""
    if old[:32] == new[:32]:
        return []
    old_sections = old.split("/")[1:]
    paragraphs = {p for s in old_sections for p in s.split(".")}
    leaves = {leaf for p in paragraphs for leaf in _leaves(p)}
    return [(i, j, k) for i, s in enumerate(new.split("/")[1:]) if s not in old_sections
            for j, p in enumerate(s.split(".")) if p not in paragraphs
            for k, leaf in enumerate(_leaves(p)) if leaf not in leaves]


def with_next_document(docs: DataFrame, each, schema: str, ranges: int | None = None) -> DataFrame:
    """Apply ``each(doc_id, text, next_text)`` to every document and return its rows.

    The next document is the one with the next smaller doc_id, for the smallest the
    largest; null ids come last, repeated ids are ordered by text. Documents are
    shuffled once, into ranges of doc_ids, and the head of each range also goes to
    the range before it. Only the bounds and heads of the ranges reach the driver.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Several ranges for each task even out their sizes.
    ranges = ranges or 8 * tasks
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    below = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b > F.col("doc_id"))) if bounds else F.lit(0)
    number = F.when(F.col("doc_id").isNull(), F.lit(len(bounds) + 1)).otherwise(below)
    heads = sorted((r["n"], r["head"]) for r in docs.groupBy(number.alias("n")).agg(F.max("doc_id").alias("head")).collect())
    before, head = [None] * (len(bounds) + 2), [None] * (len(bounds) + 2)
    for i, (n, first) in enumerate(heads):
        before[n], head[n] = heads[i - 1][0], first
    at = lambda values, kind: F.get(F.lit(F.array(*[F.lit(v).cast(kind) for v in values])), F.col("n"))
    here = F.struct(F.col("n").alias("range"), F.lit(False).alias("head"))
    there = F.struct(at(before, "int").alias("range"), F.lit(True).alias("head"))
    placed = (docs.withColumn("n", number)
              .withColumn("place", F.explode(F.when(F.col("doc_id").eqNullSafe(at(head, "long")), F.array(here, there))
                                             .otherwise(F.array(here))))
              .select("place.range", "place.head", "doc_id", "text").repartition(tasks, "range")
              .sortWithinPartitions("range", "head", F.desc_nulls_last("doc_id"), "text"))
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = []
            for range_, is_head, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and waiting[0] == range_:
                    rows.append(each(waiting[1], waiting[2], text))
                waiting = None if is_head else (range_, doc_id, text)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), arrow)], schema=arrow)

    return placed.mapInArrow(run, schema)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document beside an edited copy and its next document.

    The edited text has the last third of the code points replaced by as many from
    the start of the next document (see :func:`with_next_document`). Returns one
    row per row of ``docs`` (doc_id, text; other columns are ignored). Null texts
    count as empty; a lone document is its own next one; no rows give no rows.
    """
    def each(doc_id, text, following):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        prints = [fingerprint(t) for t in (text, edited, following)]
        own, near, other = map(leaf_counts, prints)
        return (doc_id, len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), *prints[:2],
                1.0 if prints[0] == prints[1] else likeness(own, near), 1.0 if prints[0] == prints[2] else likeness(own, other))

    return with_next_document(docs, each, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double")
