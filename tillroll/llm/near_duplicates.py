"""Near-duplicate documents: ProbMinHash signatures, banding, and exact verification.

A document is a weighted set of shingles of ``SHINGLE`` words. Each shingle sends
arrivals of a Poisson process, faster the heavier it is, to the places of a
signature, and every place keeps the first shingle to arrive. It stops sending once
it is later than all places already taken. Two signatures agree at a place as
often as the probability Jaccard similarity of the documents.

Documents that agree on a band of the signature share a bucket. In each bucket the
members are compared with a few hubs, by their true shingle sets, which joins most
classes at a few comparisons a member. Rounds with other hubs follow as long as they
find links. The members of every bucket that then still holds several classes are
joined exactly: sets as similar as asked for share one of their rarest shingles, so
all pairs from different classes that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

SHINGLE = 5
SIMILARITY = 0.8
PLACES = 128
BAND = 5
CHUNK_CHARS = 1 << 20
HUBS = 2
# Long lists of documents with a rare shingle are cut into so many parts.
PARTS = 64
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, modulo 2^64."""
    one = np.ones(1, np.uint64)
    row = lambda b: np.concatenate([one, np.full(size - 1, b, np.uint64).cumprod(dtype=np.uint64)])
    return row(BASE), row(pow(BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The document number and 64-bit hash of every shingle of ``texts``, in order.

    A text of fewer words than a shingle has is one shingle as a whole; one without
    words has none. The hashes come from running sums over all texts at once.
    """
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words])
    joined = np.frombuffer(b" ".join(b" ".join(w) for w in words if w), np.uint8)
    size = 1 << max(20, int(len(joined)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined + np.uint64(1)) * powers[:len(joined)], out=sums[1:])
    gaps = np.flatnonzero(joined == 32)
    begins, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(joined))
    n = np.where(counts > 0, np.maximum(1, counts - SHINGLE + 1), 0)
    doc = np.repeat(np.arange(len(texts)), n)
    first = np.cumsum(counts) - counts
    word = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + first[doc]
    last = np.minimum(word + SHINGLE, first[doc] + counts[doc]) - 1
    at = begins[word] if len(doc) else np.zeros(0, int)
    return doc, _mix((sums[ends[last]] - sums[at]) * inverse[at]) if len(doc) else np.zeros(0, np.uint64)


def signatures(doc: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` documents from their shingles; weights are 1 + ln(count)."""
    # 40 bits of hash beside the document's number: one sort groups and counts them.
    key, count = np.unique(doc.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24), return_counts=True)
    doc, seed = (key >> np.uint64(40)).astype(np.int64), _mix(key & np.uint64((1 << 40) - 1))
    weight, time = 1 + np.log(count), np.zeros(len(key))
    name = seed >> np.uint64(32)
    place, step = (seed & np.uint64(127)).astype(np.int64), (seed >> np.uint64(7) & np.uint64(127)).astype(np.int64) | 1
    # A place holds the arrival time, as ordered bits, above the name of the shingle.
    held = np.full(n * PLACES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(PLACES):
        # Each shingle visits every place once, so gaps grow as fewer places are left.
        chance = ((_mix(seed + np.uint64((i + 1) * BASE % (1 << 64))) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        time = time - np.log(chance) / (weight * (PLACES - i))
        bits = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(held, doc * PLACES + (place + i * step) % PLACES, bits | name)
        latest = held.reshape(n, PLACES).max(1)
        going = bits < latest[doc]
        if not going.any():
            break
        doc, seed, weight, time, name, place, step = (x[going] for x in (doc, seed, weight, time, name, place, step))
    return (held & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n, PLACES)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_CHARS:
            yield begin, i
            begin, size = i, 0
        size += len(t) + 1
    yield begin, len(texts)


def _bands(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, bands): a digest of the text and a number for each band of its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in _chunks(texts):
                part = texts[begin:end]
                doc, hashes = shingles(part)
                rows = signatures(doc, hashes, len(part))
                bands = np.zeros((len(part), PLACES // BAND), np.uint64)
                for b in range(bands.shape[1]):
                    value = np.full(len(part), b, np.uint64)
                    for c in range(b * BAND, b * BAND + BAND):
                        value = _mix(value * np.uint64(BASE) + rows[:, c])
                    bands[:, b] = value
                some = np.isin(np.arange(len(part)), doc)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.array([blake2b(t, digest_size=16).digest() for t in part]),
                     pa.array([r.tolist() if s else [] for r, s in zip(bands.view(np.int64), some)], pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "bands"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        run, "doc_id long, text_key binary, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """(node, shingles): the sorted, packed 32-bit hashes of each document's distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in _chunks(texts):
                doc, hashes = shingles(texts[begin:end])
                cuts = np.searchsorted(doc, np.arange(1, end - begin))
                sets = [np.unique((h >> np.uint64(32)).astype(np.uint32)).tobytes() for h in np.split(hashes, cuts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(sets, pa.binary())], ["node", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "node long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The classes (a, b) of the pairs (x, y, a, b) whose shingle sets have at least that Jaccard similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.frombuffer(x + y, np.uint32)
                union = len(np.unique(both))
                keep.append(len(both) - union >= similarity * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("x"), F.col("shingles").alias("of_x")), "x")
            .join(sets.select(F.col("node").alias("y"), F.col("shingles").alias("of_y")), "y")
            .select("a", "b", "of_x", "of_y").mapInArrow(run, "a long, b long"))


def _rare_pairs(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (x, y, a, b) of ``nodes`` (node, root) from different classes that can be similar, and few others.

    Shingles are ordered by how many nodes have them, rarest first. If two sets have
    enough in common, their first common shingle comes early in both, and enough of
    either set follows it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, packed in enumerate(batch.column(2).to_pylist()):
                found = np.frombuffer(packed, np.uint32).astype(np.int64)
                same = lambda c: np.full(len(found), batch.column(c)[i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (same(0), same(1), np.full(len(found), len(found)), found)],
                                                 ["node", "root", "size", "shingle"])

    every = saved(nodes.join(sets, "node").select("node", "root", "shingles").mapInArrow(
        run, "node long, root long, size long, shingle long"), "open-shingles")
    # Shingles of a single class link nothing, but they count for the places of the others.
    held = every.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("several")).where("n > 1")
    of_node = Window.partitionBy("node")
    alone = F.col("size") - F.count("*").over(of_node)
    need = lambda share: F.col("size") - F.ceil(F.col("size") * share - 1e-6) + 1
    overlap = similarity / (1 + similarity)
    early = saved(every.join(held, "shingle").withColumn("place", alone + F.row_number().over(of_node.orderBy("n", "shingle")))
                  .where(F.col("several") & (F.col("place") <= need(similarity)))
                  .withColumn("short", F.col("place") <= need(2 * overlap)), "rare-shingles")

    def lists(rows: DataFrame, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("node"), F.lit(PARTS))
        return rows.groupBy("shingle", F.col("root").alias(f"root_{name}"), part).agg(
            F.collect_list(F.struct("node", "size", "place")).alias(name)).select("shingle", f"root_{name}", name)

    def possible(s: Column, l: Column) -> Column:
        follow = F.least(s["size"] - s["place"], l["size"] - l["place"])
        return (s["size"] <= l["size"]) & (1 + follow >= overlap * (s["size"] + l["size"]) - 1e-6)

    # The smaller set of a pair has the shingle earlier than the larger one needs to.
    pairs = (lists(early.where("short"), "s").join(lists(early, "l"), "shingle").where("root_s != root_l")
             .withColumn("pair", F.explode(F.flatten(F.transform("s", lambda s: F.transform(
                 F.filter("l", lambda l: possible(s, l)), lambda l: F.struct(s["node"].alias("s"), l["node"].alias("l"))))))))
    return pairs.select(F.greatest("pair.s", "pair.l").alias("x"), F.least("pair.s", "pair.l").alias("y"),
                        F.greatest("root_s", "root_l").alias("a"), F.least("root_s", "root_l").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) is connected with; roots are left out.

    Alternates two steps that hang every node under a smaller one until only stars
    are left. Each is an aggregation and a join, so no node's links come together.
    """
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least)
        links = saved(small.distinct(), "links")
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        inner = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
        if not inner.count():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that every row of ``docs`` (doc_id, text) belongs to.

    Returns doc_id and class_id, the smallest doc_id of the class. Documents are in
    one class if a chain of links connects them; texts are linked if equal, or if
    their sets of five-word shingles have at least ``similarity`` in common. Null texts
    equal empty ones. A row without a doc_id takes the class of equal texts, and
    texts that share a doc_id share its class. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    marked = saved(_bands(docs), "bands")
    texts = marked.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    texts = saved(texts, "texts")
    members = texts.where("node is not null").select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    # How many neighbours a document has in all its buckets; the original of many copies has the most.
    near = F.sum("count").over(Window.partitionBy("node"))
    members = saved(members.join(shared, "bucket").select("bucket", "node", F.col("node").alias("root"), near.alias("near")), "buckets")
    found = members.select("node").distinct()
    sets = saved(_shingle_sets(docs.join(saved(found, "members"), docs["doc_id"] == F.col("node"), "left_semi")
                               .dropDuplicates(["doc_id"])), "shingles")
    merged, turn, last = None, 0, False
    while True:
        unsettled = F.min("root").alias("least"), F.max("root").alias("most")
        if last:
            several = members.groupBy("bucket").agg(*unsettled).where("least < most")
            pairs = _rare_pairs(members.join(several, "bucket", "left_semi").select("node", "root").distinct(), sets, similarity)
        else:
            # The first hubs are the smallest member, so that most classes are stars at once, and the one with most
            # neighbours; all others are drawn by hash, anew in every turn.
            order = [F.xxhash64(F.lit(HUBS * turn + i), "node") for i in range(HUBS)] if turn else [F.col("node"), -F.col("near")]
            hubs = members.groupBy("bucket").agg(
                F.array(*[F.min(F.struct(o.alias("order"), "node", "root")) for o in order]).alias("hubs"),
                *unsettled).where("least < most").select("bucket", "hubs")
            pairs = (members.join(hubs, "bucket").withColumn("hub", F.explode("hubs")).where("root != hub.root")
                     .select(F.greatest("hub.node", "node").alias("x"), F.least("hub.node", "node").alias("y"),
                             F.greatest("hub.root", "root").alias("a"), F.least("hub.root", "root").alias("b")).distinct())
        links = saved(_similar(pairs, sets, similarity).distinct(), "new-links")
        linked, turn = links.count() > 0, turn + 1
        if linked:
            moved = connected(links)
            merged = moved if merged is None else merged.union(moved)
        if last:
            break
        if linked:
            members = saved(members.join(moved.select(F.col("node").alias("root"), F.col("root").alias("under")), "root", "left")
                            .select("bucket", "node", F.coalesce("under", "root").alias("root"), "near"), "buckets")
        last = not linked
    if merged is None:
        return marked.join(texts.select("text_key", "node"), "text_key").select("doc_id", F.col("node").alias("class_id"))
    of_text = texts.select("text_key", "node").join(connected(merged.toDF("a", "b")), "node", "left").select(
        "text_key", F.coalesce("root", "node").alias("class_id"))
    return marked.select("doc_id", "text_key").join(of_text, "text_key").select("doc_id", "class_id")
