"""A trie of conversations: what they share from their start, and what sharing it saves.

Every distinct sequence of first turns is a node. Totals over subtrees come from parallel
tree contraction (:func:`subtree_totals`), so neither deep nor wide tries need a pass per
level or a task per branch.

* A prefix is recognised by running sums of hashes of its turns, each with its place. The
  sums are distributed like the rows: every conversation is cut into ranges of turns.
* A chain of nodes with the same members is one node of the contracted tree from the start,
  since smallest member and number of members tell it apart. Within a chain, totals differ
  by running sums that the nodes already carry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import n_words, saved

# The name of the prefix without turns.
ROOT = "0-0-0-0-0"


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node: id and ``values``.

    ``tree`` has id, parent (null: a root) and ``values``. Rounds of joins contract it:
    first every leaf is added to its parent and taken away (rake), then every second node
    or so of each unary chain is added to its parent and bypassed (compress). Bypassed nodes
    get their totals afterwards, latest round first, from the child they had. The number of
    rounds grows with the logarithm of the number of nodes, whatever the shape.
    """
    sums = [F.sum(v).alias(f"more_{v}") for v in values]
    bypassed, totals, rounds = [], tree.select("id", *values).where("false"), 0

    def with_children(nodes: DataFrame) -> DataFrame:
        children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count(F.lit(1)).alias("children"), F.min("id").alias("child"))
        return nodes.join(children, "id", "left")

    def without(nodes: DataFrame, gone: DataFrame) -> DataFrame:
        """The other nodes, with the values of those ``gone`` added to their parents."""
        more = gone.groupBy(F.col("parent").alias("id")).agg(*sums)
        return nodes.join(more, "id", "left").select(
            "id", "parent", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])

    def heads(node: str) -> Column:
        return F.xxhash64(F.lit(rounds), node) % 2 == 0

    while True:
        nodes = saved(with_children(tree), "trie-rake")
        if nodes.isEmpty():
            break
        leaves = nodes.where("children is null")
        totals = totals.unionByName(leaves.select("id", *values))
        tree = without(nodes.where("children is not null"), leaves)
        nodes = saved(with_children(tree).withColumn(
            "passed", F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull() & heads("id") & ~heads("child"), F.lit(False))),
            "trie-compress")
        passed = nodes.where("passed")
        bypassed.append(passed.select("id", "child", *values))
        moved = passed.select(F.col("child").alias("id"), F.col("parent").alias("moved_to"))
        tree = (without(nodes.where("not passed"), passed).join(moved, "id", "left")
                .select("id", F.coalesce("moved_to", "parent").alias("parent"), *values))
        rounds += 1
    for passed in reversed(bypassed):
        if passed.isEmpty():
            continue
        below = totals.select(F.col("id").alias("child"), *[F.col(v).alias(f"more_{v}") for v in values])
        found = passed.join(below, "child").select("id", *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values])
        totals = totals.unionByName(saved(found, "trie-expand"))
    return totals


def _running(turns: DataFrame, **columns: Column) -> DataFrame:
    """Add running sums of ``columns`` over each conversation's turns in order.

    Conversations are summed range by range, so one that holds most turns is spread over many tasks.
    """
    piece = F.struct("conv_id", "range")
    inside = Window.partitionBy("conv_id", "range").orderBy("turn", "said").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    turns = saved(turns.withColumns(columns), "trie-turns")
    starts = turns.groupBy("conv_id", "range").agg(*[F.sum(c).alias(c) for c in columns]).select(
        piece.alias("piece"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"start_{c}") for c in columns])
    summed = turns.withColumns({c: F.sum(c).over(inside) for c in columns}).withColumn("piece", piece)
    return (summed.join(starts, "piece").withColumns({c: F.col(c) + F.col(f"start_{c}") for c in columns})
            .drop("piece", *[f"start_{c}" for c in columns]))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and place: what names the prefix up to it and the one before."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", F.md5(F.concat(F.length(said[0]), F.lit(" "), *said)).alias("said"),
                        n_words(said[1]).alias("words"))
    rows = rows.repartitionByRange("conv_id", "turn", "said").withColumn("range", F.spark_partition_id())
    placed = _running(rows, depth=F.lit(1).cast("long"))
    # Halves of two 64-bit hashes, so that sums stay exact; together they are one 128-bit hash of the prefix.
    halves = {f"h{i}{j}": F.shiftrightunsigned(F.xxhash64(F.lit(i), "depth", "said"), 32 * j).bitwiseAND(F.lit(0xFFFFFFFF))
              for i in (0, 1) for j in (0, 1)}
    hashed = placed.withColumns({f"own_{h}": c for h, c in halves.items()}).withColumn("own_words", F.col("words"))
    summed = _running(hashed, words=F.col("words"), **{h: F.col(f"own_{h}") for h in halves})
    return summed.select(
        "conv_id", "depth", F.concat_ws("-", "depth", *halves).alias("prefix"),
        F.concat_ws("-", F.col("depth") - 1, *[F.col(h) - F.col(f"own_{h}") for h in halves]).alias("shorter"),
        (F.col("words") - F.col("own_words")).alias("words_before"), F.col("own_words").alias("words"))


def _sha256_of_ids(ends: DataFrame) -> DataFrame:
    """``prefix`` and the SHA-256 of its conv_ids in ascending order, joined by commas.

    A node may be the end of most conversations. Their ids are sorted in ranges and
    joined to lists there; only lists pass through the one task that can digest them in order.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"prefix": batch.column("prefix"), "conv_id": batch.column("conv_id")})
            keys, ids = table["prefix"].to_pylist(), table["conv_id"].to_pylist()
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            lists = [(keys[i], ids[i], ",".join("" if c is None else str(c) for c in ids[i:j]))
                     for i, j in zip(starts, [*starts[1:], len(keys)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v[k] for v in lists], t) for k, t in enumerate((pa.string(), pa.int64(), pa.string()))],
                names=["prefix", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if prefix != key:
                    if key is not None:
                        done.append((key, running.hexdigest()))
                    key, running = prefix, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield _digests(done)
        if key is not None:
            yield _digests([(key, running.hexdigest())])

    def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["prefix", "sha256"])

    order = ["prefix", "conv_id"]
    lists = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "prefix string, conv_id long, ids string")
    return lists.repartition("prefix").sortWithinPartitions(*order).mapInArrow(digest, "prefix string, sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversations, with totals over their subtrees.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by number, null first; turns of equal number by a digest of role and text. Null roles and
    texts count as empty, repeated rows are turns of their own, and rows without a conv_id
    are one conversation. ``conversations`` (conv_id) adds conversations without turns,
    which end at the root. Without any conversation the result is empty.

    A node is named by its smallest member and its depth. Returns conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that need no second
    look if every shared prefix is read once) and ends_sha256 (of the ids that end here).
    """
    prefixes = saved(_prefixes(turns), "trie-prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    if conversations is not None:
        silent = conversations.select("conv_id", F.lit(ROOT).alias("prefix"), F.lit(0).alias("depth"))
        known = prefixes.select("conv_id", "prefix", "depth").unionByName(silent)
        last = known.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    last = saved(last, "trie-ends")
    root = last.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("prefix"), F.lit(None).cast("string").alias("shorter"), F.lit(0).cast("long").alias("depth"),
        "n_convs", "conv_id", F.lit(0).cast("long").alias("words_before"), F.lit(0).cast("long").alias("words"))
    # Every conversation of a prefix has the same words in it, so any aggregate gives them.
    nodes = prefixes.groupBy("prefix", "shorter", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words_before").alias("words_before"),
        F.max("words").alias("words"))
    nodes = saved(nodes.unionByName(root), "trie-nodes")

    children = nodes.groupBy(F.col("shorter").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("shorter"), F.col("conv_id").alias("parent_conv_id"),
                           F.struct("conv_id", "n_convs").alias("above"))
    nodes = (nodes.join(children, "prefix", "left").join(parents, "shorter", "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("chain", F.struct("conv_id", "n_convs")))
    nodes = saved(nodes, "trie-links")

    chains = saved(nodes.groupBy(F.col("chain").alias("id")).agg(
        F.max(F.when(F.col("above") != F.col("chain"), F.col("above"))).alias("parent"),
        F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.min("words_before").alias("chain_from")), "trie-chains")
    totals = subtree_totals(chains.drop("chain_from"), ["n_leaves", "saved_tokens"])
    totals = chains.select("id", "chain_from").join(totals, "id").withColumnRenamed("id", "chain")
    above_here = (F.col("n_convs") - 1) * (F.col("words_before") - F.col("chain_from"))
    return nodes.join(totals, "chain").join(_sha256_of_ids(last), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"), "n_leaves",
        (F.col("saved_tokens") - above_here).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
