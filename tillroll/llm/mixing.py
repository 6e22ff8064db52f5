"""Mix sources to target weights: which documents to take, and how often.

Documents get a hash-random key. Within each source they are ordered by that
key, token counts are summed along the order, and the order is cut exactly where
the source's budget is spent. A budget above the source's size repeats it whole
as often as it fits and cuts the last epoch.

The running sums are distributed: the key's range is divided into ``SLICES``
equal slices per source; slice totals are summed per source (at most ``SLICES``
rows each), and every slice then sums its own documents from its start. A source
that holds most documents is thus spread over thousands of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import n_words, saved

SLICES = 4096
MAX_EPOCHS = 3


def source_targets(totals: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source_key, source_size, weight), one row per source.

    The budget is the sum of all sizes, shared by weight. No target exceeds
    ``max_epochs`` times its source's size; the excess goes to the others by
    weight until none is above. With sources ordered by the budget level at
    which each is full, the full ones are a prefix, found by running sums. Only
    the per-source totals pass through these windows, never documents.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    t = totals.withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", "source_key")
    t = (t.withColumn("left", F.sum("source_size").over(everything)
                      - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
         .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("level", F.col("left") / F.col("weight_left")))
    # From the first source that isn't full on, the level only falls.
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    return (t.withColumn("open_level", level)
            .withColumn("target", F.when(F.col("full_at") <= F.col("level"), F.col("cap"))
                        .otherwise(F.least("cap", F.col("weight") * F.col("open_level"))))
            .select("source_key", "source_size", "weight", "target"))


def cyclic_weights(totals: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Add ``weight`` to the per-source totals: ``weights`` in turn by the source's code points, null last."""
    place = F.row_number().over(Window.orderBy(F.hex(F.col("source_key").cast("binary")))) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_key(source: Column) -> Column:
    """A key without nulls that keeps the order of code points and puts the null source last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def mix_sources(docs: DataFrame, weigh=cyclic_weights, max_epochs: int = MAX_EPOCHS, seed: int = 17,
                slices: int = SLICES) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source; other columns are ignored. ``weigh``
    adds the column weight to a table of source_key and source_size. Returns
    doc_id, size, source_size, target, taken and source, one row per row of
    ``docs``. Null or empty texts have size 0 and are taken 0 times; the null
    source is a source of its own; repeated rows are mixed one by one; an empty
    table gives an empty result. The result depends on the rows alone.
    """
    sizes = saved(docs.select("doc_id", "source", source_key(F.col("source")).alias("source_key"),
                              n_words(F.col("text")).alias("size"),
                              F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source")).alias("place")), "mix-sizes")
    sizes = sizes.withColumn("slice", F.pmod(F.shiftrightunsigned("place", 40), F.lit(slices)).cast("int"))
    per_slice = sizes.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    per_slice = saved(per_slice, "mix-slices")
    totals = per_slice.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(weigh(totals), max_epochs)
    before = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (per_slice.withColumn("start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
              .join(targets, "source_key").drop("slice_size"))
    inside = (Window.partitionBy("source_key", "slice").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(F.lit(0))
    rest = F.col("budget") - F.col("whole") * F.col("source_size")
    return (sizes.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["source_key", "slice"])
            .withColumn("budget", budget).withColumn("whole", whole)
            .withColumn("taken", F.col("whole") * F.col("size")
                        + F.greatest(F.lit(0), F.least("size", rest - F.col("start") - F.col("inside"))))
            .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "source"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix as documents: each row of ``docs`` as often as the mix takes it.

    Only whole documents are kept, so the one that the cut falls into is
    rounded to the nearer whole. ``mix`` comes from :func:`mix_sources` over the
    same rows. Doc ids that occur more than once share their rounded average.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    repeats = (mix.groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
               .select("doc_id", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))))
    return docs.join(repeats, docs["doc_id"].eqNullSafe(repeats["doc_id"])).select(*[docs[c] for c in docs.columns])
