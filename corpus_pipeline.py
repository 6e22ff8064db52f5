"""From raw documents to training sequences: filter, remove near-duplicates, mix and pack.

Each stage takes (spark, docs, sf_dir) and returns documents again, the last one the
sequences. Its result is written before the next stage reads it, so a lost executor
or a failed stage costs only that stage.

The first two stages filter in the pass that scores the texts, so no text is moved to be dropped.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, mixing, near_duplicates, packing, toxicity
from tillroll.llm.common import read_table, saved, share_library

ROW = "_corpus_row"
# Languages that the sequences are for; documents in any other one go.
LANGUAGES = ("de", "en", "es", "fr")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written so that it stays the same."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] = LANGUAGES) -> DataFrame:
    """Drop documents that are in none of ``languages``, and those without a text or without a letter.

    Where no document names its language, there is none to learn from, and all with a letter stay.
    """
    share_library(spark)
    return language.keep_languages(docs, language.train(docs), languages)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of at least 0.7. Null texts count as empty."""
    share_library(spark)
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each class of near-duplicates. Null texts count as empty, and one of them stays."""
    share_library(spark)
    docs = _numbered(docs)
    # Rows are told apart by their numbers, since a doc_id can be null or repeated.
    classes = near_duplicates.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = (docs.select("doc_id", ROW).join(classes.select(F.col("doc_id").alias(ROW), "class_id"), ROW)
             .groupBy("class_id").agg(F.min_by(ROW, order).alias(ROW)))
    # The kept numbers grow with the documents, so they are never broadcast.
    return docs.join(saved(first.select(ROW), "kept").hint("merge"), ROW, "left_semi").select([c for c in docs.columns if c != ROW])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights. Documents without a word go."""
    docs = _numbered(docs)
    mix = mixing.mix_sources(docs.select(F.col(ROW).alias("doc_id"), "text", "source"))
    whole = docs.select(F.col(ROW).alias("doc_id"), F.struct([c for c in docs.columns if c != ROW]).alias("row"))
    return mixing.repeat_documents(whole, mix).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training sequences."""
    share_library(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_class),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each reading what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
