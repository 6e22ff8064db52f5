"""The corpus operators applied to whole tables; each function takes the session and the tables' folder."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    fingerprints,
    html_text,
    language,
    maxent,
    mixing,
    multi_index,
    near_duplicates,
    packing,
    token_files,
    toxicity,
    whitening,
)
from tillroll.llm.common import fold, read_table, share_library


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_library(spark)
    return read_table(spark, folder, name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, to see how well they tell edits from other texts."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return multi_index.nearest_neighbours(_table(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest each document's ids."""
    written = token_files.write_token_files(_table(spark, folder, "documents"), token_files.tokenizer_text())
    return token_files.read_token_files(written, lambda ids: (len(ids), crc32(ids.astype("<u4").tobytes())),
                                        "n_tokens long, ids_crc32 long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every document's pieces."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from six sevenths of them."""
    return maxent.score_texts(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language.train(language.training_rows(docs))
    return language.identify_language(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four main directions of all of them, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
