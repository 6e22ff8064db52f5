"""Toxicity scores: boosted trees over dense features of a text, calibrated to probabilities.

The features are the density of words from a lexicon, how near those are to words
that address the reader, and rates of capitals, punctuation and disguised spelling.
The lexicon is learned as well: words found in many more toxic than clean texts. The
trees' output becomes a probability by isotonic regression on labelled rows that the
trees have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tillroll.llm.common import fold, saved

SAMPLE = 20_000
LEXICON = 2_000
THRESHOLD = 0.7

# Words that address the reader, in several languages.
SECOND_PERSON = set("""you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch
    euer usted ustedes ti tus vosotros""".split())
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

WORDS = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")
NEAR = 3

FEATURES = ("lexicon_weight", "lexicon_density", "lexicon_words", "near_second_person", "second_person_density",
            "disguised_lexicon_density", "disguised_density", "capitals", "capital_words", "punctuation", "exclamations",
            "log_words")


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for a whole text."""
    words = WORDS.findall(text.lower())
    n = max(1, len(words))
    hits = [i for i, w in enumerate(words) if w in lexicon]
    you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = sum(any(j in close for j in range(i - NEAR, i + NEAR + 1)) for close in [set(you)] for i in hits) if you else 0
    disguised = DISGUISED.findall(text)
    hidden = sum(w.lower().translate(DISGUISE) in lexicon for w in disguised)
    letters = max(1, len(text))
    original = text.split()
    return [sum(lexicon[words[i]] for i in hits), len(hits) / n, float(len({words[i] for i in hits})), near / n, len(you) / n,
            hidden / n, len(disguised) / n, sum(map(str.isupper, text)) / letters if text else 0.0,
            sum(map(str.isupper, original)) / n, (letters - sum(map(len, words)) - max(0, len(original) - 1)) / letters if text else 0.0,
            text.count("!") / n, math.log1p(len(words))]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON) -> dict[str, float]:
    """Words that mark toxic texts, with their log odds: at most ``size``, from (text, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, every = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORDS.findall(text.lower()))
                every.update(words)
                if label:
                    toxic.update(words)
        yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.string()), pa.array([toxic[w] for w in every], pa.int64()),
                                          pa.array(list(every.values()), pa.int64())], ["word", "toxic", "n"])

    n_all, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).head()
    counts = (labelled.select("text", "label").mapInArrow(run, "word string, toxic long, n long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    odds = F.log(((F.col("toxic") + 0.1) / (n_toxic + 1)) / ((F.col("n") - F.col("toxic") + 0.5) / (n_all - n_toxic + 1)))
    best = (counts.where("toxic >= 3").withColumn("odds", odds).where(F.col("odds") > 2)
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "word").limit(size))
    return {r["word"]: r["odds"] for r in best.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: str) -> DataFrame:
    """The column ``keep`` and the vector ``features`` of every row's text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t or "", lexicon) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [keep, "x"])

    schema = StructType([docs.schema[keep], StructField("x", ArrayType(DoubleType()))])
    return docs.select(keep, "text").mapInArrow(run, schema).select(keep, array_to_vector("x").alias("features"))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, held_out: int = 1, folds: int = 3) -> ToxicityModel:
    """Learn from the texts of at most ``sample`` rows of ``labels`` (doc_id, toxic).

    One fold of the doc_ids is held out. Null labels are ignored; an id that is
    labelled twice counts as toxic if one label says so. If the labels hold a single
    class or none, every score is their mean.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").where(fold(F.col("doc_id"), folds) != held_out)
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows of two numbers are broadcast.
    labelled = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    share = labelled.agg(F.avg("label")).head()[0] or 0.0
    if not 0 < share < 1:
        return ToxicityModel({}, None, None, float(share))
    for_trees = fold(F.concat(F.lit("trees"), F.col("doc_id").cast("string")), 4) != 0
    lexicon = learn_lexicon(labelled.where(for_trees))
    # A number keeps the label beside the row's part through the feature job.
    marked = labelled.withColumn("mark", F.col("label") + F.when(for_trees, 2).otherwise(0))
    rows = saved(with_features(marked, lexicon, "mark"), "toxicity-features")
    rows = rows.withColumn("label", (F.col("mark") % 2).cast("double")).coalesce(8)
    kinds = {r["mark"] for r in rows.select("mark").distinct().collect()}
    if not {2, 3} <= kinds:
        return ToxicityModel(lexicon, None, None, float(share))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, maxBins=64).fit(rows.where("mark >= 2"))
    unseen = _margin(trees.transform(rows.where("mark < 2" if {0, 1} <= kinds else "mark >= 2")))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="margin").fit(unseen.select("margin", "label")), float(share))


def _margin(df: DataFrame) -> DataFrame:
    return df.withColumn("margin", vector_to_array("rawPrediction")[1])


def _scored(docs: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """``keep`` and the score of every row."""
    rows = with_features(docs, model.lexicon, keep)
    if model.trees is None:
        return rows.select(keep, F.lit(model.base).alias("score"))
    scored = model.calibration.transform(_margin(model.trees.transform(rows)).select(keep, "margin"))
    return scored.select(keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` by its whole text.

    Null texts are scored as empty ones. Only doc_id and text are read.
    """
    scored = _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, "doc_id")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, in the pass that scores them."""
    scored = _scored(docs.select(F.struct("*").alias("row"), "text"), model, "row")
    return scored.where(F.col("score") < threshold).select("row.*")
