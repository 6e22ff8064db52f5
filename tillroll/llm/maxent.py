"""Language-model scores from a hashed maximum-entropy model.

The probability of a token is that of its class, given the tokens before it, times
that of the token in its class. The class comes from a log-linear model over hashed
features: the previous token, the one before it with the previous skipped, their
classes as a pair, and a class skipped further back. A token's share of its class is
its smoothed frequency.

Counts cover the whole training text. Weights start from the counts of features and
classes and are then corrected in rounds: each round takes the next slice of the
training documents, until all were used once; every task adds up the gradient of its documents, and the sums
move the weights. Words beyond the ``COMMON`` most frequent aren't sent to the
tasks; their counts are joined to the documents that use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import fold, saved

COMMON = 1 << 18
CLASSES = 64
# Class 0 is the end of a text, the next ones are single frequent words, the rest group words by their ending.
SINGLE = 32
BUCKETS = 4096
FEATURES = 4
CHUNK_TOKENS = 1 << 14
# Each round takes its own slice, so there are as many slices as rounds.
ROUNDS, RATE = 3, 0.5
# Features that occur at most so often in a chunk are summed together.
FEW = 16


class Vocabulary(dict):
    """Codes of tokens: the rank of a common word, and one code for all rare words alike in class and bucket."""

    def __init__(self, words: list[bytes], counts: np.ndarray, n_texts: int):
        # Code 0 is the end of a text.
        super().__init__(zip(words, range(1, len(words) + 1)))
        self.common = len(words) + 1
        groups = CLASSES - SINGLE
        rare = np.arange(groups * 1024)
        ending = np.array([self.ending(w) for w in words[SINGLE - 1:]], np.int64)
        self.classes = np.concatenate([np.arange(min(SINGLE, self.common)), SINGLE + ending, SINGLE + rare // 1024]).astype(np.int64)
        known = np.arange(self.common)
        hashed = np.array([crc32(w) % 1024 for w in words[BUCKETS - 1025:]], np.int64)
        self.buckets = np.concatenate([known[:BUCKETS - 1024], BUCKETS - 1024 + hashed, BUCKETS - 1024 + rare % 1024])
        self.log_counts = np.log10(np.concatenate([[n_texts], counts, np.zeros(len(rare))]) + 1)

    @staticmethod
    def ending(word: bytes) -> int:
        return crc32(word[-3:]) % (CLASSES - SINGLE)

    def __missing__(self, word: bytes) -> int:
        return self.common + self.ending(word) * 1024 + crc32(word) % 1024


@lru_cache(maxsize=2)
def _vocabulary(words: bytes, counts: bytes, n_texts: int) -> Vocabulary:
    """One vocabulary for each worker process."""
    return Vocabulary(words.split(), np.frombuffer(counts, np.int64), n_texts)


def _encoded(text: bytes, vocabulary: Vocabulary) -> tuple[bytes, list[tuple[bytes, int]]]:
    """The codes of a text's words and its end, as 32-bit integers, and how often each rare word occurs."""
    words = text.lower().split()
    codes = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
    rare = Counter(words[i] for i in np.flatnonzero(codes >= vocabulary.common))
    return codes.tobytes() + bytes(4), list(rare.items())


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, the one after the last, codes, where texts begin in them) of encoded texts, about ``CHUNK_TOKENS`` at once."""
    first, n = 0, 0
    for i, text in enumerate(texts, 1):
        n += len(text) // 4
        if n >= CHUNK_TOKENS or i == len(texts):
            codes = np.frombuffer(b"".join(texts[first:i]), np.int32).astype(np.int64)
            ends = np.cumsum([len(t) // 4 for t in texts[first:i]])
            yield first, i, codes, np.concatenate([[0], ends[:-1]])
            first, n = i, 0


def _features(codes: np.ndarray, begins: np.ndarray, v: Vocabulary) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of each feature at every token, and the token's class. Before a text there are only ends."""
    back = []
    for distance in (1, 2, 3):
        past = np.zeros_like(codes)
        past[distance:] = codes[:-distance]
        for step in range(distance - 1):
            past[(begins + step)[begins + step < len(codes)]] = 0
        back.append(past)
    one, two, three = back
    pair = v.classes[one] * CLASSES + v.classes[two]
    return [v.buckets[one], v.buckets[two], pair, v.classes[three]], v.classes[codes]


def _class_sums(weights: np.ndarray, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of weights of each class at every token, less the largest one; its exponential; and the total of those."""
    sums = weights[0].take(features[0], 0)
    for w, f in zip(weights[1:], features[1:]):
        sums += w.take(f, 0)
    sums -= sums.max(1, keepdims=True)
    parts = np.exp(sums)
    return sums, parts, parts.sum(1)


def _sum_over_tasks(docs: DataFrame, add, vocabulary: tuple) -> np.ndarray:
    """The sum over all encoded documents of what ``add`` puts into an array of (FEATURES, BUCKETS, CLASSES).

    Rows of the array are summed by Spark, so the driver gets one array whatever the number of tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, total, any_text = _vocabulary(*vocabulary), np.zeros((FEATURES, BUCKETS, CLASSES), np.float32), False
        for batch in batches:
            for _, _, codes, begins in _chunks(batch.column(0).to_pylist()):
                any_text = True
                add(total, *_features(codes, begins, v))
        if any_text:
            parts = total.reshape(-1, 64 * CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "x"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = np.frombuffer(x, np.float32).astype(np.float64)
                sums[part] = sums[part] + x if part in sums else x
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "x"])

    parts = docs.select("codes").mapInArrow(run, "part int, x binary").repartition("part").sortWithinPartitions("part", "x")
    out = np.zeros((FEATURES * BUCKETS // 64, 64 * CLASSES))
    for r in parts.mapInArrow(merge, "part int, x binary").collect():
        out[r["part"]] = np.frombuffer(r["x"], np.float64)
    return out.reshape(FEATURES, BUCKETS, CLASSES)


def _add_counts(total: np.ndarray, features: list[np.ndarray], classes: np.ndarray) -> None:
    for t, f in zip(total, features):
        t += np.bincount(f * CLASSES + classes, minlength=t.size).reshape(t.shape)


def _sums_by_key(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, all below 65,536, and the sum of the rows of each.

    Most keys have few rows: these are added for all such keys at once, first rows, second
    rows and so on. The few frequent keys are summed one by one.
    """
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    times = np.diff(first, append=len(order))
    sums = rows.take(order[first], 0)
    for i in np.flatnonzero(times > FEW):
        sums[i] = rows.take(order[first[i]:first[i] + times[i]], 0).sum(0)
    for turn in range(1, FEW):
        more = np.flatnonzero((times > turn) & (times <= FEW))
        sums[more] += rows.take(order[first[more] + turn], 0)
    return keys[order[first]], sums


def _add_gradient(weights: np.ndarray):
    def add(total: np.ndarray, features: list[np.ndarray], classes: np.ndarray) -> None:
        _, wrong, total_parts = _class_sums(weights, features)
        wrong /= -total_parts[:, None]
        wrong[np.arange(len(classes)), classes] += 1
        for t, f in zip(total, features):
            keys, sums = _sums_by_key(wrong, f)
            t[keys] += sums
    return add


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of ``docs``, in which only A to Z are lower-cased."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(text.lower().split())
                if len(counts) > 1_000_000:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, size: int = COMMON) -> pd.DataFrame:
    """The most frequent words of (word, n), fewer than ``size`` of them, most frequent first.

    How many words occur how often tells from which count on they are so few, so
    that only those words are sent to the driver.
    """
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    least = (counts.groupBy("n").count().withColumn("words", F.sum("count").over(above)).where(F.col("words") < size)
             .agg(F.min("n")).head()[0])
    found = counts.where(F.col("n") >= least if least else F.lit(False)).toPandas()
    return found.sort_values(["n", "word"], ascending=[False, True])


def score_texts(docs: DataFrame, held_out: int = 2, folds: int = 7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model that learns from all but one fold of the doc_ids.

    Returns doc_id, held_out, n_tokens and n_known (the end of the text counts as a
    token), train_tokens, base_score (log10 probability by smoothed frequencies) and
    score (by the model). Null texts are scored as empty ones; repeated rows get a
    row each; without training rows nothing is known and all classes are alike.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), (fold(F.col("doc_id"), folds) == held_out).alias("held_out"))
    training = docs.where("not held_out")
    counts = saved(word_counts(training), "word-counts")
    n_texts = training.count()
    top = common_words(counts)
    vocabulary = b" ".join(map(bytes, top["word"])), top["n"].to_numpy(np.int64).tobytes(), n_texts

    def to_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(*vocabulary)
        for batch in batches:
            classes = v.classes[[v[w] for w in batch.column(0).to_pylist()]] if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(classes), batch.column(1)], ["class", "n"])

    # Tokens and distinct tokens of each class; the end of a text is a token like others.
    sizes = np.zeros((CLASSES, 2))
    sizes[0] = n_texts, n_texts > 0
    for r in counts.mapInArrow(to_class, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["class"]] += r["n"], r["v"]
    n, distinct = map(int, sizes.sum(0))
    log_class, log_all = np.log10(sizes.sum(1) + 1), float(np.log10(n + distinct + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = _vocabulary(*vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first in range(0, len(texts), 256):
                codes, rare = zip(*[_encoded(text, v) for text in texts[first:first + 256]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(codes))), batch.column(0)[first:first + 256], batch.column(2)[first:first + 256],
                    pa.array(codes, pa.binary()), pa.array(rare, pa.map_(pa.binary(), pa.int64()))],
                    ["row", "doc_id", "held_out", "codes", "rare"])
                row += len(codes)

    # Words are looked up once, not again in each pass over the texts.
    encoded = saved(docs.select("doc_id", "text", "held_out").mapInArrow(
        encode, "row long, doc_id long, held_out boolean, codes binary, rare map<binary,long>"), "encoded")
    training = encoded.where("not held_out")
    seen = _sum_over_tasks(training, _add_counts, vocabulary)
    usual = (seen[0].sum(0) + 1) / (n + CLASSES)
    of_bucket = seen.sum(2, keepdims=True)
    weights = np.log((seen + 5 * usual) / (of_bucket + 5) / usual) / 2
    weights[0] += np.log(usual)
    for turn in range(ROUNDS):
        part = training.where(fold(F.concat(F.lit("slice"), F.col("doc_id").cast("string")), ROUNDS) == turn)
        gradient = _sum_over_tasks(part, _add_gradient(weights.astype(np.float32)), vocabulary)
        weights += RATE * gradient / (seen / ROUNDS + 0.02 * of_bucket / ROUNDS + 5)
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(*vocabulary)
        for batch in batches:
            for first, last, codes, begins in _chunks(batch.column(3).to_pylist()):
                features, classes = _features(codes, begins, v)
                sums, _, total = _class_sums(weights, features)
                by_class = (sums[np.arange(len(codes)), classes] - np.log(total)) / np.log(10)
                common = (codes < v.common).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(i)[first:last] for i in range(3)], pa.array(np.diff(begins, append=len(codes))),
                    pa.array(np.add.reduceat(common, begins)), pa.array(np.add.reduceat(v.log_counts[codes], begins)),
                    pa.array(np.add.reduceat(by_class - log_class[classes], begins))],
                    ["row", "doc_id", "held_out", "n_tokens", "common", "log_counts", "model"])

    scored = saved(encoded.select("row", "doc_id", "held_out", "codes").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, common long, log_counts double, model double"), "scored")
    rare = (encoded.select("row", F.explode("rare").alias("word", "times")).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counts")))
    log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    known = F.when(F.lit(n_texts > 0), F.col("common") + F.coalesce("rare_known", F.lit(0))).otherwise(F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.lit(log_all)).alias("base_score"), (log_counts + F.col("model")).alias("score"))
