"""Language identification in two steps: the language family, then the language within it.

A linear support vector machine for each family picks the family. Within it, one
machine for each pair of languages votes, so closely related languages are told
apart by what differs between just the two of them. Features are hashed sequences of
one to three bytes of the letters of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import fold

FEATURES = 4096
SAMPLE = 4000
CHUNK = 1000

# Language codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Lower-case ASCII letters; anything else below 128 is a gap between words.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def features(texts: list[bytes]) -> np.ndarray:
    """A row of unit length for each text: square roots of the counts of hashed byte sequences."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        b = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b"  ", np.uint8).astype(np.uint32)
        two = b[:-1] * np.uint32(251) + b[1:]
        three = (two[:-1] * np.uint32(2_654_435_761) + b[2:] * np.uint32(40_503)) >> np.uint32(20)
        row += np.bincount(b, minlength=FEATURES) + np.bincount(two * np.uint32(2_246_822_519) >> np.uint32(20), minlength=FEATURES)
        row += np.bincount(three, minlength=FEATURES)
    np.sqrt(out, out=out)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def support_vector_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both classes counting alike."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        following = ahead - 0.5 * (penalty * ahead - 2 * x.T @ (share * y * slack))
        ahead = following + step / (step + 3) * (following - w)
        w = following
    return w


@dataclass(frozen=True)
class LanguageModel:
    families: list[str]
    family_weights: np.ndarray
    members: dict[str, list[str]]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for texts without letters."""
        languages, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        known = np.array([i for i, t in enumerate(texts) if has_letter(t)], int)
        for at in range(0, len(known) if self.families else 0, CHUNK):
            rows = known[at:at + CHUNK]
            x = features([texts[i] for i in rows])
            margin = x @ self.family_weights.T
            family, sure = margin.argmax(1), _chance(margin.max(1))
            for f, name in enumerate(self.families):
                own = np.flatnonzero(family == f)
                members = self.members[name]
                wins = np.zeros((len(own), len(members)))
                for a, b in combinations(range(len(members)), 2):
                    chance = _chance(x[own] @ self.pairs[members[a], members[b]])
                    wins[:, a] += chance
                    wins[:, b] += 1 - chance
                languages[rows[own]] = np.array(members, object)[wins.argmax(1)]
                scores[rows[own]] = sure[own] * (wins.max(1) / (len(members) - 1) if len(members) > 1 else 1)
        return languages.tolist(), scores


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-3.0 * margin))


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the text and lang of about ``sample`` rows of ``docs``, as many of each language where there are enough."""
    labelled = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(sample / len(sizes) / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003 < share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), CHUNK):
                x = features(texts[at:at + CHUNK]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:at + CHUNK], pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "x"])

    # A stable order makes the weights the same in every run.
    rows = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(run, "lang string, x binary").toPandas()
    rows = rows.sort_values(["lang", "x"])
    langs = rows["lang"].to_numpy(object)
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    family = np.array([FAMILY_OF.get(code, code) for code in langs], object)
    families = sorted(set(family))
    members = {f: sorted(set(langs[family == f])) for f in families}
    pairs = {(a, b): support_vector_machine(x[(langs == a) | (langs == b)], langs[(langs == a) | (langs == b)] == a)
             for f in families for a, b in combinations(members[f], 2)}
    weights = np.array([support_vector_machine(x, family == f) for f in families]).reshape(len(families), FEATURES)
    return LanguageModel(families, weights, members, pairs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` by its whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is everything
    if the model has learned no language. Only doc_id and text are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = model.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_languages(docs: DataFrame, model: LanguageModel, languages: Collection[str]) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, in the pass that identifies them.

    Null texts and texts without a letter go. If the model has learned no language, all others stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            found = model.predict(texts)[0] if model.families else None
            keep = [has_letter(t) for t in texts] if found is None else [lang in languages for lang in found]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def training_rows(docs: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """The rows to learn from: all but one fold of the doc_ids."""
    return docs.where(fold(F.col("doc_id"), folds) != held_out)
