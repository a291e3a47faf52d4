"""Toxicity of documents as an ordered grade, by cumulative-link regression.

One set of weights over sparse text features gives each document a score, and
ordered thresholds cut the score into grades: the chance of more than grade k is
the logistic function of the score above threshold k.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.llm.common import Memo

_LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 6)
OFTEN = 200


def word_features(word: str, buckets: int) -> tuple[int, ...]:
    """Hashed features of a word, as even numbers: itself and its first letters, which related words share."""
    parts = {word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)}
    return tuple({xxhash.xxh3_64_intdigest(p) % buckets * 2 for p in parts})


def text_features(text: str | None, memo: Memo) -> list[int]:
    """Features that occur in a text.

    One that occurs repeatedly, at least once in ``OFTEN`` words, brings the next
    odd number along.
    """
    words = Counter(_LETTERS.findall(text.lower())) if text else Counter()
    found: Counter = Counter()
    for word, n in words.items():
        for feature in memo[word]:
            found[feature] += n
    least = max(2, words.total() / OFTEN)
    return [*found, *(f + 1 for f, n in found.items() if n >= least)]


@dataclass
class SeverityModel:
    weights: dict[int, float]
    thresholds: np.ndarray
    buckets: int

    def above(self, score) -> np.ndarray:
        """Chance that the grade is more than 0, 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[..., None], -50, 50)))


def fit(features: list[list[int] | np.ndarray], grades: np.ndarray, buckets: int, penalty: float = 2e-3, rounds: int = 120,
        least: int = 5) -> SeverityModel:
    """Fit by proximal adaptive gradient steps; the penalty sets most weights to exactly 0.

    Features of fewer than ``least`` documents are left out.
    """
    n, top = len(grades), int(grades.max(initial=0))
    flat = np.concatenate([np.empty(0, np.int32), *(np.asarray(f, np.int32) for f in features)])
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(f) for f in features])
    common = np.bincount(flat) >= least
    rows, flat = rows[common[flat]], flat[common[flat]]
    ids = np.unique(flat)
    column = np.searchsorted(ids, flat).astype(np.int32)
    weights, speed = np.zeros(len(ids)), np.full(len(ids), 1e-8)
    shares = np.array([np.mean(grades > k) for k in range(top)]).clip(1e-3, 1 - 1e-3)
    thresholds, pace = np.log(1 / shares - 1), np.full(top, 1e-8)
    for _ in range(rounds if top else 0):
        score = np.bincount(rows, weights[column], minlength=n)
        edges = np.r_[-np.inf, thresholds, np.inf]
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grades + i], -50, 50))) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.bincount(column, ((upper + lower - 1) / n)[rows], minlength=len(ids))
        speed += slope ** 2
        step = 0.5 / np.sqrt(speed)
        moved = weights + step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        pull = np.array([np.sum((upper * (1 - upper) / chance)[grades == k]) -
                         np.sum((lower * (1 - lower) / chance)[grades == k + 1]) for k in range(top)]) / n
        pace += pull ** 2
        thresholds = np.maximum.accumulate(thresholds + 0.2 * pull / np.sqrt(pace) + 1e-6 * np.arange(top))
    kept = weights != 0
    return SeverityModel(dict(zip(ids[kept].tolist(), weights[kept].tolist())), thresholds, buckets)


def train(docs: DataFrame, grades: DataFrame, sample: int = 8_000, buckets: int = 1 << 20, id_col: str = "doc_id",
          text_col: str = "text", grade_col: str = "grade") -> SeverityModel:
    """Learn from at most ``sample`` graded documents, chosen by a hash of their ids.

    Rows without an id or a grade teach nothing; without any, every document gets grade 0.
    """
    chosen = (grades.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
              .select(F.col(id_col).alias("_graded"), F.col(grade_col).cast("int").alias("grade"))
              .orderBy(F.xxhash64("_graded"), "grade").limit(sample))
    memo = Memo(lambda word: word_features(word, buckets))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py(), memo) for t in texts], pa.list_(pa.int32()))

    # The sample has a fixed largest size, so every executor can hold it.
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("_id") == F.col("_graded"))
            .select("grade", features("text").alias("features"))).toArrow()
    found = [np.asarray(x.values, np.int32) for x in rows["features"]]
    return fit(found, rows["grade"].to_numpy().astype(np.int64), buckets)


def severity(text: Column, model: SeverityModel) -> Column:
    """struct(severity, toxic_share): the expected grade and the chance of a grade above 0."""
    weights = model.weights
    memo = Memo(lambda word: tuple(f for f in word_features(word, model.buckets) if f in weights or f + 1 in weights))

    @F.arrow_udf("struct<severity: double, chance: double>")
    def score(texts: pa.Array) -> pa.Array:
        totals = [sum(weights.get(f, 0) for f in text_features(t.as_py(), memo)) for t in texts]
        above = model.above(totals) if len(model.thresholds) else np.zeros((len(totals), 1))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["severity", "chance"])

    return score(text)


def grade_documents(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with severity (expected grade), chance (of any toxicity) and toxic (chance of a half or more).

    Null and empty texts have no features and get the score of a text without
    marks. Columns of these names are replaced.
    """
    return (docs.withColumn("severity", severity(F.col(text_col), model))
            .withColumns({"chance": F.col("severity.chance"), "severity": F.col("severity.severity")})
            .withColumn("toxic", F.col("chance") >= 0.5))


def label_grades(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from labels: 0 harmless, 1 toxic, 2 toxic and of poor quality as well."""
    return labels.select("doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(
        F.col("quality") == 0, 2).otherwise(1)).alias("grade"))
