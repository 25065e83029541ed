"""Quality classifier: ordinal regression on graded ratings over hashed text.

One weight vector is shared by all grades, and ordered thresholds cut its score into grades:
P(grade <= k) = sigmoid(threshold_k - w.x). That gives every document an expected grade and the
chance to reach a wanted grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.wordhash import hash_words, in_chunks

HASHED = 2048
SHAPES = 6
TRAIN_ROWS = 4000
WANTED_GRADE = 1
CUT = 0.5


def text_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Per text: unit-length log frequencies of hashed three-byte runs, and measures of its shape."""
    for a, b in in_chunks(texts):
        w = hash_words(texts[a:b], lower=False)
        raw = np.frombuffer(w.data, dtype=np.uint8).astype(np.uint32)
        runs = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)
        codes = ((runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - HASHED.bit_length() + 1)
        begin = 0
        for i, text in enumerate(texts[a:b]):
            size = len((text or "").encode("utf-8", "surrogatepass"))
            x = np.zeros(HASHED + SHAPES, dtype=np.float32)
            if size > 2:
                counts = np.log1p(np.bincount(codes[begin : begin + size - 2], minlength=HASHED))
                x[:HASHED] = counts / np.sqrt((counts**2).sum())
            words = w.words[w.first[i] : w.first[i + 1]]
            n = len(words)
            if n:
                piece = raw[begin : begin + size]
                letters = ((piece | 32) >= 97) & ((piece | 32) <= 122) | (piece >= 128)
                x[HASHED:] = (
                    len(np.unique(words)) / n,
                    np.mean(words[1:] == words[:-1]) if n > 1 else 0,
                    letters.sum() / size,
                    ((piece >= 65) & (piece <= 90)).sum() / size,
                    min(size / n, 40) / 10,
                    np.log1p(n) / 10,
                )
            yield x
            begin += size + 1


@dataclass(frozen=True)
class GradeModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, x: np.ndarray) -> np.ndarray:
        """P(grade > k) for every row and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - (x @ self.weights)[:, None], -50, 50)))


def fit_grades(x: np.ndarray, grade: np.ndarray, steps: int = 400, penalty: float = 1e-4, rate: float = 0.05) -> GradeModel:
    """Fit the cumulative-link model by maximum likelihood with a small ridge penalty (Adam, all rows per step)."""
    levels = int(grade.max(initial=1))
    share = np.clip([(grade > k).mean() for k in range(levels)], 0.01, 0.99)
    start = np.log(1 / share - 1)
    # Thresholds are the first one plus positive gaps, so they stay in order.
    free = np.concatenate((np.zeros(x.shape[1]), [start[0]], np.log(np.maximum(np.diff(start), 0.05))))
    d, m, v = x.shape[1], np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(len(x))
    for t in range(1, steps + 1):
        theta = free[d] + np.concatenate(([0], np.cumsum(np.exp(free[d + 1 :]))))
        z = 1 / (1 + np.exp(np.clip((x @ free[:d].astype(np.float32))[:, None] - theta, -50, 50)))
        upto = np.concatenate((np.zeros((len(x), 1)), z, np.ones((len(x), 1))), axis=1)
        slope = upto * (1 - upto)
        chance = np.maximum(upto[rows, grade + 1] - upto[rows, grade], 1e-9)
        high, low = slope[rows, grade + 1] / chance, slope[rows, grade] / chance
        to_theta = np.zeros((len(x), levels + 2))
        to_theta[rows, grade + 1] -= high
        to_theta[rows, grade] += low
        by_theta = to_theta[:, 1:-1].mean(axis=0)
        gaps = np.cumsum(by_theta[::-1])[::-1]
        grad = np.concatenate((((high - low).astype(np.float32) @ x) / len(x) + penalty * free[:d], [gaps[0]], gaps[1:] * np.exp(free[d + 1 :])))
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        free = free - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    theta = free[d] + np.concatenate(([0], np.cumsum(np.exp(free[d + 1 :]))))
    return GradeModel(free[:d].astype(np.float32), theta)


def train_grades(docs: DataFrame, ratings: DataFrame, rows: int = TRAIN_ROWS) -> GradeModel:
    """Fit on at most ``rows`` rated documents, those with the smallest hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` (0, 1, ...). Without any rating every document gets the
    same even chance for each grade.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"grade": frame["grade"], "x": [x.tobytes() for x in text_features(frame["text"].tolist())]})

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(run, "grade int, x binary").toPandas()
    if rated.empty:
        return GradeModel(np.zeros(HASHED + SHAPES, dtype=np.float32), np.zeros(1))
    x = np.stack([np.frombuffer(b, dtype=np.float32) for b in rated["x"]])
    return fit_grades(x, rated["grade"].to_numpy())


def grade_texts(text: Column, model: GradeModel, wanted: int = WANTED_GRADE) -> Column:
    """``expected_grade`` and ``tail_probability`` (the chance to reach grade ``wanted``) of a text, as a struct.

    A null or empty text has no features and is judged by the thresholds alone.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        values = texts.tolist()
        parts = [model.tail(np.stack(list(text_features(values[a : a + 1000])))) for a in range(0, len(values), 1000)]
        tail = np.concatenate(parts) if parts else np.zeros((0, len(model.thresholds)))
        return pd.DataFrame({"expected_grade": tail.sum(axis=1), "tail_probability": tail[:, wanted - 1]})

    return grade(text)


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 for low quality, 1 for good but toxic, 2 for good and clean texts, null without a quality."""
    good = F.when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    return labels.select("doc_id", good.when(F.col("quality").isNotNull(), 0).cast("int").alias("grade"))


def grade_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted on the labelled ones; ``kept`` marks those to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_grades(docs, quality_ratings(spark.read.parquet(f"{folder}/labels.parquet")))
    graded = docs.select("doc_id", grade_texts(F.col("text"), model).alias("grade"))
    return graded.select("doc_id", "grade.*").withColumn("kept", F.col("tail_probability") >= CUT)
