"""Quality classifier: random Fourier features of document statistics, ridge scores, isotonic calibration.

Each text gives a fixed row of statistics (shares of letter cases, punctuation and symbols,
word and line shapes, repeated lines).  Random Fourier features approximate a Gaussian kernel
over them; every partition sums its part of the normal equations, whose size does not depend on
the data, and the driver solves for ridge weights.  Scores of labelled documents that the fit
did not see give the isotonic map from score to probability.

A null text counts as the empty text, which has statistics, and so a score, like any other.
Labels other than 0 and 1 are left out; without labels every score is 0.5.
Repeated rows are scored each, and labelled ones count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.sources.tables import read_table

# Labelled documents that the model is fitted on, at most about this many.
MAX_LABELLED = 50_000
FOURIER_FEATURES, RIDGE, SEED = 256, 1e-3, 11
FIT_PARTITIONS = 16

# Groups of bytes whose share of the text is a statistic.
BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"\t\r", b".", b",",
    b"!?", b";:", b"|", b"#$%&*@^~+=", b"<>{}[]\\/_", b"()\"'`-", bytes(range(128, 256)),
)


def _group_matrix() -> np.ndarray:
    groups = np.zeros((256, len(BYTE_GROUPS)))
    for i, members in enumerate(BYTE_GROUPS):
        groups[list(members), i] = 1
    return groups


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of statistics per text, over the whole text."""
    counts = np.zeros((len(texts), 256))
    rest = np.zeros((len(texts), 5))
    for i, text in enumerate(texts):
        if not text:
            continue
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        counts[i] = np.bincount(data, minlength=256)
        lines = text.split("\n")
        rest[i] = (
            np.log1p(len(data)),
            1 - len(set(lines)) / len(lines),
            np.count_nonzero(data[1:] == data[:-1]) / len(data),
            np.log1p(len(data) / len(lines)),
            np.log1p(len(data) / (1 + counts[i, 32] + counts[i, 10])),
        )
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    shares = counts / total
    entropy = -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(1, keepdims=True)
    return np.hstack([np.sqrt(shares @ _group_matrix()), rest, entropy / 8])


class QualityModel:
    """The fitted scorer: a few arrays of fixed size, sent to the executors with each job."""

    def __init__(self, mean, scale, waves, shifts):
        self.mean, self.scale, self.waves, self.shifts = mean, scale, waves, shifts
        self.weights = np.zeros(len(shifts) + 1)
        self.steps, self.values = np.array([0.0]), np.array([0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / len(self.shifts)) * np.cos(z @ self.waves + self.shifts)
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability, from 0 to 1, that a text is of good quality."""
        if not texts:
            return np.zeros(0)
        return np.interp(self.features(text_statistics(texts)) @ self.weights, self.steps, self.values)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing step means of the labels along the scores, by pooling neighbours that fall."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # sum of labels, count, sum of scores
    for s, y in zip(scores[order], labels[order], strict=True):
        pools.append([y, 1, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[2] / p[1] for p in pools]), np.array([(p[0] + 0.5) / (p[1] + 1) for p in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    If there are more labelled documents than ``max_labelled``, a pseudo-random share of the ids
    is used; it is chosen before any text is read.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select(
        F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("y")
    )
    share = min(1.0, max_labelled / max(1, marked.count()))
    drawn = lambda c: F.pmod(F.xxhash64(c, F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000)
    texts = docs.where(drawn(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("text").alias("text"))

    def statistics(batches):
        for batch in batches:
            rows = text_statistics(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["id", "s"])

    kind = texts.schema["id"].dataType.simpleString()
    sample = (
        texts.mapInArrow(statistics, f"id {kind}, s array<double>")
        .join(marked.where(drawn(F.col("id"))), "id")
        .select("s", "y", (F.pmod(F.xxhash64("id", F.lit(SEED + 1)), F.lit(4)) == 0).alias("calibrates"))
        .repartition(FIT_PARTITIONS)
        .cache()
    )
    width = len(BYTE_GROUPS) + 6

    def rows_of(batch) -> np.ndarray:
        return np.array(batch.column(0).flatten()).reshape(-1, width)

    def moments(batches):
        total = np.zeros((3, width))
        for batch in batches:
            s = rows_of(batch)
            total += np.array([np.full(width, len(s)), s.sum(0), (s * s).sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    def summed(job, shape):
        parts = sample.mapInArrow(job, "part binary").collect()  # FIT_PARTITIONS rows of fixed size
        return sum((np.frombuffer(p.part).reshape(shape) for p in parts), np.zeros(shape))

    n, first, second = summed(moments, (3, width))
    mean = first / np.maximum(n, 1)
    scale = np.sqrt(np.maximum(second / np.maximum(n, 1) - mean**2, 1e-6))
    random = np.random.default_rng(SEED)
    waves = random.normal(size=(width, FOURIER_FEATURES)) / np.sqrt(width)
    model = QualityModel(mean, scale, waves, random.uniform(0, 2 * np.pi, FOURIER_FEATURES))
    size = FOURIER_FEATURES + 1

    def normal_equations(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            fits = ~np.array(batch.column(2).to_pylist(), bool)
            x = model.features(rows_of(batch))[fits]
            y = np.array(batch.column(1).to_pylist(), float)[fits]
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    equations = summed(normal_equations, (size, size + 1))
    if n[0]:
        model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * n[0] * np.eye(size) / size, equations[:, -1])

    def raw_scores(batches):
        for batch in batches:
            scores = model.features(rows_of(batch)) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(scores), batch.column(1), batch.column(2)], names=["s", "y", "c"])

    held = sample.mapInArrow(raw_scores, "s double, y int, c boolean").where("c").toPandas()  # a quarter of the sample
    if len(held):
        model.steps, model.values = isotonic(held.s.to_numpy(), held.y.to_numpy(float))
    sample.unpersist()
    return model


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """The model as a column function of a text column; the result is never null."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return score


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key as text falls into the fold that is kept from training; a null key does not."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labelled ones is kept from the fit for tests."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    score = quality_score(fit_quality(docs, labels.where(~held_out(F.col("doc_id"), 3, 1))))
    return docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
