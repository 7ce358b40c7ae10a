"""Whitening of embeddings by a shifted Cholesky QR factorisation.

The vectors are turned into whole numbers, x = floor(1024 c) + 100000, and centred.  A pass over the table adds up the products
of all pairs of dimensions (the Gram matrix), one partial sum per task.  The Cholesky factor of that matrix makes the rows'
dimensions nearly orthogonal by a triangular solve; the next pass measures what is still missing and mends it, until nothing is.
The first factor is taken from a slightly raised matrix, so that it exists for nearly dependent dimensions too.  The product R of
all factors is small, and its singular vectors and values are those of the whole centred table: the components and their spread.

Vectors that are null or empty or hold null or non-finite components are left out.  Vectors of each length are whitened by
themselves.  Repeated rows count as often as they occur.  Components without variance cannot be whitened and are left out,
so a single vector gives no rows, and neither does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.vectors import is_finite, matrix
from featurelake.sources.tables import read_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
MOST_PASSES, ORTHOGONAL = 6, 1e-12
# Components with less than this share of the largest one's variance count as having none.
NO_VARIANCE = 1e-12
EPSILON = float(np.finfo(float).eps)


def whole_numbers(column: pa.Array) -> np.ndarray:
    return np.floor(SCALE * matrix(column)).astype(np.int64) + SHIFT


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` (a matrix) over batches of ``rows``, given as whole numbers.

    Every task adds up its own rows; the lines of the tasks' matrices are then added by line number, in
    several tasks.  The driver receives one matrix.
    """

    def add_rows(batches):
        total = sum(part(whole_numbers(b.column(0))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["line", "sums"])

    def add_lines(batches):
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines[line] = lines.get(line, 0) + sums.values.to_numpy()
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array(list(lines.values()))], names=["line", "sums"])

    schema = f"line int, sums array<{kind}>"
    found = rows.select("embedding").mapInArrow(add_rows, schema).repartition("line").mapInArrow(add_lines, schema).collect()
    return np.array([r.sums for r in sorted(found, key=lambda r: r.line)])


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows times the inverse of an upper triangular matrix."""
    out = np.empty_like(rows)
    for i in range(len(upper)):
        out[:, i] = (rows[:, i] - out[:, :i] @ upper[:i, i]) / upper[i, i]
    return out


@dataclass
class Whitening:
    """Fitted on n vectors with the sums ``totals``: the components as columns, and their variances."""

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def apart(self, whole: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        return self.n * whole - self.totals

    def whiten(self, whole: np.ndarray) -> np.ndarray:
        return self.apart(whole) / self.n @ self.components / np.sqrt(self.variances)


def fit_whitening(rows: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Fit up to ``most`` components on ``rows`` (embedding, all usable and of one length)."""
    sums = summed(rows, lambda x: np.append(x.sum(0), len(x))[None, :], "long")[0]
    n, totals = int(sums[-1]), sums[:-1]
    width = len(totals)
    factors: list[np.ndarray] = []
    whole_factor, trace = np.eye(width), 0.0

    def gram(x: np.ndarray) -> np.ndarray:
        left = reduce(solve_rows, factors, (n * x - totals) / n)
        return left.T @ left

    for turn in range(MOST_PASSES):
        products = summed(rows, gram)
        if turn == 0:
            trace = float(np.trace(products)) / n
            if not trace:
                return Whitening(n, totals, np.zeros((width, 0)), np.zeros(0), trace)
            raised = 11 * (n * width + width * (width + 1)) * EPSILON * np.trace(products)
        elif np.abs(products - np.eye(width)).max() < ORTHOGONAL:
            break
        else:
            # Dimensions that depend on others stay short; raise the matrix just enough for a factor to exist.
            raised = max(0.0, width * EPSILON * np.trace(products) - np.linalg.eigvalsh(products)[0])
        if turn < MOST_PASSES - 1:
            factors = [*factors, np.linalg.cholesky(products + raised * np.eye(width)).T]
            whole_factor = factors[-1] @ whole_factor
    # The last Gram matrix is the identity, but for dependent dimensions, which its root takes out of R.
    values, vectors = np.linalg.eigh(products)
    root = vectors * np.sqrt(np.maximum(values, 0)) @ vectors.T
    _, spread, axes = np.linalg.svd(root @ whole_factor)
    variances = spread**2 / n
    kept = min(most, int((variances > NO_VARIANCE * variances[0]).sum()))
    return Whitening(n, totals, axes[:kept].T.copy(), variances[:kept], trace)


def whiten_vectors(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector (vec_id, embedding) and component, numbered from 1 by falling variance.

    ``n`` is the number of vectors that the fit saw, ``deviation`` the exact sum over dimensions of (n x - total)^2, null where it
    exceeds a long, ``whitened`` the vector's whitened component and ``explained`` that component's share of the variance.
    ``identity_error`` is the largest difference between the whitened table's covariance, measured in a pass of its own, and the identity.
    """
    usable = vectors.where(is_finite("embedding")).select("vec_id", "embedding")
    kind = usable.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def whitened(rows: DataFrame) -> DataFrame:
        fit = fit_whitening(rows, most)
        k = len(fit.variances)

        def moments(x: np.ndarray) -> np.ndarray:
            w = np.column_stack([fit.whiten(x), np.ones(len(x))])
            return w.T @ w

        error = 0.0
        if k:
            sums = summed(rows, moments) / fit.n
            error = float(np.abs(sums[:k, :k] - np.outer(sums[:k, k], sums[:k, k]) - np.eye(k)).max())

        def project(batches):
            for batch in batches:
                if not batch.num_rows or not k:
                    continue
                whole = whole_numbers(batch.column(1))
                apart = fit.apart(whole)
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart * apart).sum(1), mask=~fits)
                row = np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                        pa.array(np.full(len(row), fit.n)), deviation.take(pa.array(row)), pa.array(fit.whiten(whole).ravel()),
                        pa.array(np.tile(fit.variances / fit.trace, batch.num_rows)), pa.array(np.full(len(row), error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

        return rows.mapInArrow(project, schema)

    lengths = sorted(r.length for r in usable.select(F.size("embedding").alias("length")).distinct().collect())
    parts = [whitened(usable.where(F.size("embedding") == length)) for length in lengths]
    return reduce(DataFrame.unionByName, parts, vectors.sparkSession.createDataFrame([], schema))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
