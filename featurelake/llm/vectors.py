"""What the vector operators share: which vectors take part, and blocks of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors that a rotation or pivots are fitted on, at most about; the choice affects speed, never results.
SAMPLE = 10_000


def is_finite(vector: str) -> Column:
    """Not null, not empty, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def one_of_each(vectors: DataFrame, *columns: str) -> DataFrame:
    """One row for each vec_id with ``columns``: the least one, where an id is repeated."""
    return vectors.groupBy("vec_id").agg(F.min(F.struct(*columns)).alias("least")).select("vec_id", "least.*")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten(), np.float64).reshape(len(values), -1)


def sample_matrix(rows: DataFrame, vector: str, seed: int = 5) -> np.ndarray:
    """A bounded pseudo-random sample of the vectors that have the most common length, as rows."""
    lengths = rows.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").head(1)
    if not lengths:
        return np.zeros((0, 1))
    share = min(1.0, SAMPLE / lengths[0].n)
    drawn = F.pmod(F.xxhash64(vector, F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    found = rows.where((F.size(vector) == lengths[0].length) & drawn).select(F.col(vector).alias("v")).limit(2 * SAMPLE).toPandas()
    return np.array(found.v.tolist(), np.float64).reshape(-1, lengths[0].length)
