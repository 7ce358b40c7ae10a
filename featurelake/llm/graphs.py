"""Helpers for tasks that compare the rows of small groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Documents whose texts, and what is found in them, a task holds as Python objects at once.
AT_ONCE = 256


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys``, from batches sorted by them; holds one group and one batch at a time."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changes |= c[1:] != c[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:], strict=False):
            key = tuple(c[a] for c in columns)
            if rest and key != last:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
            last = key
    if rest:
        yield pa.Table.from_batches(rest)


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the smallest index that each row is connected to."""
    n = len(linked)
    label = np.arange(n, dtype=np.int32)
    while True:
        near = label.copy()
        for start in range(0, n, 256):
            rows = slice(start, start + 256)
            near[rows] = np.minimum(near[rows], np.where(linked[rows], label, n).min(1))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def in_tiles(rows: DataFrame, keys: list[str], size: str, most: int, identity: str) -> DataFrame:
    """Deal groups of rows out so that any two rows of a group meet in one task, at most about ``2 * most`` at a time.

    Each group is cut into parts by the hash of ``identity``; a tile holds one part (``low`` = ``high``) or two.
    The column ``size`` has the number of rows in the row's group.  Tiles come whole and sorted, for ``groups_of``.
    """
    parts = F.ceil(F.col(size) / most).cast("int")
    return (
        rows.withColumn("part", F.pmod(F.xxhash64(identity), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("other", size)
        .repartition(*keys, "low", "high")
        .sortWithinPartitions(*keys, "low", "high")
    )
