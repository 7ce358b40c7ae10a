"""Putting feature tables together and numbering their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts in which rows are numbered side by side.
NUMBERING_PARTS = 4096


def merge_features(frames: list[DataFrame]) -> DataFrame:
    """All rows of several feature tables, matched by column name; a column that a table lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def numbered(df: DataFrame, key: str, name: str, first: int = 0) -> DataFrame:
    """Add consecutive numbers from ``first`` in a fixed order of the unique ``key``, without sorting all rows in one task."""
    parted = df.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(NUMBERING_PARTS)))
    sizes = parted.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per part
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    rank = F.row_number().over(Window.partitionBy("__part").orderBy(key))
    return parted.join(offsets, "__part").withColumn(name, rank - 1 + F.col("__before") + F.lit(first)).drop("__part", "__before")
