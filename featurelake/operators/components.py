"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.sources.stored import Stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids in ``links`` (columns a, b).

    Each round passes every id the smallest label among its neighbours and then follows the label's
    own label, so that the number of rounds grows with the logarithm of a chain's length.  Every round's
    labels are written to the shared folder, and the files of the round before are removed.
    """
    links = links.where(F.col("a") != F.col("b"))
    both = Stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = Stored(both.rows.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component")), "labels")
    while True:
        near = (
            both.rows.join(labels.rows, F.col("b") == F.col("id"))
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .join(labels.rows, F.col("a") == F.col("id"))
            .select("id", "component", F.least("near", "component").alias("next"))
        )
        jump = labels.rows.select(F.col("id").alias("at"), F.col("component").alias("further"))
        moved = Stored(near.join(jump, F.col("next") == F.col("at"), "left").select("id", F.col("component").alias("old"), F.least("next", "further").alias("component")), "labels")
        labels.drop()
        labels = moved
        if labels.rows.where(F.col("old") != F.col("component")).isEmpty():
            both.drop()
            return labels.rows.select("id", "component")
