"""Histories of features over releases: one row for each unbroken run of releases that hold a feature in the same version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_history(features: DataFrame, releases: list[str]) -> DataFrame:
    """The history over ``releases``, in this order, of ``features`` (id, release, version and other columns).

    Each row has the feature as it was in ``valid_from``, the run's first release, and ``valid_to``, the first release
    after the run, NULL while it lasts.  A feature that vanishes and comes back has a new row.  Repeated rows count once.
    """
    order = F.array(*map(F.lit, releases)).cast("array<string>")
    held = features.withColumn("__at", F.array_position(order, F.col("release"))).where("__at > 0").dropDuplicates(["id", "release"])
    own = Window.partitionBy("id").orderBy("__at")
    goes_on = (F.lag("__at").over(own) == F.col("__at") - 1) & F.lag("version").over(own).eqNullSafe(F.col("version"))
    # Rows that begin a run, each with the last release before the next one begins.
    marked = held.withColumn("__begins", ~F.coalesce(goes_on, F.lit(False)))
    run = F.sum(F.col("__begins").cast("int")).over(own)
    runs = marked.withColumn("__run", run).withColumn("__last", F.max("__at").over(Window.partitionBy("id", "__run")))
    ended = F.get(order, F.col("__last").cast("int")).alias("valid_to")  # positions count from 1, so this is the next one
    others = [F.col(f"`{c}`") for c in features.columns if c != "release"]
    return runs.where("__begins").select(*others, F.col("release").alias("valid_from"), ended)


def extend_history(history: DataFrame, features: DataFrame, release: str) -> DataFrame:
    """``history`` after one more, newer ``release`` whose features are given; the same as one built anew."""
    present = features.drop("release").dropDuplicates(["id"])
    lasting = history.where("valid_to IS NULL")
    same = ["id", "version"]
    kept = lasting.join(present.select(*same), same, "left_semi")
    ended = lasting.join(present.select(*same), same, "left_anti").withColumn("valid_to", F.lit(release))
    begun = present.join(lasting.select(*same), same, "left_anti").withColumns({"valid_from": F.lit(release), "valid_to": F.lit(None).cast("string")})
    return history.where("valid_to IS NOT NULL").unionByName(kept).unionByName(ended).unionByName(begun)


def as_of(history: DataFrame, release: str) -> DataFrame:
    """The features that a release held."""
    return history.where((F.col("valid_from") <= release) & (F.col("valid_to").isNull() | (F.col("valid_to") > release)))
