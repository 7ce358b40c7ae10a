"""Road network jobs over the current release's segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.driving import drive_distances
from featurelake.operators.nearest import nearest_lines
from featurelake.operators.roads import road_edges, road_parts
from featurelake.plans.common import current_features, current_release
from featurelake.sources.sinks import along_curve
from featurelake.sources.stored import stored


def _roads(spark: SparkSession, folder: str, *columns: str, release: str | None = None) -> DataFrame:
    """Roads of a release (by default the current one), each id once."""
    roads = current_features(spark, folder, "segment", release).where(F.col("subtype") == "road")
    return roads.select("id", *columns).dropDuplicates(["id"])


def road_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Store the edges of a routable graph of all current roads (returned)."""
    return stored(road_edges(_roads(spark, folder, "geometry", "connectors", "access_restrictions")), "road_graph")


def connected_roads(spark: SparkSession, folder: str) -> DataFrame:
    """The part of the network that each current road belongs to, and the part's size."""
    return road_parts(_roads(spark, folder, "connectors"))


def nearest_road_per_place(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Every place of a release (by default the current one) with its nearest road and the distance to it, to snap places to the network."""
    release = release or current_release(spark, folder)
    places = current_features(spark, folder, "place", release).groupBy("id").agg(F.min("geometry").alias("geometry"))
    roads = current_features(spark, folder, "segment", release).where(F.col("subtype") == "road")
    return nearest_lines(places, roads).withColumnRenamed("line_id", "segment_id")


def nearest_shop_by_road(spark: SparkSession, folder: str, category: str = "coffee_shop", release: str | None = None) -> DataFrame:
    """How far every junction is by road from the nearest place of a category, to plan sites and service areas.

    A place is reached at any junction of the road nearest to it; denied directions are not driven.
    """
    release = release or current_release(spark, folder)
    roads = stored(_roads(spark, folder, "geometry", "bbox", "connectors", "access_restrictions", release=release), "roads")
    places = roads.select("id", along_curve("bbox").alias("place"))
    edges = stored(road_edges(roads).join(places, F.col("segment_id") == F.col("id")).drop("id"), "road-edges")
    shops = current_features(spark, folder, "place", release).where(F.col("categories.primary") == category).groupBy("id").agg(F.min("geometry").alias("geometry"))
    at = nearest_lines(shops, roads).where("line_id IS NOT NULL").groupBy("line_id").agg(F.min("id").alias("end"))
    ends = edges.join(at, F.col("segment_id") == F.col("line_id")).select(F.explode(F.array("from_connector", "to_connector")).alias("junction"), "end")
    return drive_distances(edges, ends).withColumnRenamed("end", "shop_id")
