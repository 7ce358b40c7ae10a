"""Area-of-interest queries: envelopes, extents and intersection joins with features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import spatial as S
from featurelake.operators.attributes import trail_expr
from featurelake.operators.coverage import covered_ground
from featurelake.plans.common import areas as read_areas
from featurelake.plans.common import STUDY_RELEASE, catalog_files, current_features, current_release
from featurelake.plans.quality import changed_places
from featurelake.sources import catalog
from featurelake.sources.sinks import new_output_dir, write_features
from featurelake.sources.stored import stored
from featurelake.sources.tables import FEATURE_TABLES, read_features


def area_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope of each area of interest in degrees."""
    return S.area_envelopes(read_areas(spark, folder)).select(
        "area_id", "label", "srid", "xmin", "ymin", "xmax", "ymax"
    )


def area_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Overall envelope of the areas of interest in degrees."""
    return S.area_extent(read_areas(spark, folder))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The areas of interest, cut for joins."""
    return stored(S.area_pieces(read_areas(spark, folder)), "area-pieces")


def _labels(spark: SparkSession, folder: str, pieces: DataFrame) -> DataFrame:
    """area_id and label of the areas that have pieces, which are those with a geometry."""
    return read_areas(spark, folder).select("area_id", "label").join(pieces.select("area_id"), "area_id", "left_semi")


def intersects_semi_join(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Places of a release (by default the current one) meeting at least one area, each row once."""
    return S.semi_join_areas(current_features(spark, folder, "place", release), _pieces(spark, folder)).select("id", "version")


def intersects_anti_join(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Places of a release (by default the current one) meeting no area, NULL or bad geometry included."""
    return S.semi_join_areas(current_features(spark, folder, "place", release), _pieces(spark, folder), "left_anti").select("id", "version")


def features_per_area(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Per area, the places and segments of a release (by default the current one) that intersect it."""
    release = release or current_release(spark, folder)
    pieces = _pieces(spark, folder)
    areas = _labels(spark, folder, pieces)
    places, segments = (current_features(spark, folder, t, release).select("geometry") for t in ("place", "segment"))
    n_places = S.area_counts(areas, S.points_in_areas(places, pieces), "n_places")
    n_segments = S.area_counts(areas, S.shapes_in_areas(segments, pieces), "n_segments")
    return areas.join(n_places, "area_id").join(n_segments, "area_id")


def trail_segments_per_area(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Per area, the trail segments of a release (by default the current one) that cross it."""
    pieces = _pieces(spark, folder)
    trails = current_features(spark, folder, "segment", release).where(trail_expr(F.col("class")) == 1).select("geometry")
    return S.area_counts(_labels(spark, folder, pieces), S.shapes_in_areas(trails, pieces), "n_trails")


def area_changes_per_release(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, the places added, removed or changed between the two latest complete releases.

    A place counts once in every area that its point lies in, in either release.
    """
    pieces = _pieces(spark, folder)
    changes = changed_places(spark, folder).select("id", "change", "releases")
    places = read_features(spark, folder, "place").select("id", "release", "geometry").join(changes, "id")
    moved = places.where(F.array_contains("releases", F.col("release"))).select("id", "change", "geometry").distinct()
    kinds = ["added", "removed", "changed"]
    pairs = S.points_in_areas(moved, pieces).select("id", "change", "area_id").distinct()
    counts = pairs.groupBy("area_id").agg(*[F.count(F.when(F.col("change") == kind, 1)).alias(f"n_{kind}") for kind in kinds])
    return _labels(spark, folder, pieces).join(counts, "area_id", "left").fillna(0, [f"n_{kind}" for kind in kinds])


def places_in_buildings(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Every place of a release (by default the current one) with the buildings that it stands in, or NULLs when there is none."""
    release = release or current_release(spark, folder)
    buildings = current_features(spark, folder, "building", release).dropDuplicates(["id"]).withColumn("srid", F.lit(4326))
    named = buildings.select(F.struct(F.col("id").alias("building_id"), F.col("class").alias("building_class"), "height").alias("building"), "srid", "geometry")
    outlines = stored(S.area_pieces(named, "building"), "building-pieces")
    places = current_features(spark, folder, "place", release).select("id", "geometry").dropDuplicates(["id"])
    inside = S.points_in_areas(places, outlines).select("id", "building.*")
    return places.select("id").join(inside, "id", "left")


def extract_by_area(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Store the places of a release (by default the current one) that intersect the areas of interest (returned).

    The window is the areas' extent, applied to the stored envelopes first so
    that it reaches the scan; the exact intersection runs after it.
    """
    ext = area_extent(spark, folder).collect()[0]
    places = current_features(spark, folder, "place", release)
    if ext["xmin"] is None:
        kept = places.where(F.lit(False))
    else:
        window = (ext["xmin"], ext["ymin"], ext["xmax"], ext["ymax"])
        inside = S.bbox_filter(places, window, validate=False)
        kept = S.semi_join_areas(inside, _pieces(spark, folder))
    return write_features(kept.drop("release"), new_output_dir(spark, "extract_by_area"))


def area_packages(spark: SparkSession, folder: str, release: str | None = STUDY_RELEASE) -> DataFrame:
    """Store for every area of interest a package of the places, segments and buildings of one release that meet it.

    Packages keep the features' own columns, in one folder for each type and area.  Without a release the current one is taken; one
    without data files raises ValueError.  Returns area_id, type, id and version of what was stored.
    """
    files = catalog_files(spark, folder)
    release = release or catalog.current_release(files)
    if files.where(F.col("release") == release).isEmpty():
        raise ValueError(f"release {release!r} has no data files")
    pieces, target = _pieces(spark, folder), new_output_dir(spark, "area_packages")
    contents = []
    for name in FEATURE_TABLES:
        features = current_features(spark, folder, name, release).dropDuplicates(["id"])
        met = S.points_in_areas(features, pieces) if name == "place" else S.shapes_in_areas(features, pieces, polygons=name == "building")
        path = f"{target}/type={name}"
        met.write.partitionBy("area_id").parquet(path)
        stored_rows = spark.read.schema(met.schema).parquet(path)
        contents.append(stored_rows.select("area_id", F.lit(name).alias("type"), "id", "version"))
    return reduce(DataFrame.unionByName, contents)


def built_up_area(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Per area, its size and how much of it the buildings of a release (by default the current one) cover, in square metres."""
    buildings = current_features(spark, folder, "building", release).select("geometry", F.lit(4326).alias("srid"))
    return covered_ground(read_areas(spark, folder), buildings)
