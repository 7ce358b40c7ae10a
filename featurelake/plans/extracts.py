"""Window extracts, stored flat features, geometry reports and layer splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import attributes as A
from featurelake.operators.access import add_access_keys
from featurelake.operators.merging import merge_features as merge, numbered
from featurelake.operators.nested import nested_to_json as to_json_columns
from featurelake.operators.spatial import (
    add_centroid,
    add_line_centroid,
    bbox_filter as window_filter,
    decode_geometry as decode,
    geometry_quality,
    to_spatial_frame as spatial_frame,
    validate_window,
)
from featurelake.operators.taxonomy import taxonomy_join
from featurelake.plans.common import STUDY_WINDOW, current_features, current_release, parsed_taxonomy
from featurelake.sources.sinks import (
    flat_features,
    new_output_dir,
    read_published,
    split_by_value as split_layers,
    write_features as store_features,
    write_published,
)
from featurelake.sources.tables import FEATURE_TABLES, PLACE_EXPORTS_TABLE, check_feature_type, read_features, read_table


def scan(spark: SparkSession, folder: str, feature_type: str, window=None, release: str | None = None) -> DataFrame:
    """Rows of one type in a release (by default the current one) inside a window (all of it without one), release dropped.

    The type and window are checked before anything runs: an unknown type or
    an invalid window raises ValueError.
    """
    check_feature_type(feature_type)
    if window is not None:
        window = validate_window(window)
    df = current_features(spark, folder, feature_type, release)
    if window is not None:
        df = window_filter(df, window, validate=False)
    return df.drop("release")


def scan_features(spark: SparkSession, folder: str, window=STUDY_WINDOW, release: str | None = None) -> DataFrame:
    """Current-release places inside the window, native nested columns kept."""
    return scan(spark, folder, "place", window, release)


def bbox_filter(spark: SparkSession, folder: str, window=STUDY_WINDOW) -> DataFrame:
    """Place rows of every release whose envelope strictly overlaps the window."""
    return window_filter(read_features(spark, folder, "place"), window).select("id", "release", "version")


def nested_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment row with nested columns as JSON text."""
    return to_json_columns(read_features(spark, folder, "segment"))


def extract_features(spark: SparkSession, folder: str, feature_type: str = "segment", window=STUDY_WINDOW, release: str | None = None) -> DataFrame:
    """One type in a window from the current release, stored as one flat dataset (returned)."""
    df = scan(spark, folder, feature_type, window, release)
    return store_features(df, new_output_dir(spark, "extract_features"))


def write_features(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """All current-release buildings stored as flat features (returned)."""
    df = current_features(spark, folder, "building", release).drop("release")
    return store_features(df, new_output_dir(spark, "write_features"))


def load_features(spark: SparkSession, folder: str, feature_type: str = "segment", window=STUDY_WINDOW, release: str | None = None) -> DataFrame:
    """Window extract as one flat table with decoded geometry."""
    return spatial_frame(scan(spark, folder, feature_type, window, release))


def to_spatial_frame(spark: SparkSession, folder: str, observation: Observation | None = None) -> DataFrame:
    """Every place as a flat table with decoded, EPSG:4326-tagged geometry.

    After an action on the result, ``observation.get["undecodable"]`` is the number of geometries that failed.
    """
    return spatial_frame(read_features(spark, folder, "place"), observation=observation)


def decode_geometry(spark: SparkSession, folder: str, observation: Observation | None = None) -> DataFrame:
    """Every building with its decoded shape; undecodable geometry is kept as NULL and counted by ``observation``."""
    df = decode(read_features(spark, folder, "building"), observation=observation)
    return df.select("id", "release", "version", "shape")


def geometry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Geometries per decoded type, NULL and undecodable, for each feature table."""
    frames = [geometry_quality(read_features(spark, folder, t), FEATURE_TABLES[t]) for t in FEATURE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Area-weighted centroid of every building."""
    return add_centroid(read_features(spark, folder, "building")).select("id", "release", "version", "cx", "cy")


def line_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Length-weighted centroid of every segment."""
    return add_line_centroid(read_features(spark, folder, "segment")).select("id", "release", "version", "cx", "cy")


def split_by_value(spark: SparkSession, folder: str, field: str = "class", release: str | None = None) -> DataFrame:
    """Store current-release segments as one subset per value of ``field`` and report the subsets."""
    df = current_features(spark, folder, "segment", release)
    return split_layers(flat_features(df), field, new_output_dir(spark, "split_by_value"))


def distinct_values(spark: SparkSession, folder: str, field: str = "class") -> DataFrame:
    """Distinct values of one segment column, NULL included."""
    return read_features(spark, folder, "segment").select(field).distinct()


def window_counts_by_type(spark: SparkSession, folder: str, window=STUDY_WINDOW, release: str | None = None) -> DataFrame:
    """Rows and distinct ids per feature type inside the window, current release."""
    window = validate_window(window)
    release = release or current_release(spark, folder)
    frames = []
    for t in FEATURE_TABLES:
        df = window_filter(current_features(spark, folder, t, release), window, validate=False)
        frames.append(df.select(F.lit(t).alias("type"), "id"))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    counts = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )
    types = spark.createDataFrame([(t,) for t in FEATURE_TABLES], "type string")
    return types.join(counts, "type", "left").select(
        "type", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_ids", F.lit(0)).alias("n_ids")
    )


def segment_class_counts_in_window(spark: SparkSession, folder: str, window=STUDY_WINDOW, release: str | None = None) -> DataFrame:
    """Current-release segments inside the window per subtype and class, with the trail flag."""
    df = window_filter(current_features(spark, folder, "segment", release), window)
    return df.groupBy("subtype", "class").agg(F.count(F.lit(1)).alias("n_segments")).select(
        "subtype", "class", "n_segments", A.trail_expr(F.col("class")).alias("trail")
    )


def enrich_segments(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Current-release segments with primary name, trail flag and access keys, written as a dataset."""
    df = current_features(spark, folder, "segment", release)
    enriched = add_access_keys(A.add_trail_flag(A.add_primary_name(df)))
    target = new_output_dir(spark, "enrich_segments")
    write_published(enriched, target)
    return read_published(spark, target).select("id", "version", "primary_name", "trail", "access_keys")


def enrich_place_attributes(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Current-release places with name, categories, website and category ancestry, written with all their columns."""
    df = current_features(spark, folder, "place", release)
    named = A.add_website(A.add_alternate_category(A.add_primary_category(A.add_primary_name(df))))
    enriched = taxonomy_join(named, parsed_taxonomy(spark, folder))
    target = new_output_dir(spark, "enrich_place_attributes")
    write_published(enriched, target)
    added = [c for c in enriched.columns if c not in df.columns]
    return read_published(spark, target).select("id", "version", *added)


def merge_features(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Current-release features of all types as one table, repeated rows kept; columns that a type lacks are NULL."""
    release = release or current_release(spark, folder)
    return merge([current_features(spark, folder, t, release).withColumn("type", F.lit(t)) for t in FEATURE_TABLES])


def refresh_place_exports(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """The stored place table brought up to the current release, written as a new table.

    Stored places of the release keep their object_id and edit_time and take all else from it; others go.  New places are
    numbered on from the greatest stored object_id.
    """
    stored = read_table(spark, folder, PLACE_EXPORTS_TABLE)
    columns = [c for c in stored.columns if c not in ("object_id", "edit_time")]
    places = to_json_columns(current_features(spark, folder, "place", release).select(*columns).dropDuplicates(["id"]))
    kept = stored.select("object_id", "id", "edit_time").join(places, "id")
    last = stored.agg(F.coalesce(F.max("object_id"), F.lit(0))).collect()[0][0]
    added = numbered(places.join(stored.select("id"), "id", "left_anti"), "id", "object_id", last + 1)
    refreshed = kept.unionByName(added.withColumn("edit_time", F.current_timestamp())).select(*stored.columns)
    target = new_output_dir(spark, "refresh_place_exports")
    write_published(refreshed, target)
    return read_published(spark, target)


def extract_all_types(spark: SparkSession, folder: str, window=STUDY_WINDOW, output: str | None = None, release: str | None = None) -> DataFrame:
    """Extract place, segment and building rows in a window into one dataset per type.

    Each type is published all-or-nothing (see ``write_published``); a rerun
    with the same ``output`` folder skips the types already published, so a
    stopped job resumes where it stopped and never leaves a partial or doubled
    dataset.  Returns the rows stored per type.
    """
    window = validate_window(window)
    output = output or new_output_dir(spark, "extract_all_types")
    release = release or current_release(spark, folder)
    for t in FEATURE_TABLES:
        target = f"{output}/type={t}"
        df = window_filter(read_features(spark, folder, t).where(F.col("release") == release), window, validate=False)
        write_published(flat_features(df.drop("release")), target)
    counts = None
    for t in FEATURE_TABLES:
        c = read_published(spark, f"{output}/type={t}").agg(
            F.lit(t).alias("type"), F.count(F.lit(1)).alias("rows_written")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Reference SQL (DuckDB) stating what the window and split queries return.


def _cte() -> str:
    from featurelake.plans.catalog_reports import DATA_FILES_CTE

    return DATA_FILES_CTE


_IN_WINDOW = "bbox.xmin < 9.70 AND bbox.xmax > 9.55 AND bbox.ymin < 44.47 AND bbox.ymax > 44.35"

BBOX_FILTER_SQL = f"SELECT id, release, version FROM place_features WHERE {_IN_WINDOW}"

DISTINCT_VALUES_SQL = "SELECT DISTINCT class FROM segment_features"

WINDOW_COUNTS_BY_TYPE_SQL = _cte() + f"""
SELECT t.type, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_ids, 0) AS n_ids
FROM (VALUES ('place'), ('segment'), ('building')) t(type)
LEFT JOIN (
    SELECT type, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM (
        SELECT 'place' AS type, id FROM place_features WHERE release = (SELECT release FROM cur) AND {_IN_WINDOW}
        UNION ALL
        SELECT 'segment', id FROM segment_features WHERE release = (SELECT release FROM cur) AND {_IN_WINDOW}
        UNION ALL
        SELECT 'building', id FROM building_features WHERE release = (SELECT release FROM cur) AND {_IN_WINDOW}
    ) GROUP BY type
) c ON c.type = t.type
"""

EXTRACT_ALL_TYPES_SQL = WINDOW_COUNTS_BY_TYPE_SQL.replace(
    "SELECT t.type, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_ids, 0) AS n_ids",
    "SELECT t.type, coalesce(c.n_rows, 0) AS rows_written",
)

SEGMENT_CLASS_COUNTS_IN_WINDOW_SQL = _cte() + f"""
SELECT subtype, class, count(*) AS n_segments,
       CAST(CASE WHEN class IN ('track', 'path', 'footway', 'trail', 'cycleway') THEN 1 END AS SMALLINT) AS trail
FROM segment_features WHERE release = (SELECT release FROM cur) AND {_IN_WINDOW}
GROUP BY subtype, class
"""

SPLIT_BY_VALUE_SQL = _cte() + """
SELECT 'class_' || coalesce(class, 'None') AS layer, class, count(*) AS row_count
FROM segment_features WHERE release = (SELECT release FROM cur)
GROUP BY class
"""
