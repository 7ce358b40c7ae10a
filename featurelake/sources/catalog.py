"""The release catalog: which releases, themes and types exist, and which release to read.

A catalog is a tree ``<root>/release/<release>/theme=<theme>/type=<type>/<file>``.
Its object listing (path, size, modification time) is a DataFrame, either
read from a stored listing table or listed from storage with
:func:`list_catalog`.  Everything else is a projection or an aggregate of the
data files in that listing, so it scales with the number of objects and never
walks directories on the driver.

A release is *complete* once its data files span at least five themes; this
hides releases that are still being uploaded.  The *current* release is the
greatest complete release in plain code-point order (so ``2026-02-18.2``
beats ``2026-02-18.10``).
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_THEMES = 5

# <root>/release/<release>/theme=<theme>/type=<type>/<name>.parquet
DATA_FILE_PATTERN = r"^(.*)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]*\.parquet)$"
# The release component of any object path, when it has one.
RELEASE_PATTERN = r"/release/([^/]+)/"


class NoCompleteReleaseError(RuntimeError):
    """Raised when the catalog holds no complete release."""


def list_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Object listing of a catalog root: path, size_bytes, modified.

    Uses the binary-file source for its recursive listing only; file contents
    are never read because the ``content`` column is pruned.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified"))
    )


def is_data_file(path) -> "F.Column":
    return path.rlike(DATA_FILE_PATTERN)


def catalog_scan(listing: DataFrame) -> DataFrame:
    """One row per data file: path, release, theme, type, size_bytes, modified (and root)."""
    p = F.col("path")
    return listing.where(is_data_file(p)).select(
        p.alias("path"),
        F.regexp_extract(p, DATA_FILE_PATTERN, 2).alias("release"),
        F.regexp_extract(p, DATA_FILE_PATTERN, 3).alias("theme"),
        F.regexp_extract(p, DATA_FILE_PATTERN, 4).alias("type"),
        F.col("size_bytes"),
        F.col("modified"),
        F.regexp_extract(p, DATA_FILE_PATTERN, 1).alias("root"),
    )


def non_data_objects(listing: DataFrame) -> DataFrame:
    """Objects that are not data files (folder markers, success markers, unfinished uploads, strays)."""
    p = F.col("path")
    rel = F.regexp_extract(p, RELEASE_PATTERN, 1)
    return listing.where(~is_data_file(p)).select(
        p.alias("path"),
        F.when(p.rlike(RELEASE_PATTERN), rel).alias("release"),
        F.col("size_bytes"),
        F.col("modified"),
    )


def release_themes(files: DataFrame) -> DataFrame:
    """Per (release, theme) with at least one data file: data_files and data_bytes."""
    return files.groupBy("release", "theme").agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").alias("data_bytes")
    )


def catalog_file_stats(files: DataFrame) -> DataFrame:
    """Per dataset (release, theme, type): file count, bytes and upload time span."""
    return files.groupBy("release", "theme", "type").agg(
        F.count(F.lit(1)).alias("data_files"),
        F.sum("size_bytes").alias("data_bytes"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
    )


def complete_releases(files: DataFrame, min_themes: int = MIN_THEMES) -> DataFrame:
    """Releases whose data files span at least ``min_themes`` distinct themes, with n_themes."""
    return (
        files.groupBy("release")
        .agg(F.count_distinct("theme").cast("int").alias("n_themes"))
        .where(F.col("n_themes") >= min_themes)
    )


def current_release_frame(files: DataFrame, min_themes: int = MIN_THEMES) -> DataFrame:
    """One-row frame with the greatest complete release (no rows when none is complete)."""
    return complete_releases(files, min_themes).agg(F.max("release").alias("release")).where(
        F.col("release").isNotNull()
    )


def current_release(files: DataFrame, min_themes: int = MIN_THEMES) -> str:
    """The release every scan reads; raises NoCompleteReleaseError when none is complete.

    Only one string reaches the driver.
    """
    rows = current_release_frame(files, min_themes).collect()
    if not rows:
        raise NoCompleteReleaseError(
            f"no complete release in the catalog: no release has data files in at least {min_themes} themes"
        )
    return rows[0]["release"]


def previous_release(files: DataFrame, release: str, min_themes: int = MIN_THEMES) -> str | None:
    """Greatest complete release that sorts before ``release``, or None."""
    rows = (
        complete_releases(files, min_themes)
        .where(F.col("release") < F.lit(release))
        .agg(F.max("release").alias("release"))
        .collect()
    )
    return rows[0]["release"] if rows else None


def type_theme_map(files: DataFrame, release: str) -> DataFrame:
    """Per feature type of a release: its theme (greatest name if filed twice) and dataset folder."""
    return (
        files.where(F.col("release") == F.lit(release))
        .groupBy("type")
        .agg(F.max("theme").alias("theme"), F.min("root").alias("root"))
        .select(
            "type",
            "theme",
            F.concat(
                F.col("root"), F.lit("/release/"), F.lit(release), F.lit("/theme="), F.col("theme"),
                F.lit("/type="), F.col("type"), F.lit("/"),
            ).alias("dataset_path"),
        )
    )


def release_completeness_report(files: DataFrame, min_themes: int = MIN_THEMES) -> DataFrame:
    """Per release: themes present and missing, completeness, currency and data volume.

    Missing themes are those seen in any release but not in this one.  The
    theme vocabulary is a handful of names, collected once as bounded metadata.
    """
    all_themes = sorted(r["theme"] for r in files.select("theme").distinct().collect())
    per = files.groupBy("release").agg(
        F.count_distinct("theme").cast("int").alias("n_themes"),
        F.array_sort(F.collect_set("theme")).alias("themes"),
        F.count(F.lit(1)).alias("data_files"),
        F.sum("size_bytes").alias("data_bytes"),
    )
    complete = F.col("n_themes") >= min_themes
    current_rows = current_release_frame(files, min_themes).collect()
    current = current_rows[0]["release"] if current_rows else None
    theme_list = F.array(*[F.lit(t) for t in all_themes]) if all_themes else F.array().cast("array<string>")
    return per.select(
        "release",
        "n_themes",
        F.array_sort(F.array_except(theme_list, F.col("themes"))).alias("missing_themes"),
        complete.alias("is_complete"),
        F.coalesce(F.col("release") == F.lit(current), F.lit(False)).alias("is_current"),
        "data_files",
        "data_bytes",
    )


# ------------------------------------------------------------ reading datasets


def geometry_column(spark: SparkSession, file: str, df: DataFrame) -> str:
    """The primary geometry column that a dataset declares: in the ``geo`` entry of its Parquet footer, or as a column tagged WKB.

    Raises ValueError when none is declared or the declared one does not exist.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        geo = reader.getFileMetaData().getKeyValueMetaData().get("geo")
    finally:
        reader.close()
    tagged = [f.name for f in df.schema.fields if f.metadata.get("encoding") == "WKB"]
    declared = json.loads(geo).get("primary_column") if geo else next(iter(tagged), None)
    if declared is None:
        raise ValueError(f"{file} declares no geometry column")
    if declared not in df.columns:
        raise ValueError(f"{file} declares the geometry column {declared!r} but has no such column")
    return declared


def read_release(spark: SparkSession, root: str, types: list[str] | None = None, release: str | None = None) -> dict[str, DataFrame]:
    """Datasets of a catalog tree by type, with the declared geometry column named ``geometry``.

    Without ``release``, the current one is read; a chosen one needn't be complete.  Without
    ``types``, all that the release holds are read; an unknown one raises ValueError.
    """
    if release is None:
        release = current_release(catalog_scan(list_catalog(spark, root)))
    files = catalog_scan(list_catalog(spark, f"{root}/release/{release}"))
    samples = {r["type"]: r["file"] for r in files.groupBy("type").agg(F.max(F.struct("theme", "path"))["path"].alias("file")).collect()}
    unknown = sorted(set(types or []) - set(samples))
    if unknown:
        raise ValueError(f"unknown feature types {unknown}; valid types are: {', '.join(sorted(samples))}")
    out = {}
    for name in sorted(types or samples):
        df = spark.read.parquet(samples[name].rpartition("/")[0])
        out[name] = df.withColumnRenamed(geometry_column(spark, samples[name], df), "geometry")
    return out


def release_features(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Every stored feature of a release, whatever its type: type, id, version and geometry."""
    found = read_release(spark, root, release=release)
    return reduce(DataFrame.unionByName, [df.select(F.lit(t).alias("type"), "id", "version", "geometry") for t, df in found.items()])
