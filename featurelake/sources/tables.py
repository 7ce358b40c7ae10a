"""The table folder: one Parquet dataset per table, ``<folder>/<name>.parquet``.

Feature tables hold one row per feature per release, with the release as a
column, so a filter on ``release`` is pushed into the Parquet scan.  The
catalog listing (``release_files``) says which releases exist and which are
complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Feature type -> table holding its rows.
FEATURE_TABLES = {
    "place": "place_features",
    "segment": "segment_features",
    "building": "building_features",
}

LISTING_TABLE = "release_files"
TAXONOMY_TABLE = "category_file_lines"
AREAS_TABLE = "study_areas"
PLACE_EXPORTS_TABLE = "place_exports"
SEGMENT_EXPORTS_TABLE = "segment_exports"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def check_feature_type(feature_type: str) -> str:
    """Return the type, or raise ValueError listing the valid types."""
    if feature_type not in FEATURE_TABLES:
        raise ValueError(f"unknown feature type {feature_type!r}; valid types are: {', '.join(sorted(FEATURE_TABLES))}")
    return feature_type


def read_features(spark: SparkSession, folder: str, feature_type: str) -> DataFrame:
    """All rows (every release) of one feature type."""
    return read_table(spark, folder, FEATURE_TABLES[check_feature_type(feature_type)])
