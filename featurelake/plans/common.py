"""Shared inputs of the plans: tables, the current release and the study window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.sources import catalog
from featurelake.sources.tables import (
    AREAS_TABLE,
    LISTING_TABLE,
    TAXONOMY_TABLE,
    read_features,
    read_table,
)
from featurelake.sources.taxonomy import parse_taxonomy

# Default bounding window of the window jobs: (xmin, ymin, xmax, ymax) in degrees.
STUDY_WINDOW = (9.55, 44.35, 9.70, 44.47)
# Default release of jobs that package a chosen one.
STUDY_RELEASE = "2026-02-18.10"


def catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_scan(read_table(spark, folder, LISTING_TABLE))


def current_release(spark: SparkSession, folder: str) -> str:
    """The current release of the folder's catalog, as it is now."""
    return catalog.current_release(catalog_files(spark, folder))


def current_features(spark: SparkSession, folder: str, feature_type: str, release: str | None = None) -> DataFrame:
    """Rows of one feature type in a release, by default the current one (the release filter reaches the scan).

    The current release can change at any time: a job that reads several tables looks it up once and passes it on.
    """
    release = release or current_release(spark, folder)
    return read_features(spark, folder, feature_type).where(F.col("release") == F.lit(release))


def taxonomy_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAXONOMY_TABLE)


def parsed_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return parse_taxonomy(taxonomy_lines(spark, folder))


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AREAS_TABLE)
