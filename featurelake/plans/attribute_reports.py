"""Attribute enrichment queries and attribute quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import attributes as A
from featurelake.plans.common import current_features
from featurelake.sources.tables import PLACE_EXPORTS_TABLE, SEGMENT_EXPORTS_TABLE, read_features, read_table

_KEYS = ["id", "release", "version"]


def primary_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with ``primary_name`` taken from the nested names."""
    df = read_features(spark, folder, "place")
    return A.add_primary_name(df).select(*_KEYS, "primary_name")


def trail_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment with ``trail`` = 1 for trail classes, else NULL."""
    df = read_features(spark, folder, "segment")
    return A.add_trail_flag(df).select(*_KEYS, "class", "trail")


def primary_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with its primary category code, placeholders as NULL."""
    df = read_features(spark, folder, "place")
    return A.add_primary_category(df).select(*_KEYS, "primary_category")


def alternate_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with its alternate category codes joined into one text."""
    df = read_features(spark, folder, "place")
    return A.add_alternate_category(df).select(*_KEYS, "alternate_category")


def website(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with its first usable website."""
    df = read_features(spark, folder, "place")
    return A.add_website(df).select(*_KEYS, "website")


def place_attributes_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Name, categories and website of the stored place table, whose attributes are JSON text."""
    df = read_table(spark, folder, PLACE_EXPORTS_TABLE)
    return df.select(
        "object_id",
        A.primary_name_expr(df).alias("primary_name"),
        A.primary_category_expr(df).alias("primary_category"),
        A.alternate_category_expr(df).alias("alternate_category"),
        A.website_expr(df).alias("website"),
    )


def segment_attributes_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Primary name and trail flag of the stored segment table."""
    df = read_table(spark, folder, SEGMENT_EXPORTS_TABLE)
    return df.select(
        "object_id", A.primary_name_expr(df).alias("primary_name"), A.trail_expr(F.col("class")).alias("trail")
    )


def attribute_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per release, how many places yield each derived attribute."""
    df = read_features(spark, folder, "place")
    return df.groupBy("release").agg(
        F.count(F.lit(1)).alias("n_places"),
        F.count(A.primary_name_expr(df)).alias("n_name"),
        F.count(A.primary_category_expr(df)).alias("n_primary_category"),
        F.count(A.alternate_category_expr(df)).alias("n_alternate_category"),
        F.count(A.website_expr(df)).alias("n_website"),
    )


def website_coverage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current-release places with a usable website and name, per primary category."""
    df = current_features(spark, folder, "place")
    return (
        df.select(
            A.primary_category_expr(df).alias("primary_category"),
            A.website_expr(df).isNotNull().alias("has_website"),
            A.usable_name_expr(df).alias("has_name"),
        )
        .groupBy("primary_category")
        .agg(
            F.count(F.lit(1)).alias("n_places"),
            F.count(F.when(F.col("has_website"), 1)).alias("n_with_website"),
            F.count(F.when(F.col("has_name"), 1)).alias("n_with_name"),
        )
        .select(
            "primary_category",
            "n_places",
            "n_with_website",
            (F.col("n_with_website") / F.col("n_places")).alias("website_share"),
            "n_with_name",
        )
    )


# Reference SQL (DuckDB) stating what the attribute queries return.

_PY_STRIP = r"regexp_replace({x}, '^[\s\x0b]+|[\s\x0b]+$', '', 'g')"


def _strip_sql(x: str) -> str:
    return _PY_STRIP.format(x=x)


_PRIMARY_CATEGORY = "CASE WHEN categories.primary IN ('None', 'none', '') THEN NULL ELSE categories.primary END"
_ALT_JOINED = "array_to_string(list_filter(categories.alternate, lambda x: x IS NOT NULL), ', ')"
_ALTERNATE_CATEGORY = f"CASE WHEN {_ALT_JOINED} IN ('None', 'none', '') THEN NULL ELSE {_ALT_JOINED} END"
_WEBSITE = (
    "CASE WHEN websites[1] IS NOT NULL AND length(websites[1]) BETWEEN 1 AND 255 "
    f"AND lower({_strip_sql('websites[1]')}) <> 'none' THEN websites[1] END"
)

PRIMARY_NAME_SQL = "SELECT id, release, version, names.primary AS primary_name FROM place_features"

TRAIL_FLAG_SQL = """
SELECT id, release, version, class,
       CAST(CASE WHEN class IN ('track', 'path', 'footway', 'trail', 'cycleway') THEN 1 END AS SMALLINT) AS trail
FROM segment_features
"""

PRIMARY_CATEGORY_SQL = f"SELECT id, release, version, {_PRIMARY_CATEGORY} AS primary_category FROM place_features"

ALTERNATE_CATEGORY_SQL = f"SELECT id, release, version, {_ALTERNATE_CATEGORY} AS alternate_category FROM place_features"

WEBSITE_SQL = f"SELECT id, release, version, {_WEBSITE} AS website FROM place_features"

ATTRIBUTE_FILL_REPORT_SQL = f"""
SELECT release, count(*) AS n_places, count(names.primary) AS n_name,
       count({_PRIMARY_CATEGORY}) AS n_primary_category,
       count({_ALTERNATE_CATEGORY}) AS n_alternate_category,
       count({_WEBSITE}) AS n_website
FROM place_features GROUP BY release
"""


def _current_cte() -> str:
    from featurelake.plans.catalog_reports import DATA_FILES_CTE

    return DATA_FILES_CTE


WEBSITE_COVERAGE_BY_CATEGORY_SQL = _current_cte() + f"""
SELECT {_PRIMARY_CATEGORY} AS primary_category, count(*) AS n_places,
       count({_WEBSITE}) AS n_with_website,
       count({_WEBSITE}) / count(*) AS website_share,
       count(CASE WHEN names.primary IS NOT NULL AND {_strip_sql('names.primary')} <> '' THEN 1 END) AS n_with_name
FROM place_features WHERE release = (SELECT release FROM cur)
GROUP BY 1
"""
