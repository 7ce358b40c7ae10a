"""Taxonomy queries: parsing, level layout, lookups and category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.text import is_missing_text
from featurelake.operators.taxonomy import taxonomy_join as join_taxonomy
from featurelake.operators.taxonomy import taxonomy_levels as levels_of
from featurelake.operators.taxonomy import taxonomy_widths as widths_of
from featurelake.operators.spatial import bbox_filter
from featurelake.plans.common import STUDY_WINDOW, current_features, parsed_taxonomy, taxonomy_lines
from featurelake.sources.sinks import new_output_dir, split_by_value
from featurelake.sources.tables import PLACE_EXPORTS_TABLE, read_table
from featurelake.sources.taxonomy import header_names, quarantined_lines, read_taxonomy as parse_named
from featurelake.sources.taxonomy import unique_codes


def read_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with their root-to-node paths, named by the file header."""
    lines = taxonomy_lines(spark, folder)
    return parse_named(lines, header_names(lines))


def taxonomy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the taxonomy file that could not be parsed, with their numbers."""
    return quarantined_lines(taxonomy_lines(spark, folder))


def taxonomy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per code with its path spread over category_01..NN."""
    return levels_of(parsed_taxonomy(spark, folder))


def taxonomy_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest text of each taxonomy column."""
    return widths_of(levels_of(parsed_taxonomy(spark, folder)).drop("list_length"))


def _places_with_levels(spark: SparkSession, folder: str) -> DataFrame:
    return join_taxonomy(current_features(spark, folder, "place"), parsed_taxonomy(spark, folder))


def taxonomy_join(spark: SparkSession, folder: str) -> DataFrame:
    """Current-release places with their matched category code and ancestry levels."""
    df = _places_with_levels(spark, folder)
    levels = [c for c in df.columns if c.startswith("primary_category_") and c != "primary_category_code"]
    return df.select("id", "version", "primary_category_code", *levels)


def taxonomy_join_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Category ancestry of the stored place table, whose categories are JSON text."""
    df = join_taxonomy(read_table(spark, folder, PLACE_EXPORTS_TABLE), parsed_taxonomy(spark, folder))
    levels = [c for c in df.columns if c.startswith("primary_category_") and c != "primary_category_code"]
    return df.select("object_id", "primary_category_code", *levels)


def unknown_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of current-release places that the taxonomy does not know, with counts."""
    places = current_features(spark, folder, "place")
    key = F.col("categories")["primary"]
    used = places.select(key.alias("category")).where(~is_missing_text(F.col("category")))
    codes = unique_codes(parsed_taxonomy(spark, folder)).select(F.col("code").alias("category"))
    counts = used.groupBy("category").agg(F.count(F.lit(1)).alias("n_places"))
    return counts.join(codes, "category", "left_anti")


def places_per_top_category_in_window(spark: SparkSession, folder: str, window=STUDY_WINDOW) -> DataFrame:
    """Current-release places inside the window, counted per top-level category."""
    places = bbox_filter(current_features(spark, folder, "place"), window)
    joined = join_taxonomy(places, parsed_taxonomy(spark, folder))
    return joined.groupBy("primary_category_01").agg(F.count(F.lit(1)).alias("n_places"))


def places_per_category_level(spark: SparkSession, folder: str) -> DataFrame:
    """Current-release place counts for each first- and second-level category pair."""
    joined = _places_with_levels(spark, folder)
    return joined.groupBy("primary_category_01", "primary_category_02").agg(F.count(F.lit(1)).alias("n_places"))


def split_places_by_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Store current-release places as one layer per top-level category and report the layers."""
    joined = _places_with_levels(spark, folder)
    from featurelake.sources.sinks import flat_features

    out = new_output_dir(spark, "split_places_by_top_category")
    return split_by_value(flat_features(joined), "primary_category_01", out)


# Reference SQL (DuckDB) stating what the taxonomy queries return.


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\x0b]+|[\s\x0b]+$', '', 'g')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '' OR {_strip(x)} = 'None' OR lower({_strip(x)}) = 'null')"


def _taxonomy_cte() -> str:
    from featurelake.plans.catalog_reports import DATA_FILES_CTE

    return DATA_FILES_CTE + rf""",
tax AS (
    SELECT line_no,
           {_strip("split_part(line, ';', 1)")} AS code,
           list_transform(
               string_split(regexp_replace({_strip("substr(line, strpos(line, ';') + 1)")}, '^[\[\]]+|[\[\]]+$', '', 'g'), ','),
               lambda x: {_strip("x")}) AS path
    FROM category_file_lines
    WHERE line_no > 1 AND {_strip("line")} <> '' AND strpos(line, ';') > 0
),
codes AS (SELECT code, arg_min(path, line_no) AS path FROM tax GROUP BY code),
places AS (
    SELECT p.*, CASE WHEN NOT {_missing("p.categories.primary")} THEN p.categories.primary END AS lookup_key
    FROM place_features p WHERE release = (SELECT release FROM cur)
),
places_tx AS (
    SELECT places.*, codes.code AS primary_category_code,
           codes.path[1] AS primary_category_01, codes.path[2] AS primary_category_02,
           codes.path[3] AS primary_category_03, codes.path[4] AS primary_category_04,
           codes.path[5] AS primary_category_05, codes.path[6] AS primary_category_06
    FROM places LEFT JOIN codes ON places.lookup_key = codes.code
)
"""


READ_TAXONOMY_SQL = _taxonomy_cte() + """
SELECT line_no, code AS category_code, path AS category_path, CAST(len(path) AS INTEGER) AS list_length FROM tax
"""

TAXONOMY_LEVELS_SQL = _taxonomy_cte() + """
SELECT code AS category_code, CAST(len(path) AS INTEGER) AS list_length,
       path[1] AS category_01, path[2] AS category_02, path[3] AS category_03,
       path[4] AS category_04, path[5] AS category_05, path[6] AS category_06
FROM codes
"""

TAXONOMY_WIDTHS_SQL = _taxonomy_cte() + """
SELECT column_name, CAST(coalesce(max(length(v)), 0) AS INTEGER) AS max_length FROM (
    SELECT 'category_code' AS column_name, code AS v FROM codes
    UNION ALL SELECT 'category_01', path[1] FROM codes
    UNION ALL SELECT 'category_02', path[2] FROM codes
    UNION ALL SELECT 'category_03', path[3] FROM codes
    UNION ALL SELECT 'category_04', path[4] FROM codes
    UNION ALL SELECT 'category_05', path[5] FROM codes
    UNION ALL SELECT 'category_06', path[6] FROM codes
) GROUP BY column_name
"""

TAXONOMY_JOIN_SQL = _taxonomy_cte() + """
SELECT id, version, primary_category_code, primary_category_01, primary_category_02, primary_category_03,
       primary_category_04, primary_category_05, primary_category_06
FROM places_tx
"""

UNKNOWN_CATEGORIES_SQL = _taxonomy_cte() + """
SELECT lookup_key AS category, count(*) AS n_places FROM places
WHERE lookup_key IS NOT NULL AND lookup_key NOT IN (SELECT code FROM codes)
GROUP BY lookup_key
"""

PLACES_PER_TOP_CATEGORY_IN_WINDOW_SQL = _taxonomy_cte() + """
SELECT primary_category_01, count(*) AS n_places FROM places_tx
WHERE bbox.xmin < 9.70 AND bbox.xmax > 9.55 AND bbox.ymin < 44.47 AND bbox.ymax > 44.35
GROUP BY primary_category_01
"""

PLACES_PER_CATEGORY_LEVEL_SQL = _taxonomy_cte() + """
SELECT primary_category_01, primary_category_02, count(*) AS n_places FROM places_tx
GROUP BY primary_category_01, primary_category_02
"""

SPLIT_PLACES_BY_TOP_CATEGORY_SQL = _taxonomy_cte() + """
SELECT 'primary_category_01_' || coalesce(primary_category_01, 'None') AS layer, primary_category_01,
       count(*) AS row_count
FROM places_tx GROUP BY primary_category_01
"""
