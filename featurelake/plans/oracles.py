"""Reference SQL (DuckDB) of the queries that have one, keyed by query name.

Each SQL runs over the tables registered as views under their table names
and states what the query returns; the tests compare both results.
"""

from __future__ import annotations

from featurelake.plans import attribute_reports as A
from featurelake.plans import extracts as X
from featurelake.plans import history as H
from featurelake.plans import quality as Q
from featurelake.plans import taxonomy_reports as T
from featurelake.streaming import jobs as J


def oracle_queries() -> dict[str, str]:
    return {
        "primary_name": A.PRIMARY_NAME_SQL,
        "trail_flag": A.TRAIL_FLAG_SQL,
        "primary_category": A.PRIMARY_CATEGORY_SQL,
        "alternate_category": A.ALTERNATE_CATEGORY_SQL,
        "website": A.WEBSITE_SQL,
        "attribute_fill_report": A.ATTRIBUTE_FILL_REPORT_SQL,
        "website_coverage_by_category": A.WEBSITE_COVERAGE_BY_CATEGORY_SQL,
        "read_taxonomy": T.READ_TAXONOMY_SQL,
        "taxonomy_levels": T.TAXONOMY_LEVELS_SQL,
        "taxonomy_widths": T.TAXONOMY_WIDTHS_SQL,
        "taxonomy_join": T.TAXONOMY_JOIN_SQL,
        "unknown_categories": T.UNKNOWN_CATEGORIES_SQL,
        "places_per_top_category_in_window": T.PLACES_PER_TOP_CATEGORY_IN_WINDOW_SQL,
        "places_per_category_level": T.PLACES_PER_CATEGORY_LEVEL_SQL,
        "split_places_by_top_category": T.SPLIT_PLACES_BY_TOP_CATEGORY_SQL,
        "bbox_filter": X.BBOX_FILTER_SQL,
        "distinct_values": X.DISTINCT_VALUES_SQL,
        "window_counts_by_type": X.WINDOW_COUNTS_BY_TYPE_SQL,
        "extract_all_types": X.EXTRACT_ALL_TYPES_SQL,
        "segment_class_counts_in_window": X.SEGMENT_CLASS_COUNTS_IN_WINDOW_SQL,
        "split_by_value": X.SPLIT_BY_VALUE_SQL,
        "release_changes": Q.RELEASE_CHANGES_SQL,
        "place_history": H.PLACE_HISTORY_SQL,
        "stream_split_by_class": J.STREAM_SPLIT_BY_CLASS_SQL,
        "stream_complete_releases": J.STREAM_COMPLETE_RELEASES_SQL,
    }
