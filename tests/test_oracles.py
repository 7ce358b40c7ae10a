"""Every query with reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from featurelake.plans import attribute_reports, extracts, history, quality, taxonomy_reports
from featurelake.plans.oracles import oracle_queries
from featurelake.streaming import jobs as streaming
from tests.compare import assert_same

QUERIES = {
    "primary_name": attribute_reports.primary_name,
    "trail_flag": attribute_reports.trail_flag,
    "primary_category": attribute_reports.primary_category,
    "alternate_category": attribute_reports.alternate_category,
    "website": attribute_reports.website,
    "attribute_fill_report": attribute_reports.attribute_fill_report,
    "website_coverage_by_category": attribute_reports.website_coverage_by_category,
    "read_taxonomy": taxonomy_reports.read_taxonomy,
    "taxonomy_levels": taxonomy_reports.taxonomy_levels,
    "taxonomy_widths": taxonomy_reports.taxonomy_widths,
    "taxonomy_join": taxonomy_reports.taxonomy_join,
    "unknown_categories": taxonomy_reports.unknown_categories,
    "places_per_top_category_in_window": taxonomy_reports.places_per_top_category_in_window,
    "places_per_category_level": taxonomy_reports.places_per_category_level,
    "split_places_by_top_category": taxonomy_reports.split_places_by_top_category,
    "bbox_filter": extracts.bbox_filter,
    "distinct_values": extracts.distinct_values,
    "window_counts_by_type": extracts.window_counts_by_type,
    "extract_all_types": extracts.extract_all_types,
    "segment_class_counts_in_window": extracts.segment_class_counts_in_window,
    "split_by_value": extracts.split_by_value,
    "release_changes": quality.release_changes,
    "place_history": history.place_history,
    "stream_split_by_class": streaming.stream_split_by_class,
    "stream_complete_releases": streaming.stream_complete_releases,
}


def test_every_oracle_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, oracle_queries()[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, oracle_queries()[name])
