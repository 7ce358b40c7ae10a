"""Physical-plan checks: filters reach the scan, small sides broadcast, Python only for geometry."""

from __future__ import annotations

from featurelake.operators.matching import match_by_name
from featurelake.plans import access_reports, areas, extracts, taxonomy_reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_release_and_window_filters_reach_the_scan(spark, sf001):
    plan = formatted(extracts.scan_features(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(release," in pushed
    assert "bbox.xmin" in pushed and "bbox.xmax" in pushed and "bbox.ymin" in pushed and "bbox.ymax" in pushed


def test_nested_columns_are_pruned(spark, sf001):
    plan = formatted(taxonomy_reports.taxonomy_join(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<id:string,version:int,release:string,categories:struct<primary:string>>" in schemas


def test_taxonomy_join_broadcasts_the_dimension(spark, sf001):
    plan = physical(taxonomy_reports.taxonomy_join(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_access_keys_run_without_python(spark, sf001):
    plan = physical(access_reports.access_keys(spark, sf001))
    assert "Python" not in plan


def test_geometry_is_decoded_once_per_side(spark, sf001):
    plan = physical(areas.intersects_semi_join(spark, sf001))
    assert plan.count("ArrowEvalPython") <= 3  # the places, and the cached areas in the index and as outlines
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_matching_tries_cheap_tests_first(spark):
    places = spark.createDataFrame([("a", "Bar", 9.0, 44.0)], "id string, name string, x double, y double")
    plan = physical(match_by_name(places.select("name", "x", "y"), places))
    join = next(line for line in plan.splitlines() if "Join" in line and "levenshtein" in line)
    assert join.index("bit_count") < join.index("ASIN") < join.index("levenshtein")
