"""Results of jobs and streams against other ways to the same rows."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from featurelake.functions.flat import parse_wkb
from featurelake.plans import access_reports, areas, attribute_reports, extracts, taxonomy_reports
from featurelake.plans.common import STUDY_WINDOW, current_release
from featurelake.sources.tables import read_features, read_table
from featurelake.streaming import jobs


def current_rows(spark, folder, feature_type):
    release = current_release(spark, folder)
    return [r for r in read_features(spark, folder, feature_type).collect() if r["release"] == release]


def in_window(row, window=STUDY_WINDOW):
    b = row["bbox"]
    sides = b and (b["xmin"], b["xmax"], b["ymin"], b["ymax"])
    if not sides or None in sides:
        return False
    return sides[0] < window[2] and sides[1] > window[0] and sides[2] < window[3] and sides[3] > window[1]


def counted(df):
    return Counter((r["id"], r["version"]) for r in df.select("id", "version").collect())


def test_window_extracts_hold_the_rows_of_the_window(spark, sf001):
    for feature_type, results in {
        "place": [extracts.scan_features(spark, sf001), jobs.stream_extract_window(spark, sf001)],
        "segment": [extracts.load_features(spark, sf001), extracts.extract_features(spark, sf001)],
    }.items():
        expected = Counter((r["id"], r["version"]) for r in current_rows(spark, sf001, feature_type) if in_window(r))
        assert expected and all(counted(df) == expected for df in results)


def test_area_extract_stores_the_places_in_areas(spark, odd):
    inside = areas.intersects_semi_join(spark, odd)
    boxed = {r["id"] for r in current_rows(spark, odd, "place") if r["bbox"]}
    assert counted(areas.extract_by_area(spark, odd)) == Counter({k: n for k, n in counted(inside).items() if k[0] in boxed})


def test_access_key_counts_and_flags_follow_the_key_sets(spark, odd):
    release = current_release(spark, odd)
    rows = access_reports.access_keys(spark, odd).where(F.col("release") == release).collect()
    counts = {r["access_key"]: r["n_segments"] for r in access_reports.access_key_counts(spark, odd).collect()}
    assert counts == Counter(k for r in rows for k in r["access_keys"])

    keys = {r["object_id"]: set(r["access_keys"]) for r in access_reports.access_keys_from_text(spark, odd).collect()}
    flagged = access_reports.access_flags_job(spark, odd)
    names = sorted(set().union(*keys.values()))
    assert {r["object_id"]: {k for k in names if r[k] == 1} for r in flagged.collect()} == keys


def test_text_and_streamed_attributes(spark, odd):
    def names(text):
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            return None
        return value.get("primary") if isinstance(value, dict) else None

    stored = read_table(spark, odd, "segment_exports").collect()
    got = {r["object_id"]: (r["primary_name"], r["trail"]) for r in attribute_reports.segment_attributes_from_text(spark, odd).collect()}
    trails = ("track", "path", "footway", "trail", "cycleway")
    assert got == {r["object_id"]: (names(r["names"]), 1 if r["class"] in trails else None) for r in stored}

    streamed = jobs.stream_enrich_places(spark, odd)
    for query in (attribute_reports.primary_name, attribute_reports.primary_category, attribute_reports.website):
        expected = query(spark, odd)
        assert expected.exceptAll(streamed.select(*expected.columns)).isEmpty()
    assert streamed.count() == read_features(spark, odd, "place").count()


def test_category_ancestry_from_text(spark, odd):
    def code(text):
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            return None
        return value.get("primary") if isinstance(value, dict) else None

    levels = taxonomy_reports.taxonomy_levels(spark, odd)
    names = [c for c in levels.columns if c.startswith("category_")]
    path = {r[0]: tuple(r[c] for c in names if c != "category_code") for r in levels.collect()}
    got = {r["object_id"]: tuple(r)[1:] for r in taxonomy_reports.taxonomy_join_from_text(spark, odd).collect()}
    stored = read_table(spark, odd, "place_exports").collect()
    assert got.keys() == {r["object_id"] for r in stored}
    known = {r["object_id"]: code(r["categories"]) for r in stored if code(r["categories"]) in path}
    assert known and all(got[i] == (c, *path[c]) for i, c in known.items())


def test_segments_are_enriched_with_their_own_values(spark, odd):
    rows = extracts.enrich_segments(spark, odd)
    release = current_release(spark, odd)
    keys = access_reports.access_keys(spark, odd).where(F.col("release") == release).select("id", "version", "access_keys")
    assert rows.count() == keys.count() and rows.select("id", "version", "access_keys").exceptAll(keys).isEmpty()
    trails = ("track", "path", "footway", "trail", "cycleway")
    current = {r["id"]: r for r in current_rows(spark, odd, "segment")}
    for r in rows.collect():
        assert r["trail"] == (1 if current[r["id"]]["class"] in trails else None)
        name = current[r["id"]]["names"] and current[r["id"]]["names"]["primary"]
        assert r["primary_name"] in (name, None) and (r["primary_name"] == name or name.strip().lower() in ("", "none", "null"))


def test_spatial_frame_holds_the_decoded_points(spark, odd):
    def parts(wkb):
        try:
            return [[list(zip(*[axis.tolist() for axis in ring], strict=True)) for ring in m] for m in parse_wkb(bytes(wkb))[1]] if wkb is not None else None
        except ValueError:
            return None

    frame = extracts.to_spatial_frame(spark, odd)
    stored = read_features(spark, odd, "place")
    assert frame.columns == stored.columns
    shape = lambda g: g and [[[(p["x"], p["y"]) for p in ring] for ring in m] for m in g["parts"]]
    got = Counter((r["id"], r["release"], str(shape(r["geometry"]))) for r in frame.collect())
    assert got == Counter((r["id"], r["release"], str(parts(r["geometry"]))) for r in stored.collect())
